"""Job that turns requests into stored briefings and queued messages."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidegauge import schemas
from tidegauge.concurrency import run_concurrently
from tidegauge.functions.days import yesterday
from tidegauge.operators import requests as request_ops
from tidegauge.operators.briefings import (
    messages,
    outcome_reason,
    filter_replies_for_targets,
    clean_reply_text,
    with_summary,
    with_template_text,
)
from tidegauge.operators.contrast import (
    Baseline,
    collect_distinct_days,
    filter_to_trailing_weeks,
)
from tidegauge.operators.evidence import select_flows
from tidegauge.operators.generation import TextModel, generate_replies
from tidegauge.operators.requests import TARGET_KEY
from tidegauge.operators.snapshots import build_supporting_rows, with_snapshot
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prefilter_by_broadcast
from tidegauge.sources.tables import Table
from tidegauge.sources.warehouse import (
    BRIEFINGS,
    INVALID_REQUESTS,
    MODEL_TEXTS,
    OUTBOX,
    Warehouse,
)

# Source of model replies: a model to call, a DataFrame of recorded replies, or None for no replies.
ReplySource = TextModel | DataFrame | None

_TARGET_SCHEMA = "day date, chain string, request_id bigint, received_at timestamp"
_REPLY_COLUMNS = (*MODEL_TEXTS.keys, "model", "reply_text", "error_text")


def compose_briefings(
    targets: DataFrame,
    flows: DataFrame,
    anomalies: DataFrame | None = None,
    writer: ReplySource = None,
    pair_baseline: Baseline = "sum",
    into: ScratchFolder | None = None,
    memory: Table | None = None,
) -> DataFrame:
    """Generate a briefing for each target without writing it to the briefings table.

    Adds ``route``, ``model``, ``summary_text``, ``fallback``, ``reason``, ``source_rows_json``,
    ``truncated`` and ``row_count`` to the target columns. The result is materialized, by default for the
    lifetime of the application, so every read returns the same text without calling the model again.

    ``memory`` is a ``MODEL_TEXTS`` table that caches replies. Usable replies are appended as they arrive,
    and a cached reply is always reused, regardless of what ``writer`` would now return.
    """
    spark = targets.sparkSession
    if anomalies is None:
        anomalies = literal_rows(spark, schemas.ANOMALIES)
    if writer is None:
        writer = literal_rows(spark, schemas.MODEL_REPLIES)

    with ScratchFolder(spark) as scratch:
        routes, days = scratch.save_and_measure(
            request_ops.assign_routes(targets, anomalies), collect_distinct_days()
        )
        flows = filter_to_trailing_weeks(flows, days)
        uses_model = isinstance(writer, TextModel)
        supporting_rows, templated, replies = run_concurrently(
            spark,
            lambda: build_supporting_rows(routes, flows, pair_baseline, scratch),
            lambda: scratch.save(with_template_text(routes, flows)),
            lambda: (
                None
                if uses_model
                else _resolve_replies(
                    routes,
                    partial(_lookup_recorded_replies, replies=writer),
                    memory,
                    scratch,
                )
            ),
        )
        if uses_model:
            supporting_rows = scratch.save(supporting_rows)
            replies = _resolve_replies(
                routes,
                partial(generate_replies, rows=supporting_rows, model=writer),
                memory,
                scratch,
            )
        summaries = with_summary(templated, replies).withColumn(
            "reason", outcome_reason()
        )
        return (into or ScratchFolder(spark)).save(
            with_snapshot(summaries, supporting_rows)
        )


def store_briefings(
    warehouse: Warehouse, briefings: DataFrame, keys: tuple[str, ...] = BRIEFINGS.keys
) -> None:
    """Upsert composed briefings, using the request time as ``created_at`` so that reruns are idempotent.

    With ``keys=("day",)`` the table holds one briefing per day, from whichever chain was written last.
    """
    warehouse.table(replace(BRIEFINGS, keys=keys)).upsert(
        briefings.withColumnRenamed("received_at", "created_at")
    )


def queue_messages(
    warehouse: Warehouse, briefings: DataFrame, send_on_fallback: bool = False
) -> None:
    """Upsert one message per briefing and request into the outbox for an external sender."""
    warehouse.table(OUTBOX).upsert(messages(briefings, send_on_fallback))


def deliver(
    warehouse: Warehouse, briefings: DataFrame, send_on_fallback: bool = False
) -> None:
    """Store briefings before queuing their messages, so that no message is sent for an unstored briefing."""
    store_briefings(warehouse, briefings)
    queue_messages(warehouse, briefings, send_on_fallback)


def run_briefings(
    warehouse: Warehouse,
    requests: DataFrame,
    flows: DataFrame,
    anomalies: DataFrame | None = None,
    writer: ReplySource = None,
    send_on_fallback: bool = False,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compose, store and queue the briefings for ``requests``, and quarantine requests with an invalid day.

    A rerun queries ``writer`` only for requests that have no usable cached reply.
    """
    reply_cache = warehouse.table(MODEL_TEXTS)
    with ScratchFolder(warehouse.spark) as scratch:
        resolved = scratch.save(request_ops.resolve_requests(requests, scope))
        briefings, _ = run_concurrently(
            warehouse.spark,
            lambda: compose_briefings(
                request_ops.get_latest_per_target(resolved),
                flows,
                anomalies,
                writer,
                memory=reply_cache,
            ),
            lambda: warehouse.table(INVALID_REQUESTS).insert_new(
                resolved.filter("NOT valid")
            ),
        )
    deliver(warehouse, briefings, send_on_fallback)
    return briefings


def run_one_briefing(
    warehouse: Warehouse,
    flows: DataFrame,
    day: date | None = None,
    chain: str | None = None,
    anomalies: DataFrame | None = None,
    model: TextModel | None = None,
    send_on_fallback: bool = False,
    scope: Scope = DEFAULT_SCOPE,
    again: bool = False,
) -> DataFrame:
    """Compose, store and queue the briefing for one day and chain, by default yesterday on the scope's chain.

    These ad hoc requests use IDs -1, -2 and so on. A rerun reuses the latest ID, so it keeps any usable cached
    reply and adds no message. Set ``again`` to create a new request, which gets a new reply and a new message.
    """
    day, chain = day or yesterday(scope.time_zone), (chain or scope.chain).lower()
    target_filter = (col("day") == day) & (col("chain") == chain)
    reply_cache, outbox = map(warehouse.table, (MODEL_TEXTS, OUTBOX))
    cached_ids, queued_ids = (
        t.read([day.isoformat()[:7]]).filter(target_filter).select("request_id")
        for t in (reply_cache, outbox)
    )
    latest_id = min(
        cached_ids.union(queued_ids).agg(F.min("request_id")).first()[0] or 0, 0
    )
    request_id = latest_id if latest_id and not again else latest_id - 1

    targets = literal_rows(
        warehouse.spark, _TARGET_SCHEMA, [(day, chain, request_id, datetime.now(UTC))]
    )
    if anomalies is not None:
        anomalies = anomalies.filter(target_filter)
    briefings = compose_briefings(
        targets, select_flows(flows, chain), anomalies, model, memory=reply_cache
    )
    deliver(warehouse, briefings, send_on_fallback)
    return briefings


def _resolve_replies(
    routes: DataFrame,
    fetch_replies: Callable[[DataFrame], Iterable[DataFrame]],
    memory: Table | None,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each request's reply, if any, from the ``memory`` cache or else from the ``fetch_replies`` batches."""
    cached_replies = literal_rows(routes.sparkSession, MODEL_TEXTS.schema)
    if memory and not memory.is_empty():
        stored = prefilter_by_broadcast(
            memory.read(memory.partitions_of(routes)),
            routes.select(*TARGET_KEY),
            TARGET_KEY,
        )
        cached_replies = scratch.save(
            stored.join(routes, list(MODEL_TEXTS.keys), "left_semi")
        )
        routes = routes.join(cached_replies, TARGET_KEY, "left_anti")
    batches = []
    for batch in fetch_replies(routes):
        batches.append(scratch.save(batch.select(*_REPLY_COLUMNS)))
        if memory:
            memory.append(batches[-1].filter(clean_reply_text().isNotNull()))
    cached_replies = cached_replies.withColumn("error_text", lit(None).cast("string"))
    return (
        cached_replies.unionByName(scratch.together(batches))
        if batches
        else cached_replies
    )


def _lookup_recorded_replies(routes: DataFrame, replies: DataFrame) -> list[DataFrame]:
    """Return the recorded replies as a single batch, deduplicated by request ID."""
    requests = routes.select(*MODEL_TEXTS.keys)
    return [
        requests.join(
            filter_replies_for_targets(requests, replies).dropDuplicates(
                ["request_id"]
            ),
            "request_id",
        )
    ]
