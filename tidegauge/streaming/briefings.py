"""Streaming job that answers briefing requests as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tidegauge.jobs.briefings import ReplySource, compose_briefings, deliver
from tidegauge.operators.requests import (
    TARGET_KEY,
    resolve_requests,
    get_latest_per_target,
)
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import TableSpec, partition_by_month
from tidegauge.sources.warehouse import BRIEFINGS, INVALID_REQUESTS, Warehouse
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

BRIEFING_ANSWERS = TableSpec(
    "briefing_answers",
    """day date, chain string, request_id bigint, received_at timestamp, model string, fallback boolean,
       reason string, row_count bigint""",
    keys=tuple(TARGET_KEY),
    partition_by=(partition_by_month("day"),),
)


def start_briefings(
    warehouse: Warehouse,
    requests: DataFrame,
    read_flows: Callable[[], DataFrame],
    read_anomalies: Callable[[], DataFrame | None] = lambda: None,
    writer: ReplySource = None,
    send_on_fallback: bool = False,
    scope: Scope = DEFAULT_SCOPE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a query that composes, stores and queues briefings for a stream of requests.

    Flows and anomalies are reloaded for each micro-batch to pick up new days. ``BRIEFING_ANSWERS``
    holds the latest request and its outcome per day and chain. Older requests that arrive late are
    skipped without calling the model.
    """
    answers_table, quarantine_table, _ = map(
        warehouse.table, (BRIEFING_ANSWERS, INVALID_REQUESTS, BRIEFINGS)
    )
    request_order = struct("received_at", "request_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            resolved_df, months = scratch.save_and_measure(
                batch_df, answers_table.partition_values()
            )
            quarantine_table.insert_new(resolved_df.filter("NOT valid"))
            answered_df = answers_table.read(months).select(
                *TARGET_KEY, request_order.alias("answered")
            )
            is_newer = isnull("answered") | (request_order > col("answered"))
            pending_df = (
                get_latest_per_target(resolved_df)
                .join(answered_df, TARGET_KEY, "left")
                .filter(is_newer)
                .drop("answered")
            )
            briefings_df = compose_briefings(
                pending_df, read_flows(), read_anomalies(), writer, into=scratch
            )
            deliver(warehouse, briefings_df, send_on_fallback)
            # Upsert last so that a retried micro-batch reprocesses any undelivered briefings.
            answers_table.upsert(briefings_df)

    return start(
        resolve_requests(requests, scope), warehouse, "briefings", write_batch, pace
    )


def read_answered_briefings(warehouse: Warehouse) -> DataFrame:
    """Return the outcome and summary text for each day and chain the stream has answered."""
    summaries_df = warehouse.read(BRIEFINGS).select(*TARGET_KEY, "summary_text")
    return (
        warehouse.read(BRIEFING_ANSWERS)
        .drop("received_at")
        .join(summaries_df, TARGET_KEY)
    )
