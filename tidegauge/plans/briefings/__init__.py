"""Queries that build texts, snapshots and messages from briefing requests and audit stored briefings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegauge.concurrency import run_concurrently
from tidegauge.jobs.briefings import (
    compose_briefings,
    queue_messages,
    run_briefings,
    store_briefings,
)
from tidegauge.jobs.revisions import run_revisions
from tidegauge.operators import (
    audits,
    briefings,
    contrast,
    generation,
    grounding,
    replies,
    requests,
    snapshots,
)
from tidegauge.operators.requests import TARGET_KEY
from tidegauge.operators.rows import classify_upsert_actions
from tidegauge.plans.shared import (
    load_requested_targets,
    create_sandbox_warehouse,
    read_table_with_actions,
)
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import spread
from tidegauge.sources.warehouse import BRIEFINGS, OUTBOX, Warehouse


def briefing_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target day and chain of each request.

    Query parameters take precedence over the JSON body, which takes precedence over the defaults: Ethereum
    and the day before the request. ``valid`` is false if the day is not a valid YYYY-MM-DD date.
    """
    resolved = requests.resolve_requests(
        spread(InputTables(spark, data_dir).briefing_requests())
    )
    return resolved.select("request_id", *TARGET_KEY, "valid")


def briefing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each requested day and chain to the anomaly or contrast route.

    If a target has multiple ``requests``, the latest is used. The anomaly route applies when the monitor
    has ``flagged`` at least one bridge.
    """
    return _load_routes(InputTables(spark, data_dir)).select(
        *TARGET_KEY, "request_id", "requests", "flagged", "route"
    )


def model_request_payloads(
    spark: SparkSession, data_dir: str, prompts: generation.Prompts | None = None
) -> DataFrame:
    """Build the text model's JSON payload for each target, adding the route's prompt if ``prompts`` is given.

    On the anomaly route, the payload lists the flagged bridges and their 100 largest flows. On the contrast
    route, it contains the full contrast report.
    """
    routes, flows = _load_routes_and_flows(InputTables(spark, data_dir))
    payloads = snapshots.with_payload(
        routes, snapshots.build_supporting_rows(routes, flows)
    ).select(*TARGET_KEY, "route", "anomaly_bridges", "payload_rows", "payload_json")
    return generation.with_prompt(payloads, prompts) if prompts else payloads


def model_briefing_text(
    spark: SparkSession,
    data_dir: str,
    model: generation.TextModel = generation.HEADLINE_MODEL,
) -> DataFrame:
    """Generate each target's briefing with ``model``, falling back to the template on errors or empty output.

    Model calls run on the executors, and a failure affects only its own row. The default model is rule-based
    and writes one line about the largest flow; pass a ``TextModel`` to use a language model.
    """
    inputs = InputTables(spark, data_dir)
    new_briefings = compose_briefings(
        load_requested_targets(inputs), inputs.flows(), inputs.anomalies(), model
    )
    return new_briefings.select(
        *TARGET_KEY, "route", "model", "fallback", "reason", "row_count", "summary_text"
    )


def fallback_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the template briefing for each target.

    The text states the route's conclusion and lists the five largest flows, restricted to flagged bridges
    if there are any. It is the fallback when the text model fails.
    """
    templated = briefings.with_template_text(
        *_load_routes_and_flows(InputTables(spark, data_dir))
    )
    return templated.select(
        *TARGET_KEY, "route", col("template_text").alias("summary_text")
    )


def evidence_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON snapshot of the source rows for each target's briefing.

    The rows come from ``anomaly_evidence`` or ``contrast_report``, in rank order. A snapshot is truncated at
    900,000 characters and then marked as ``truncated``; ``row_count`` still includes all rows.
    """
    routes, flows = _load_routes_and_flows(InputTables(spark, data_dir))
    snapshot_df = snapshots.with_snapshot(
        routes, snapshots.build_supporting_rows(routes, flows)
    )
    return snapshot_df.select(
        *TARGET_KEY, "route", "row_count", "source_rows_json", "truncated"
    )


def briefing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the briefing job with recorded model replies and return the outcome for each target.

    The job quarantines requests with an invalid day, stores each briefing with its snapshot and queues
    model-generated texts in the outbox. ``fallback`` indicates that the template was used, and ``reason``
    contains the status code.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, {BRIEFINGS: inputs.briefings()})
    outcomes = run_briefings(
        warehouse,
        spread(inputs.briefing_requests()),
        inputs.flows(),
        inputs.anomalies(),
        inputs.model_replies(),
    )
    return outcomes.select(
        *TARGET_KEY,
        "request_id",
        "model",
        "fallback",
        "reason",
        "row_count",
        "summary_text"
    )


def briefing_revision_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the briefing revision and queued message produced by each valid request.

    Each request uses its own model reply; on ``fallback``, it uses the template and queues no message.
    ``changed`` indicates that the digest differs from the previous one, so the day needs a new attestation.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, {BRIEFINGS: inputs.briefings()})
    revisions = run_revisions(
        warehouse,
        spread(inputs.briefing_requests()),
        inputs.flows(),
        inputs.anomalies(),
        inputs.model_replies(),
    )
    return revisions.select(
        "request_id",
        *TARGET_KEY,
        "revision",
        "fallback",
        "summary_hash",
        "changed",
        "message"
    )


def briefing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested briefings and return the briefing table with the action taken on each row.

    ``action`` is inserted, updated or kept. A new briefing takes its timestamp from its request, so the
    upsert is idempotent.
    """
    inputs = InputTables(spark, data_dir)
    targets = load_requested_targets(inputs)
    warehouse, new_briefings = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(spark, {BRIEFINGS: inputs.briefings()}),
        lambda: compose_briefings(
            targets, inputs.flows(), inputs.anomalies(), inputs.model_replies()
        ),
    )
    store_briefings(warehouse, new_briefings)
    return read_table_with_actions(
        warehouse,
        BRIEFINGS,
        classify_upsert_actions(inputs.briefings(), new_briefings, TARGET_KEY),
    )


def notification_outbox(
    spark: SparkSession, data_dir: str, send_on_fallback: bool = False
) -> DataFrame:
    """Return the queued chat messages, excluding template texts unless ``send_on_fallback`` is set.

    Queues one message per target whose latest request received a usable reply, truncated to the channel's
    3,900-character limit. No messages are sent.
    """
    inputs = InputTables(spark, data_dir)
    if send_on_fallback:
        templated = briefings.with_template_text(*_load_routes_and_flows(inputs))
    else:
        templated = load_requested_targets(inputs).withColumn(
            "template_text", lit(None)
        )
    summaries = briefings.with_recorded_summary(templated, inputs.model_replies())
    warehouse = Warehouse.sandbox(spark)
    queue_messages(warehouse, materialize(summaries), send_on_fallback)
    return warehouse.read(OUTBOX)


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usable reply rate and latency per week and text model.

    Requests without a usable reply fall back to a template briefing. Requests with no reply at all are
    grouped under a null model.
    """
    inputs = InputTables(spark, data_dir)
    return replies.compute_reliability(
        replies.match_replies(inputs.briefing_requests(), inputs.model_replies())
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each net flow in the stored snapshots with the current flow table.

    Returns one row per bridge row in a snapshot, with its ``position`` and both net flows to the cent. Drift
    means that flows were restated after the briefing was written. Truncated or malformed snapshots are skipped.
    """
    inputs = InputTables(spark, data_dir)
    return snapshots.compute_snapshot_drift(spread(inputs.briefings()), inputs.flows())


def briefing_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored briefing has 150 to 220 words and mentions only bridges in its evidence.

    ``unsupported_bridges`` lists bridges from the flow table that appear in the text but not in its snapshot,
    which suggests a model hallucination. If the snapshot cannot be parsed, every mentioned bridge is listed.
    """
    inputs = InputTables(spark, data_dir)
    return grounding.audit_grounding(spread(inputs.briefings()), inputs.flows())


def text_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per chain, how often the anomaly flag derived from briefing text agrees with the monitor.

    The text-derived flag is the one that is published, so ``text_only`` and ``monitor_only`` count the
    attestations that contradict the monitor.
    """
    inputs = InputTables(spark, data_dir)
    return audits.compute_flag_agreement(inputs.briefings(), inputs.anomalies())


def _load_routes(inputs: InputTables) -> DataFrame:
    return requests.assign_routes(load_requested_targets(inputs), inputs.anomalies())


def _load_routes_and_flows(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    routes, days = ScratchFolder(inputs.spark).save_and_measure(
        _load_routes(inputs), contrast.collect_distinct_days()
    )
    return routes, contrast.filter_to_trailing_weeks(inputs.flows(), days)
