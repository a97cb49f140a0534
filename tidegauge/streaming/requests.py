"""Streaming job that matches briefing requests with the text model's replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tidegauge.concurrency import run_concurrently
from tidegauge.operators.replies import (
    NO_REPLY,
    union_requests_and_replies,
    aggregate_by_request,
    derive_outcomes,
)
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prefilter_by_broadcast
from tidegauge.sources.tables import Table, TableSpec, partition_by_period
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

REQUEST_OUTCOMES = TableSpec(
    "request_outcomes",
    "request_id bigint, outcome string, model string, wait_seconds double, received_at timestamp, received_on date",
    keys=("request_id",),
    partition_by=("received_on",),
    cluster_by=("request_id",),
)

EARLY_REPLIES = TableSpec(
    "early_replies",
    "request_id bigint, model string, replied_at timestamp, verdict string",
    keys=("request_id",),
    partition_by=(partition_by_period("replied_at", days=30),),
    cluster_by=("request_id",),
)


def start_request_outcomes(
    warehouse: Warehouse,
    requests: DataFrame,
    replies: DataFrame,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Maintain one row per request in ``REQUEST_OUTCOMES``, whether the request or its reply arrives first.

    The query keeps no streaming state. Unmatched requests are stored in that table and unmatched replies in
    ``EARLY_REPLIES``. Both are sorted by request ID, so each micro-batch reads only its own ID range.
    """
    outcomes_table, early_replies_table = map(
        warehouse.table, (REQUEST_OUTCOMES, EARLY_REPLIES)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            pruning_stats = struct(
                F.min("request_id"),
                F.max("request_id"),
                early_replies_table.partition_values(),
            )
            incoming_df, (min_id, max_id, periods) = scratch.save_and_measure(
                aggregate_by_request(batch_df), pruning_stats
            )
            ids_df = incoming_df.select("request_id")

            def read_candidates(table: Table) -> DataFrame:
                return prefilter_by_broadcast(
                    table.read().filter(col("request_id").between(min_id, max_id)),
                    ids_df,
                    "request_id",
                )

            stored_requests_df = read_candidates(outcomes_table).select(
                "request_id", "received_at", "outcome"
            )
            early_replies_df = read_candidates(early_replies_table).withColumn(
                "is_early", lit(True)
            )
            merged_df = aggregate_by_request(
                incoming_df, stored_requests_df, early_replies_df
            ).join(ids_df, "request_id", "left_semi")
            pending_df = scratch.save(
                merged_df.filter(coalesce("outcome", lit(NO_REPLY)) == NO_REPLY)
            )
            run_concurrently(
                warehouse.spark,
                lambda: outcomes_table.upsert(derive_outcomes(pending_df)),
                lambda: early_replies_table.append(
                    pending_df.filter("received_at IS NULL AND is_early IS NULL")
                ),
            )
        early_replies_table.tidy(periods)

    return start(
        union_requests_and_replies(requests, replies),
        warehouse,
        "request_outcomes",
        write_batch,
        pace,
    )


def request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the current outcome of each request."""
    return warehouse.read(REQUEST_OUTCOMES).drop("received_at", "received_on")
