"""Ingest and deduplicate a transfer feed with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, isnull, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.days import local_day
from tidegauge.operators.transfers import lowercase_addresses
from tidegauge.settings import TIME_ZONE
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import broadcast_if_small
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import TRANSFER_KEY, Warehouse
from tidegauge.streaming.memory import build_bucket_filter, collect_buckets
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

_BUCKET_SECONDS = 300

LANDED_TRANSFERS = TableSpec(
    "landed_transfers",
    """transaction_hash string, log_index bigint, block_number bigint, block_timestamp timestamp, day date,
       token_address string, from_address string, to_address string, value string""",
    keys=TRANSFER_KEY,
    partition_by=("day",),
    cluster_by=("block_timestamp",),
)


def start_landing(
    warehouse: Warehouse,
    transfers: DataFrame,
    time_zone: str = TIME_ZONE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Append each transfer to ``LANDED_TRANSFERS`` exactly once, with lowercase addresses.

    A duplicate can arrive arbitrarily late but always has the same block as the original. The query
    therefore deduplicates against the target table and keeps no streaming state: each micro-batch
    scans only the time buckets it overlaps and shuffles only the stored rows for its own blocks.
    """
    landed_table = warehouse.table(LANDED_TRANSFERS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if landed_table.is_empty():
            landed_table.append(batch_df.distinct())
            return
        with ScratchFolder(batch_df.sparkSession) as scratch:
            blocks_df = batch_df.selectExpr(
                "day", "block_timestamp", "block_number AS block"
            ).distinct()
            pruning_stats = struct(
                landed_table.partition_values(),
                collect_buckets(unix_seconds("block_timestamp"), _BUCKET_SECONDS),
            )
            blocks_df, (days, bucket_starts) = scratch.save_and_measure(
                blocks_df, pruning_stats
            )
            time_filter = build_bucket_filter(
                "block_timestamp",
                bucket_starts,
                _BUCKET_SECONDS,
                "timestamp_seconds({})",
            )
            candidates_df = landed_table.read(days).filter(
                time_filter | isnull("block_timestamp")
            )
            same_block = expr("block_number <=> block")
            stored_df = candidates_df.join(
                broadcast_if_small(blocks_df.select("block")), same_block, "left_semi"
            )
            # A single aggregation deduplicates both within the batch and against stored rows.
            combined_df = batch_df.withColumn("stored", lit(False)).unionByName(
                stored_df.withColumn("stored", lit(True))
            )
            landed_table.append(
                combined_df.groupBy(*batch_df.columns)
                .agg(bool_or("stored").alias("stored"))
                .filter("NOT stored")
            )
        landed_table.tidy(days)

    normalized_df = lowercase_addresses(transfers).select(
        *TRANSFER_KEY, local_day("block_timestamp", time_zone).alias("day")
    )
    return start(normalized_df, warehouse, "landing", write_batch, pace)
