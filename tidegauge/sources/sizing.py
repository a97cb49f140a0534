"""Size estimates for choosing broadcast joins and partition counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

BROADCAST_BYTES = 32 * 2**20

_COMPRESSION_MARGIN = 64  # estimates are based on compressed file sizes
_WORTH_NARROWING_RATIO = 16
_WORTH_NARROWING_BYTES = 2 * 2**20
_MIN_SPLIT_INPUT_BYTES = (
    4 * 2**20
)  # by default, Spark reads a smaller file in a single task
_MIN_TASK_BYTES = 2**18
_MAX_TASK_BYTES = 64 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, as shown by ``explain("cost")``. Runs no job and ignores row filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether ``rows`` fits in ``limit`` bytes. Runs a job to measure it unless the size estimate is tiny."""
    if estimate_size_bytes(rows) * _COMPRESSION_MARGIN <= limit:
        return True
    measured_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (measured_bytes or 0) <= limit


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the lookup table fits in ``limit`` bytes, and a sort-merge join otherwise."""
    return (
        broadcast(rows)
        if fits_broadcast(rows, limit)
        else prepare_skewed_join(rows).hint("merge")
    )


def prepare_skewed_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join against data with skewed keys.

    Adaptive query execution splits a skewed key across tasks only if both join inputs come directly
    from a shuffle. An input that was just aggregated by the join key would not, so it is rebalanced.
    """
    return lookup_df.hint("rebalance")


def prefilter_by_broadcast(
    large_df: DataFrame, probe: DataFrame, join_on: Column | str | list[str]
) -> DataFrame:
    """Filter ``large_df`` with a broadcast semi-join on ``probe`` if worthwhile; otherwise return it unchanged.

    This avoids shuffling all of a large table when only a few keys are looked up in it.
    """
    probe_bytes = estimate_size_bytes(probe)
    should_prefilter = estimate_size_bytes(large_df) > max(
        _WORTH_NARROWING_RATIO * probe_bytes, _WORTH_NARROWING_BYTES
    )
    if should_prefilter and probe_bytes <= BROADCAST_BYTES and fits_broadcast(probe):
        return large_df.join(broadcast(probe), join_on, "left_semi")
    return large_df


def task_count(rows: DataFrame) -> int:
    """Choose a partition count for a stored table: up to one per core as it grows, and more if it is large."""
    size_bytes = estimate_size_bytes(rows)
    usable_cores = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return max(1, usable_cores, size_bytes // _MAX_TASK_BYTES)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table before expensive per-row work if its scan would leave most cores idle.

    Text compresses so well that one Parquet row group, which only one task can read, may take minutes
    to parse or hash. A table with enough files or row groups is returned unchanged.
    """
    num_tasks = task_count(df)
    if (
        num_tasks > df.sparkSession.sparkContext.defaultParallelism
        or num_tasks <= 2 * len(df.inputFiles())
    ):
        return df
    partition_ids_df = df.select(spark_partition_id()).distinct()
    if (
        estimate_size_bytes(df) > _MIN_SPLIT_INPUT_BYTES
        and num_tasks <= 2 * partition_ids_df.count()
    ):
        return df
    return df.repartition(num_tasks)
