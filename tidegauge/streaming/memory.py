"""Helpers for table-backed streaming state, which allows arbitrarily late rows to be processed.

Stored rows are tagged with their micro-batch ID. A retried batch reads only state from earlier batches, so
retries are idempotent.
"""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, pmod

from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import Table

_MAX_RANGES = 32


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as the ``batch`` column."""
    return rows.withColumn("batch", lit(batch_id))


def filter_before_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows from micro-batches before ``batch_id``, without the ``batch`` column."""
    return rows.filter(col("batch") < batch_id).drop("batch")


def append_to_journal(
    journal: Table, rows: DataFrame, batch_id: int, partitions: Collection[str]
) -> None:
    """Idempotently append a micro-batch's materialized rows, then compact ``partitions``, which must cover them."""
    journal.insert_new(
        with_batch_id(rows, batch_id),
        among=journal.read(partitions).filter(col("batch") == batch_id),
    )
    journal.tidy(partitions)


def update_running_sums(
    sums_table: Table,
    rows: DataFrame,
    batch_id: int,
    partitions: Collection[str],
    scratch: ScratchFolder,
) -> DataFrame:
    """Add a micro-batch to the per-key running sums and return the totals for ``partitions`` with a ``changed`` flag.

    Each key has at most two stored rows: the subtotal of the latest batch and the sum of all earlier batches.
    """
    prior_df = filter_before_batch(sums_table.read(partitions), batch_id)
    keys = list(sums_table.spec.keys)
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in prior_df.drop(*keys).dtypes
    ]
    combined_df = with_batch_id(prior_df, batch_id - 1).unionByName(
        with_batch_id(rows.select(prior_df.columns), batch_id)
    )
    subtotals_df = scratch.save(combined_df.groupBy(*keys, "batch").agg(*sum_exprs))
    sums_table.replace_partitions(subtotals_df)
    return subtotals_df.groupBy(keys).agg(
        *sum_exprs, (F.max("batch") == batch_id).alias("changed")
    )


def collect_buckets(value: Column | str, width: int) -> Column:
    """Aggregate values into the distinct lower bounds of their ``width``-sized buckets, for ``build_bucket_filter``."""
    return collect_set(coalesce(value) - pmod(value, lit(width)))


def build_bucket_filter(
    column: str, bucket_starts: Sequence[int], width: int, literal_template: str = "{}"
) -> Column:
    """Build a predicate that covers the buckets with at most ``_MAX_RANGES`` ranges of ``column``.

    If the table is sorted by that column, predicate pushdown lets Parquet skip the data outside these ranges.
    """
    bucket_starts = sorted(bucket_starts)
    gaps = [
        (low + width, high)
        for low, high in pairwise(bucket_starts)
        if low + width < high
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    edges = (
        [
            bucket_starts[0],
            *(edge for gap in widest_gaps for edge in gap),
            bucket_starts[-1] + width,
        ]
        if bucket_starts
        else []
    )
    bounds = [literal_template.format(edge) for edge in edges]
    predicates = (
        f"({column} >= {low} AND {column} < {high})"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(predicates) or "false")
