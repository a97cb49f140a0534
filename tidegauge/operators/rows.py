"""Skew-resistant helpers for ranking, numbering and reshaping rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    least,
    lit,
    log1p,
    named_struct,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

_REPEAT_CHUNK_SIZE = 65_536


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate a group's values into an array ordered by ``rank``, preserving nulls."""
    ranked = sort_array(
        collect_list(named_struct(lit("rank"), "rank", lit("value"), value))
    )
    return ranked["value"]


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    section: Sequence[Column],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add running totals within each ``keys`` group without sorting the whole group in one task.

    For each measure, adds ``<measure>_before`` (the sum over preceding rows in ``order``) and
    ``<measure>_overall`` (the group total). The ``section`` expressions split a group into buckets and
    must be non-null and non-decreasing along ``order``. Rows are sorted only within their bucket, then
    offset by the totals of preceding buckets. ``rows`` is read twice, so it must be deterministic.
    """
    dtypes = dict(rows.dtypes)
    bucket_columns = {f"_section_{index}": value for index, value in enumerate(section)}
    rows = rows.withColumns(bucket_columns)
    bucket_keys = [*keys, *bucket_columns]

    group_window = Window.partitionBy(*keys).orderBy(*bucket_columns)
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        rows.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_buckets).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name)
                .over(all_buckets)
                .cast(dtypes[name])
                .alias(f"{name}_overall")
                for name in measures
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(name: str) -> Column:
        offset = zeroifnull(f"{name}_before").cast(dtypes[name])
        sum_in_bucket = coalesce(F.sum(name).over(preceding_rows), lit(0)).cast(
            dtypes[name]
        )
        return (offset + sum_in_bucket).cast(dtypes[name])

    # The window already requires a shuffle by bucket, so a sort-merge join can share that shuffle.
    joined = rows.join(bucket_offsets.hint("merge"), bucket_keys)
    return joined.withColumns(
        {f"{name}_before": sum_preceding(name) for name in measures}
    ).drop(*bucket_columns)


def magnitude_bucket(size: Column | str, per_doubling: int) -> Column:
    """Build a log-scale bucket to use as ``section`` for rows in descending order of a non-negative ``size``."""
    return -floor(log1p(size) * (per_doubling / math.log(2)))


def range_bucket(rows: DataFrame, key: Column, num_boundaries: int = 64) -> Column:
    """Build a range bucket to use as ``section`` for rows ordered by a non-null ``key``.

    Bucket boundaries are sampled from the data, which triggers a Spark job.
    """
    sampled = (
        rows.select(key.alias("key"))
        .distinct()
        .orderBy(xxhash64("key"))
        .limit(num_boundaries)
    )
    boundaries = sorted(row.key for row in sampled.collect())

    def bisect(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(key < lit(boundaries[middle]), bisect(low, middle)).otherwise(
            bisect(middle + 1, high)
        )

    return bisect(0, len(boundaries))


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a projection copies the projected expressions into the filter. This does
    not happen through a generator, so the columns are produced by a single-row generator.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(computed)))


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the value in ``count_column``, exploding in chunks to limit array size."""
    chunks = rows.filter(col(count_column) > 0).withColumn(
        "_left", explode(sequence(count_column, lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    )
    chunk_array = array_repeat(
        lit(0), least("_left", lit(_REPEAT_CHUNK_SIZE)).cast("int")
    )
    return chunks.withColumn("_copy", explode(chunk_array)).drop(
        count_column, "_left", "_copy"
    )


def classify_upsert_actions(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key in ``updates`` with its upsert ``action``: updated if in ``existing``, else inserted."""
    existing_keys = existing.select(*keys, lit("updated").alias("action"))
    return (
        updates.select(*keys)
        .join(existing_keys, list(keys), "left")
        .fillna("inserted", "action")
    )
