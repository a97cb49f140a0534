"""Bounded, deterministic sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64


def seeded_sample(
    rows: DataFrame, key: str, sample_size: int, row_count: int, seed: int = 0
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, ordered by hash.

    ``rows`` must contain ``row_count`` rows with distinct keys. Rows are prefiltered by a hash threshold so
    that the total task output does not grow with the number of tasks.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = min(1.0, (2 * sample_size + 100) / max(row_count, 1))
    return (
        rows.filter(key_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def get_valid_labels(labels: DataFrame, label_column: str, id_column: str) -> DataFrame:
    """Return one ``id, label`` row per id, ignoring labels other than 0 and 1 and ids with conflicting labels."""
    label = col(label_column).cast("int")
    valid_df = labels.filter(col(id_column).isNotNull() & label.isin(0, 1))
    per_id_df = valid_df.groupBy(col(id_column).alias("id")).agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    return per_id_df.filter("label = most").drop("most")
