"""Build a tokenised training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the previous stage's output. All but the last preserve the input columns, regardless of
their names. Per-row results are joined back on the id and a hash of the full row, so null and duplicate ids
are supported. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    equal_null,
    inline,
    length,
    lit,
    min_by,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tidegauge.llm import bpe, secret_scan
from tidegauge.llm.mixing import build_mixed_dataset, rotating_weights
from tidegauge.llm.quality_rules import evaluate_quality
from tidegauge.llm.queries import SOURCE_WEIGHTS, read_table
from tidegauge.llm.text_dedup import group_near_duplicates
from tidegauge.session import build_session
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import broadcast_if_small, spread


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts."""
    rejected_keys = (
        evaluate_quality(_with_row_key(spread(docs)), id_column="key")
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return (
        _with_row_key(docs)
        .join(broadcast_if_small(materialize(rejected_keys)), "key", "left_anti")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% five-word shingle similarity), with one row per id.

    Rows with a null id are not grouped and are only deduplicated on exact matches.
    """
    groups = group_near_duplicates(spread(docs))
    id_stats = groups.groupBy(col("doc_id").alias("id")).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))

    def join_on_id(ids_df: DataFrame, how: str) -> DataFrame:
        return _with_row_key(docs).join(
            broadcast_if_small(ids_df.select("id")), equal_null("doc_id", "id"), how
        )

    null_id_hash = when(col("doc_id").isNull(), col("key.content"))
    grouped_duplicates = join_on_id(duplicate_ids.filter("kept"), "left_semi").groupBy(
        "doc_id", null_id_hash
    )
    deduplicated_df = grouped_duplicates.agg(min_by("row", "key.content").alias("row"))
    return (
        join_on_id(duplicate_ids, "left_anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact all findings except widely copied examples and update ``n_chars`` on those rows. No rows are dropped."""
    sensitive_findings = F.filter(
        "findings", lambda finding: finding["verdict"] != secret_scan.EXAMPLE
    )
    spans = transform(
        sensitive_findings,
        lambda finding: struct(
            finding["start"].alias("start"), finding["end"].alias("end")
        ),
    )
    spans_df = secret_scan.scan_secrets(
        _with_row_key(spread(docs)), id_column="key"
    ).select("key", spans.alias("spans"))
    joined_df = _with_row_key(docs).join(
        broadcast_if_small(materialize(spans_df.filter("size(spans) > 0").distinct())),
        "key",
        "left",
    )
    masked_df = joined_df.withColumn("text", secret_scan.redact("text", "spans"))
    masked_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return masked_df.select(
        inline(array(when(col("spans").isNull(), col("row")).otherwise(masked_row)))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the source weights. Each document appears zero to three times."""
    return build_mixed_dataset(
        spread(docs), rotating_weights(*SOURCE_WEIGHTS), identity=_row_key()
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as token ids packed into 32-bit integers, and flag whether the round trip is lossless."""
    return bpe.encode_and_decode(spread(docs), bpe.ByteBpeTokenizer.load()).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "packed_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchFolder(spark)
        docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def _row_key() -> Column:
    """Build a join key from the row's id and a hash of all its columns."""
    metadata_json = to_json(struct("*").withField("text", col("text").isNull()))
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(metadata_json, "text").alias("content"),
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, the join ``key``, and the full ``row`` nested to avoid name collisions."""
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        struct("*").alias("row"),
        _row_key().alias("key"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask, mix and tokenise a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised mix")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(arguments.output)
