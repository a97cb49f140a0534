"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tidegauge.llm import bpe, secret_scan, url_filter
from tidegauge.llm.embedding_dedup import group_similar_vectors
from tidegauge.llm.html_text import extract_main_text
from tidegauge.llm.mixing import mix_sources, rotating_weights
from tidegauge.llm.quality_classifier import fit_quality_model, score_quality
from tidegauge.llm.quality_rules import evaluate_quality
from tidegauge.llm.text_dedup import TextSimilarity, group_near_duplicates
from tidegauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.sizing import spread

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL reference implementation of a query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return extract_main_text(spread(read_table(spark, data_dir, "pages"))).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(
        _read_documents(spark, data_dir), rotating_weights(*SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    documents = _read_documents(spark, data_dir)
    return _with_holdout_flag(
        score_quality(
            documents, fit_quality_model(documents, _training_labels(spark, data_dir))
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        literal_rows(spark, url_filter.RULES_SCHEMA, URL_RULES),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), bpe.ByteBpeTokenizer.load()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, using the document as repository and its source as owner.

    The per-kind counts and ``base_sha256`` cover only the base pattern matches, whose spans include the full match.
    ``spans`` adds a span of kind ``live`` for each value that looks generated and is not widely copied.
    """
    kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.tentative
    ]

    def select_spans(
        field: str, values: list[str], start_field: str = "start"
    ) -> Column:
        def to_span(finding: Column) -> Column:
            rank = array_position(lit([*kinds, secret_scan.LIVE]), finding[field])
            text = concat_ws(":", finding[field], finding[start_field], finding["end"])
            return struct(
                finding[start_field].alias("start"),
                rank.alias("rank"),
                text.alias("text"),
            )

        return array_distinct(
            transform(
                F.filter("findings", lambda finding: finding[field].isin(values)),
                to_span,
            )
        )

    def format_spans(*span_arrays: Column) -> Column:
        return array_join(sort_array(concat(*span_arrays))["text"], ",")

    base_spans = select_spans("kind", kinds, "match_start")
    live_spans = select_spans("verdict", [secret_scan.LIVE])
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(select_spans("kind", [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(base_spans, live_spans).alias("spans"),
        size(live_spans).cast("long").alias("n_live"),
        size(select_spans("verdict", [secret_scan.EXAMPLE]))
        .cast("long")
        .alias("n_example"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with a cosine similarity of at least 0.95, and return each vector's links and resulting group."""
    # Keep the stored schema: single-precision vectors halve the shuffle size.
    return group_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share at least 80% of their word bigrams."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), TextSimilarity(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model fitted on the training split."""
    documents = _read_documents(spark, data_dir)
    return _with_holdout_flag(
        score_toxicity(
            documents, fit_toxicity_model(documents, _training_labels(spark, data_dir))
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and outlier checks."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag the deterministic 25% of ids whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _with_holdout_flag(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
