"""Grounding checks for briefings: validate the word count and flag bridges that are missing from the evidence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    sort_array,
    struct,
    transform,
)

from tidegauge.functions.text import WHITE_SPACE
from tidegauge.operators.requests import TARGET_KEY
from tidegauge.operators.snapshots import with_quoted_flows
from tidegauge.sources.scratch import materialize
from tidegauge.sources.sizing import broadcast_if_small, prepare_skewed_join

MIN_WORDS, MAX_WORDS = 150, 220

# Only safe for lowercased names, which cannot contain the \E that would end the regex quoting.
_WHOLE_NAME_PATTERN = r"(?<![a-z0-9])\Q%s\E(?![a-z0-9])"
_TOKEN_PATTERN = "[a-z0-9]+|[^a-z0-9]"


def audit_grounding(
    briefings: DataFrame,
    flows: DataFrame,
    min_words: int = MIN_WORDS,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Report each briefing's word count, how many bridges in ``flows`` it mentions, and which its snapshot lacks.

    A mention is a case-insensitive match of the name with no adjacent ASCII letter or digit. To avoid searching
    every text for every name, a name is only a candidate if the text contains its rarest token.
    """
    texts = briefings.withColumn("text", lower(coalesce("summary_text", lit(""))))
    candidates = (
        texts.select(*TARGET_KEY, _explode_tokens("text"))
        .join(broadcast_if_small(_select_rarest_tokens(flows)), "token")
        .groupBy(*TARGET_KEY)
        .agg(collect_list("name").alias("candidates"))
    )
    matches = F.filter(
        "candidates",
        lambda name: regexp_like("text", format_string(_WHOLE_NAME_PATTERN, name)),
    )
    briefing_stats = with_quoted_flows(texts).select(
        *TARGET_KEY,
        "text",
        regexp_count("text", lit(f"[^{WHITE_SPACE}]+")).cast("bigint").alias("words"),
        array_distinct(transform("quotes", lambda quote: lower(quote["bridge"]))).alias(
            "supported"
        ),
    )
    mentions = briefing_stats.join(candidates, TARGET_KEY, "left").withColumn(
        "named", coalesce(matches, array())
    )
    unsupported = sort_array(array_except("named", coalesce("supported", array())))
    return mentions.select(
        *TARGET_KEY,
        "words",
        col("words").between(min_words, max_words).alias("length_ok"),
        array_size("named").cast("bigint").alias("named_bridges"),
        isnotnull("supported").alias("evidence_readable"),
        unsupported.cast("array<string>").alias("unsupported_bridges"),
    )


def _select_rarest_tokens(flows: DataFrame) -> DataFrame:
    """Return each bridge ``name`` with its rarest ``token``, the one shared by the fewest other names."""
    name_tokens = (
        flows.select(lower("bridge").alias("name"))
        .distinct()
        .select("name", _explode_tokens("name"))
    )
    token_frequencies = name_tokens.join(
        prepare_skewed_join(name_tokens.groupBy("token").count()), "token"
    )
    rarest_token = F.min(struct("count", -length("token"), "token"))["token"]
    return materialize(
        token_frequencies.groupBy("name").agg(rarest_token.alias("token"))
    )


def _explode_tokens(text_col: str) -> Column:
    """Explode text into distinct tokens: runs of ASCII letters and digits, or any other single character."""
    return explode(
        array_distinct(regexp_extract_all(text_col, lit(_TOKEN_PATTERN), 0))
    ).alias("token")
