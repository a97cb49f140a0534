"""Build briefing text from the model's reply, falling back to a fixed template if it is unusable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    format_string,
    isnull,
    length,
    lit,
    nvl2,
    substring,
    when,
)

from tidegauge.functions.text import null_if_empty, strip_whitespace
from tidegauge.operators.evidence import get_top_flows
from tidegauge.operators.requests import CONTRAST_ROUTE, TARGET_KEY, choose_by_route
from tidegauge.operators.rows import collect_in_rank_order
from tidegauge.sources.sizing import broadcast_if_small, prefilter_by_broadcast

TEMPLATE_FLOWS = 5
MAX_MESSAGE_CHARS = 3_900

# Fallback template lines. Published digests cover this text, so any edit changes the hash.
TITLE_LINE = "[Cross-Chain Flow Briefing | %s]"
ANOMALY_CONCLUSION = "Conclusion: Anomaly detected but model failed (fallback)."
CONTRAST_CONCLUSION = "Conclusion: No significant anomaly."
FLOWS_HEADING = "Top flows:"
FLOW_LINE = "- %s/%s %s: net≈%s, tx=%s, wallets=%s"
NO_FLOWS_LINE = "Top flows: none."
ACTION_LINE = "Action: keep watching major bridges/tokens; set threshold alerts for large addresses."
MISSING_VALUE = "None"

# Status codes that callers depend on, as (anomaly route, contrast route).
MODEL_REASONS = ("", "no_anomaly")
FALLBACK_REASONS = ("vertex_failed", "no_anomaly_fallback")


def with_template_text(routes: DataFrame, flows: DataFrame) -> DataFrame:
    """Add ``template_text`` listing each target's five largest flows, restricted to its flagged bridges, if any."""
    target_routes = broadcast_if_small(
        routes.select(*TARGET_KEY, "route", "anomaly_bridges")
    )
    eligible_flows = flows.join(target_routes, TARGET_KEY).filter(
        (col("route") == CONTRAST_ROUTE)
        | array_contains("anomaly_bridges", col("bridge"))
    )
    line_cols = (
        "chain",
        "bridge",
        "token_symbol",
        "net_usd",
        "tx_count",
        "unique_wallets",
    )
    line = format_string(
        FLOW_LINE,
        *(coalesce(col(c).cast("string"), lit(MISSING_VALUE)) for c in line_cols),
    )
    lines = (
        get_top_flows(eligible_flows, TEMPLATE_FLOWS)
        .groupBy(*TARGET_KEY)
        .agg(collect_in_rank_order(line).alias("lines"))
    )
    text = concat_ws(
        "\n",
        format_string(TITLE_LINE, col("day").cast("string")),
        choose_by_route(ANOMALY_CONCLUSION, CONTRAST_CONCLUSION),
        nvl2("lines", lit(FLOWS_HEADING), lit(NO_FLOWS_LINE)),
        "lines",
        lit(ACTION_LINE),
    )
    return (
        routes.join(lines, TARGET_KEY, "left")
        .withColumn("template_text", text)
        .drop("lines")
    )


def clean_reply_text() -> Column:
    """Return the trimmed reply text, or null if the call failed or the text is blank."""
    return when(isnull("error_text"), null_if_empty(strip_whitespace("reply_text")))


def with_summary(
    templated_df: DataFrame, replies: DataFrame, join_keys: Sequence[str] = TARGET_KEY
) -> DataFrame:
    """Add ``model``, ``fallback`` and ``summary_text``, which is the reply text or, on fallback, ``template_text``."""
    cleaned_replies = replies.select(
        *join_keys, "model", clean_reply_text().alias("model_text")
    )
    return (
        templated_df.join(cleaned_replies, list(join_keys), "left")
        .withColumns(
            {
                "fallback": isnull("model_text"),
                "summary_text": coalesce("model_text", "template_text"),
            }
        )
        .drop("model_text", "template_text")
    )


def with_recorded_summary(templated_df: DataFrame, replies: DataFrame) -> DataFrame:
    """Apply ``with_summary`` using the stored replies, deduplicated and joined on ``request_id``."""
    return with_summary(
        templated_df, replies.dropDuplicates(["request_id"]), ["request_id"]
    )


def filter_replies_for_targets(targets: DataFrame, replies: DataFrame) -> DataFrame:
    """Prefilter replies by the targets' request IDs to avoid shuffling them all. May return a superset."""
    return prefilter_by_broadcast(replies, targets.select("request_id"), "request_id")


def outcome_reason() -> Column:
    """Return the status code for a briefing's ``route`` and ``fallback``."""
    return when(col("fallback"), choose_by_route(*FALLBACK_REASONS)).otherwise(
        choose_by_route(*MODEL_REASONS)
    )


def messages(
    briefings: DataFrame,
    send_on_fallback: bool = False,
    max_chars: int = MAX_MESSAGE_CHARS,
) -> DataFrame:
    """Build a chat message per briefing, truncated to the channel's limit. Fallbacks are excluded by default."""
    if not send_on_fallback:
        briefings = briefings.filter("NOT fallback")
    return briefings.select(
        *TARGET_KEY,
        "request_id",
        substring("summary_text", 1, max_chars).alias("message"),
        (length("summary_text") > max_chars).alias("was_cut"),
    )
