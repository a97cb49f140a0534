"""Score bridges against their own history and select the anomalies to cover in a briefing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnan,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tidegauge.functions.days import preceding_days_window
from tidegauge.operators.rows import top_k

HISTORY_DAYS = 30
MAX_ANOMALOUS_BRIDGES = 12

_ROUNDING_TOLERANCE = (
    1e-12  # Flag scores exactly at the threshold despite floating-point error
)


def score_bridges(
    flows: DataFrame,
    days: int = HISTORY_DAYS,
    min_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute the z-score of each bridge's daily net flow against the previous ``days`` calendar days.

    Days without flows are skipped rather than counted as zero. The score is null with fewer than ``min_days``
    prior values, or when they are all equal. The result can replace an external monitor's output.
    """
    history_window = preceding_days_window(["chain", "bridge"], days)
    net = col("net").cast("double")
    rolling_stats = (
        flows.groupBy("day", "chain", "bridge")
        .agg(F.sum("net_amount_usd").alias("net"))
        .select(
            "day",
            "chain",
            "bridge",
            net.alias("net_usd"),
            count("net").over(history_window).cast("int").alias("history_days"),
            avg(net).over(history_window).alias("mean"),
            stddev_samp(net).over(history_window).alias("spread"),
        )
    )
    zscore = when(
        col("history_days") >= min_days, try_divide(expr("net_usd - mean"), "spread")
    )
    is_anomaly = coalesce(F.abs(zscore) >= threshold - _ROUNDING_TOLERANCE, lit(False))
    return rolling_stats.withColumns(
        {"zscore_30d": zscore, "is_anom_bridge": is_anomaly}
    ).drop("mean", "spread")


def score_day(flows: DataFrame, day: date) -> DataFrame:
    """Run ``score_bridges`` for one day, reading only that day and its lookback window."""
    recent_flows = flows.filter(
        col("day").between(day - timedelta(days=HISTORY_DAYS), day)
    )
    return score_bridges(recent_flows).filter(col("day") == day)


def get_top_anomalous_bridges(
    anomalies: DataFrame, k: int = MAX_ANOMALOUS_BRIDGES
) -> DataFrame:
    """Return the top ``k`` flagged rows per day and chain, by absolute z-score and then absolute net flow."""
    flagged = anomalies.filter(
        "is_anom_bridge AND day IS NOT NULL AND chain IS NOT NULL"
    ).withColumns(
        {
            "abs_zscore": _abs_or_null("zscore_30d"),
            "abs_net_usd": _abs_or_null("net_usd"),
        }
    )
    sort_cols = [
        desc_nulls_last("abs_zscore"),
        desc_nulls_last("abs_net_usd"),
        asc_nulls_last("bridge"),
    ]
    ranked = top_k(flagged, ["day", "chain"], sort_cols, k)
    return ranked.select("day", "chain", "rank", "bridge", "abs_zscore", "abs_net_usd")


def _abs_or_null(col_name: str) -> Column:
    """Return the absolute value, mapping NaN to null because Spark sorts NaN above every number."""
    return when(~isnan(col_name), F.abs(col_name))
