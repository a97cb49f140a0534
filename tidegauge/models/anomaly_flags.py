"""A surrogate model for the external anomaly monitor, trained on its historical flags."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    log1p,
    stddev,
    try_divide,
    zeroifnull,
)

from tidegauge.functions.days import preceding_days_window
from tidegauge.models.fitting import MAX_ITERATIONS, fit_probability
from tidegauge.sources.scratch import materialize

_KEY = ["day", "chain", "bridge"]
_HISTORY_DAYS = 30


def build_bridge_day_features(flows: DataFrame) -> DataFrame:
    """Compute each bridge's daily flow imbalance and deviation from its trailing month, with no look-ahead."""
    net = zeroifnull("net_amount_usd").cast("double")
    volume = expr(
        "abs(double(zeroifnull(in_amount_usd))) + abs(double(zeroifnull(out_amount_usd)))"
    )
    token_window = preceding_days_window(
        ["chain", "bridge", "token_symbol"], _HISTORY_DAYS
    )
    per_token = flows.withColumns({"net": net, "volume": volume})
    per_token = per_token.withColumn(
        "token_surge", _log_deviation_from_mean("volume", token_window)
    )

    bridge_window = preceding_days_window(["chain", "bridge"], _HISTORY_DAYS)
    zscore = try_divide(
        col("net") - avg("net").over(bridge_window), stddev("net").over(bridge_window)
    )
    avg_log_volume = coalesce(
        avg(_log_magnitude("volume")).over(bridge_window), _log_magnitude("volume")
    )
    features = {
        "token_surge": col("token_surge"),
        "net_surge": _log_deviation_from_mean("net", bridge_window),
        "volume_surge": _log_deviation_from_mean("volume", bridge_window),
        "count_surge": _log_deviation_from_mean("tx_count", bridge_window),
        "net_to_usual_volume": _log_magnitude("net") - avg_log_volume,
        "imbalance": try_divide(F.abs("net"), greatest("volume", F.abs("net"))),
        "log_zscore": _log_magnitude(zscore),
    }
    return (
        per_token.groupBy(*_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("net", "volume", "tx_count")),
            F.max("token_surge").alias("token_surge"),
        )
        .select(*_KEY, *(value.alias(name) for name, value in features.items()))
        .fillna(0.0)
    )


def score_flags(
    flows: DataFrame,
    anomalies: DataFrame,
    test_days: int = 30,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the monitor's ``label`` and the model's ``score`` per labelled bridge-day in the last ``test_days`` days.

    The model is trained on earlier days, and the flags for those days are the only monitor output it uses.
    """
    labels = (
        anomalies.groupBy(*_KEY)
        .agg(bool_or("is_anom_bridge").alias("label"))
        .filter("label IS NOT NULL")
    )
    features = build_bridge_day_features(flows)
    held_out = col("day") > date_sub(flows.agg(F.max("day")).scalar(), test_days)
    examples = materialize(features.join(labels, _KEY).withColumn("held_out", held_out))
    score = fit_probability(
        examples.filter("NOT held_out"),
        features.drop(*_KEY).columns,
        "label",
        0.01,
        max_iterations,
    )
    return examples.filter("held_out").select(*_KEY, "label", score.alias("score"))


def _log_magnitude(value: Column | str) -> Column:
    return log1p(F.abs(value))


def _log_deviation_from_mean(col_name: str, window: WindowSpec) -> Column:
    return _log_magnitude(col_name) - avg(_log_magnitude(col_name)).over(window)
