"""Forecast daily volume per bridge and token from historical flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    expm1,
    expr,
    greatest,
    lag,
    least,
    lit,
    log1p,
    weekday,
)

from tidegauge.functions import money
from tidegauge.models.fitting import fit_linear
from tidegauge.operators.flows import FLOW_KEY
from tidegauge.sources.scratch import materialize

_MAX_LOG_VOLUME = 70.0  # exceeds the logarithm of any stored amount


def forecast_volume(flows: DataFrame, test_days: int = 14) -> DataFrame:
    """Return one-day-ahead forecasts for the last ``test_days`` days, from a model trained on earlier days.

    Log volume is modelled as the expanding mean for the bridge and token, plus a residual predicted from
    the weekday and from how far recent moving averages deviate from that mean.
    """
    window = Window.partitionBy("chain", "bridge", "token_symbol").orderBy("day")
    volume = col("in_amount_usd").cast(money.TOTAL_TYPE) + col("out_amount_usd").cast(
        money.TOTAL_TYPE
    )
    level = avg("log_volume").over(window.rowsBetween(Window.unboundedPreceding, -1))
    features = {
        f"last_{n}": avg("log_volume").over(window.rowsBetween(-n, -1)) - level
        for n in (1, 4, 14)
    }
    features |= {
        f"weekday_{n}": (weekday("day") == n).cast("double") for n in range(1, 7)
    }

    examples = materialize(
        flows.select(*FLOW_KEY, volume.cast("double").alias("volume_usd"))
        .filter("volume_usd >= 0")
        .withColumn("log_volume", log1p("volume_usd"))
        .withColumns(
            {
                "last_volume_usd": lag("volume_usd").over(window),
                "level": level,
                **features,
            }
        )
        .filter("last_volume_usd IS NOT NULL")
        .withColumn(
            "held_out",
            col("day") > date_sub(flows.agg(F.max("day")).scalar(), test_days),
        )
    )
    residual = fit_linear(
        examples.filter("NOT held_out"),
        list(features),
        expr("log_volume - level"),
        0.05,
    )
    log_forecast = least(
        greatest(col("level") + residual, lit(0.0)), lit(_MAX_LOG_VOLUME)
    )
    return examples.filter("held_out").select(
        *FLOW_KEY,
        "volume_usd",
        "last_volume_usd",
        expm1(log_forecast).alias("predicted_usd"),
    )
