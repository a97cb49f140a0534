"""Aggregate the flow table into weekly drill-downs, running balances and cross-chain balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    get,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from tidegauge.functions import money
from tidegauge.operators.contrast import ALL_NAMES
from tidegauge.sources.scratch import materialize

_LEVELS = ("total", "chain", "bridge", "token")
_DIMENSIONS = ("chain", "bridge", "token_symbol")


def compute_weekly_drilldown(flows: DataFrame) -> DataFrame:
    """Roll up totals per week (starting Monday) at four levels, with each row's share of its parent's volume."""
    amounts = {f"{side}_usd": f"{side}_amount_usd" for side in ("in", "out", "net")}
    sums = [
        *(money.sum_amounts(name).alias(name) for name in amounts),
        F.sum("tx_count").alias("tx_count"),
    ]
    # Pre-aggregate by week so that the grouping sets expand weekly rows rather than daily rows.
    totals = materialize(
        flows.withColumnsRenamed(
            {source_name: name for name, source_name in amounts.items()}
        )
        .groupBy(trunc("day", "week").alias("week"), *_DIMENSIONS)
        .agg(*sums)
        .groupingSets(
            [["week", *_DIMENSIONS[:depth]] for depth in range(len(_LEVELS))],
            "week",
            *_DIMENSIONS,
        )
        .agg(*sums)
    )
    path = array_compact(array(*_DIMENSIONS))
    depth = array_size(path)
    volume = col("in_usd").cast(money.TOTAL_TYPE) + col("out_usd").cast(
        money.TOTAL_TYPE
    )
    parents = totals.filter("token_symbol IS NULL").select(
        "week", path.alias("parent"), volume.alias("parent_volume")
    )
    return (
        totals.withColumn("parent", when(depth > 0, F.slice(path, 1, depth - 1)))
        .join(parents, ["week", "parent"], "left")
        .select(
            "week",
            get(lit(list(_LEVELS)), depth).alias("level"),
            *(coalesce(name, lit(ALL_NAMES)).alias(name) for name in _DIMENSIONS),
            *amounts,
            "tx_count",
            money.ratio(volume, col("parent_volume")).alias("volume_share"),
        )
    )


def compute_running_net(flows: DataFrame) -> DataFrame:
    """Compute each bridge's daily cumulative net inflow and drawdown through the last day in the table.

    Running totals are computed over active days only, then forward-filled across inactive days.
    """
    window = Window.partitionBy("chain", "bridge").orderBy("day")
    last_day = flows.agg(F.max("day")).scalar()
    peak = greatest(F.max("running_net_usd").over(window), lit(0))
    active_days = (
        flows.groupBy("day", "chain", "bridge")
        .agg(money.sum_amounts("net_amount_usd").alias("net_usd"))
        .withColumns(
            {
                "running_net_usd": F.sum("net_usd").over(window),
                "next_day": lead("day").over(window),
            }
        )
        .withColumn("drawdown_usd", money.difference(peak, col("running_net_usd")))
        .withColumn("until", coalesce(date_sub("next_day", 1), last_day))
    )
    filled = active_days.select(
        "*", posexplode(sequence("day", "until")).alias("quiet_days", "calendar_day")
    )
    return filled.select(
        col("calendar_day").alias("day"),
        "chain",
        "bridge",
        expr("if(quiet_days = 0, net_usd, 0)").alias("net_usd"),
        "running_net_usd",
        "drawdown_usd",
    )


def compute_cross_chain_balance(flows: DataFrame) -> DataFrame:
    """Compare source chains (net inflow) with destination chains (net outflow) per day and bridge."""
    net = col("net")
    is_source, is_destination = net > 0, net < 0

    def get_top_chain(condition: Column) -> Column:
        return F.min(when(condition, struct(-F.abs(net), "chain")))["chain"]

    per_chain = flows.groupBy("day", "bridge", "chain").agg(
        money.sum_amounts("net_amount_usd").alias("net")
    )
    return per_chain.groupBy("day", "bridge").agg(
        count("*").alias("chains"),
        count_if(is_source).alias("source_chains"),
        count_if(is_destination).alias("destination_chains"),
        money.sum_amounts(when(is_source, net)).alias("entered_usd"),
        money.sum_amounts(when(is_destination, -net)).alias("left_usd"),
        money.sum_amounts(net).alias("imbalance_usd"),
        get_top_chain(is_source).alias("top_source"),
        get_top_chain(is_destination).alias("top_destination"),
    )
