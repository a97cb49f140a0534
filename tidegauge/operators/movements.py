"""Temporal and cross-bridge patterns: rebalancing, bridge hops, activity bursts and hourly surges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from tidegauge.functions import money
from tidegauge.functions.days import seconds_between
from tidegauge.operators.address_book import get_bridge_addresses
from tidegauge.operators.legs import LEG_COLUMNS, inflow_usd, outflow_usd
from tidegauge.settings import CHAIN
from tidegauge.sources.sizing import broadcast_if_small

MAX_HOP_SECONDS = 3_600
MAX_BURST_GAP_SECONDS = 1_800


def compute_rebalancing_flows(
    legs: DataFrame, book: DataFrame, chain: str = CHAIN
) -> DataFrame:
    """Aggregate daily amounts sent directly between bridge addresses, which are not user flows."""
    receivers = get_bridge_addresses(book, chain).selectExpr(
        "bridge_address AS wallet", "bridge AS to_bridge"
    )
    return (
        legs.filter("is_outflow")
        .join(broadcast_if_small(receivers.distinct()), "wallet")
        .groupBy("day", col("bridge").alias("from_bridge"), "to_bridge", "token_symbol")
        .agg(
            count("*").alias("legs"),
            money.sum_amounts("amount_usd").alias("amount_usd"),
        )
    )


def find_bridge_hops(legs: DataFrame, max_seconds: int = MAX_HOP_SECONDS) -> DataFrame:
    """Aggregate, per day and route, deposits whose wallet last withdrew from another bridge within ``max_seconds``.

    This is an as-of join implemented with a window function. Legs are bucketed by ``max_seconds`` and each
    withdrawal is replicated to the next bucket, so a window partition holds only one bucket of one wallet.
    """
    bucket = _time_bucket(max_seconds)
    bucketed_legs = (
        legs.filter("wallet IS NOT NULL AND amount_usd > 0 AND is_inflow <> is_outflow")
        .select(*LEG_COLUMNS)
        .distinct()
        .withColumn(
            "slot", explode(sequence(bucket, bucket + col("is_outflow").cast("int")))
        )
    )
    # Deposits sort first on timestamp ties, so they only match strictly earlier withdrawals.
    sort_keys = ("block_timestamp", "is_outflow", "log_index", "bridge", "token_symbol")
    as_of_window = (
        Window.partitionBy("wallet", "slot")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    withdrawal = when(
        col("is_outflow"), struct("block_timestamp", "bridge", "token_symbol")
    )
    return (
        bucketed_legs.withColumn(
            "source", last(withdrawal, ignorenulls=True).over(as_of_window)
        )
        .withColumn("gap", seconds_between("source.block_timestamp", "block_timestamp"))
        .filter(
            expr("is_inflow AND source.bridge <> bridge") & (col("gap") <= max_seconds)
        )
        .groupBy(
            "day",
            col("source.bridge").alias("from_bridge"),
            col("source.token_symbol").alias("from_token"),
            col("bridge").alias("to_bridge"),
            col("token_symbol").alias("to_token"),
        )
        .agg(
            count("*").alias("hops"),
            count_distinct("wallet").alias("wallets"),
            money.sum_amounts("amount_usd").alias("deposited_usd"),
            avg("gap").alias("mean_gap_seconds"),
        )
    )


def bursts(legs: DataFrame, max_gap_seconds: int = MAX_BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize each wallet's legs into bursts of two or more, with gaps of at most ``max_gap_seconds``.

    All legs in a time bucket of that length belong to the same burst, so the window runs over a wallet's
    buckets, whose count is bounded by the time range. ``legs`` is scanned twice.
    """
    legs = legs.filter("wallet IS NOT NULL").withColumn(
        "slot", _time_bucket(max_gap_seconds)
    )
    wallet_window = Window.partitionBy("wallet").orderBy("slot")
    continues_previous = (
        seconds_between(lag("last").over(wallet_window), "first") <= max_gap_seconds
    )
    continues_into_next = (
        seconds_between("last", lead("first").over(wallet_window)) <= max_gap_seconds
    )
    burst_starts = (
        legs.groupBy("wallet", "slot")
        .agg(
            F.min("block_timestamp").alias("first"),
            F.max("block_timestamp").alias("last"),
            count("*").alias("n"),
        )
        .withColumns(
            {
                "opens_at": when(continues_previous, None).otherwise(col("first")),
                "in_burst": (col("n") > 1) | continues_previous | continues_into_next,
            }
        )
        .filter("in_burst")
        .select(
            "wallet", "slot", F.max("opens_at").over(wallet_window).alias("started_at")
        )
    )
    return (
        legs.join(burst_starts, ["wallet", "slot"])
        .groupBy("wallet", "started_at")
        .agg(
            F.max("block_timestamp").alias("ended_at"),
            count_distinct("transaction_hash").alias("transactions"),
            count_distinct("bridge").alias("bridges"),
            money.sum_amounts("amount_usd").alias("volume_usd"),
        )
    )


def aggregate_quarter_hour_flows(legs: DataFrame) -> DataFrame:
    """Aggregate inflow, outflow and leg count per bridge and 15-minute ``quarter``. The results are additive."""
    quarter = timestamp_seconds(_time_bucket(15 * 60) * 15 * 60).alias("quarter")
    amounts = money.sum_amounts(inflow_usd()).alias("in_usd"), money.sum_amounts(
        outflow_usd()
    ).alias("out_usd")
    return legs.groupBy("bridge", quarter).agg(*amounts, count("*").alias("legs"))


def aggregate_sliding_hours(
    quarter_hour_flows: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up ``aggregate_quarter_hour_flows`` into 1-hour windows sliding by 15 minutes, with any ``extra_aggs``."""
    total_in = money.sum_amounts("in_usd")
    total_out = money.sum_amounts("out_usd")
    hourly_flows = quarter_hour_flows.groupBy(
        "bridge", window("quarter", "1 hour", "15 minutes")
    ).agg(
        total_in.alias("in_usd"),
        total_out.alias("out_usd"),
        money.difference(total_in, total_out).alias("net_usd"),
        F.sum("legs").alias("legs"),
        *extra_aggs,
    )
    return hourly_flows.withColumn("window_start", col("window.start")).drop("window")


def _time_bucket(seconds: int) -> Column:
    return floor(unix_seconds("block_timestamp") / seconds)
