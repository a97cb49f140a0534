"""Wallet-level metrics: exact distinct counts, large movers and concentration.

Each operator first reduces legs to one row per wallet and group using map-side aggregation, which
prevents a high-traffic bridge or wallet from skewing a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nvl2,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tidegauge.functions import money
from tidegauge.operators.contrast import ALL_BRIDGES, BRIDGE_LEVEL, CHAIN_LEVEL
from tidegauge.operators.legs import inflow_usd, outflow_usd
from tidegauge.operators.rows import magnitude_bucket, top_k, with_running_totals
from tidegauge.settings import ALERT_THRESHOLD_USD, CHAIN
from tidegauge.sources.scratch import materialize
from tidegauge.sources.sizing import broadcast_if_small


def filter_known_wallets(legs: DataFrame) -> DataFrame:
    """Return legs with a non-null counterparty wallet."""
    return legs.filter("wallet IS NOT NULL")


def level_and_bridge_columns() -> list[Column]:
    """Build the ``level`` and ``bridge`` columns for a rollup in which a null bridge marks the chain total."""
    return [
        nvl2("bridge", lit(BRIDGE_LEVEL), lit(CHAIN_LEVEL)).alias("level"),
        coalesce("bridge", lit(ALL_BRIDGES)).alias("bridge"),
    ]


def find_large_movers(
    legs: DataFrame, threshold_usd: int = ALERT_THRESHOLD_USD
) -> DataFrame:
    """Return wallets that moved at least ``threshold_usd`` through bridges in a single day."""
    return (
        filter_known_wallets(legs)
        .groupBy("day", "wallet")
        .agg(
            money.sum_amounts("amount_usd").alias("volume_usd"),
            money.sum_amounts(inflow_usd()).alias("deposited_usd"),
            money.sum_amounts(outflow_usd()).alias("withdrawn_usd"),
            F.count("*").alias("legs"),
            count_distinct("bridge").alias("bridges"),
        )
        .filter(col("volume_usd") >= threshold_usd)
    )


def get_top_movers_for_anomalies(
    legs: DataFrame, anomalies: DataFrame, k: int = 5, chain: str = CHAIN
) -> DataFrame:
    """Return the top ``k`` wallets by absolute net flow for each flagged bridge and day, with their share."""
    keys = ["day", "bridge"]
    flagged = (
        anomalies.filter(col("is_anom_bridge") & (col("chain") == chain))
        .select(*keys)
        .distinct()
    )
    net_flows = materialize(
        filter_known_wallets(legs)
        .join(broadcast_if_small(flagged), keys, "left_semi")
        .groupBy(*keys, "wallet")
        .agg(
            money.sum_amounts(inflow_usd() - outflow_usd()).alias("net_usd"),
            F.count("*").alias("legs"),
        )
    )
    abs_net = F.abs("net_usd")
    return (
        top_k(net_flows, keys, [abs_net.desc(), "wallet"], k)
        .join(net_flows.groupBy(*keys).agg(F.sum(abs_net).alias("moved")), keys)
        .select(
            *keys,
            "rank",
            "wallet",
            "net_usd",
            "legs",
            money.ratio(abs_net, col("moved")).alias("share"),
        )
    )


def count_distinct_wallets(legs: DataFrame) -> DataFrame:
    """Return exact daily distinct wallet counts at bridge and chain level, and the sum of the per-token counts."""

    def build_aggregations(pair_count: Column) -> list[Column]:
        return [
            *(bool_or(flag).alias(flag) for flag in ("is_inflow", "is_outflow")),
            pair_count.alias("pairs"),
        ]

    per_pair = legs.groupBy("day", "wallet", "bridge", "token_symbol").agg(
        *build_aggregations(lit(1))
    )
    per_level = per_pair.groupingSets(
        [["day", "wallet", "bridge"], ["day", "wallet"]], "day", "wallet", "bridge"
    )
    has_wallet = isnotnull("wallet")
    counts = {
        "wallets": F.count("wallet"),
        "depositors": count_if(has_wallet & col("is_inflow")),
        "withdrawers": count_if(has_wallet & col("is_outflow")),
        "summed_wallets": F.sum(when(has_wallet, col("pairs")).otherwise(0)),
    }
    return (
        per_level.agg(*build_aggregations(F.sum("pairs")))
        .groupBy("day", "bridge")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("day", *level_and_bridge_columns(), *counts)
    )


def count_rolling_active_wallets(
    legs: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count new wallets and exact distinct wallets in each trailing window, per bridge and calendar day.

    Each active day counts a wallet until the window expires or the wallet is next active, which avoids
    double counting. Wallets with the same active day and duration (``stay``) are first aggregated into
    cohorts, so only the cohort counts are exploded across the days they cover.
    """
    wallet_window = Window.partitionBy("bridge", "wallet").orderBy("day")
    cohorts = (
        filter_known_wallets(legs)
        .select("bridge", "wallet", "day")
        .distinct()
        .select(
            "bridge",
            "day",
            lag("day").over(wallet_window).isNull().alias("is_new"),
            least(
                date_diff(lead("day").over(wallet_window), "day"), lit(max(window_days))
            ).alias("stay"),
        )
        .groupBy("bridge", "day", "stay")
        .agg(F.count("*").alias("wallets"), count_if("is_new").alias("new_wallets"))
    )
    cohorts = materialize(cohorts)

    age = col("age")
    counts = {"new_wallets": when(age == 0, col("new_wallets"))}
    counts |= {
        f"wallets_{days}d": when(age < days, col("wallets")) for days in window_days
    }
    daily_counts = (
        cohorts.withColumn("age", explode(sequence(lit(0), col("stay") - 1)))
        .groupBy(date_add("day", "age").alias("day"), "bridge")
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    date_spine = (
        cohorts.groupBy("bridge")
        .agg(F.min("day").alias("first_day"))
        .withColumn("last_day", cohorts.agg(F.max("day")).scalar())
        .select(explode(sequence("first_day", "last_day")).alias("day"), "bridge")
    )
    return date_spine.join(daily_counts, ["day", "bridge"], "left").fillna(
        0, list(counts)
    )


def compute_concentration(legs: DataFrame) -> DataFrame:
    """Compute wallet concentration per bridge: top-10 share, HHI, wallets covering half the volume, and median.

    Wallets with equal volume are grouped into one tier. Tiers are sorted within narrow log-scale buckets,
    so exact order statistics never require all of a bridge's wallets in a single task.
    """
    tiers = materialize(
        filter_known_wallets(legs)
        .filter("amount_usd > 0")
        .groupBy("bridge", "wallet")
        .agg(F.sum("amount_usd").cast(money.TOTAL_TYPE).alias("each"))
        .groupBy("bridge", "each")
        .agg(
            F.count("*").alias("wallets"),
            F.sum("each").cast(money.TOTAL_TYPE).alias("volume"),
        )
    )
    bucket = magnitude_bucket("each", per_doubling=256)
    ranked = with_running_totals(
        tiers, ["bridge"], [bucket], [desc("each")], ["wallets", "volume"]
    )

    wallet_volume = col("each")
    wallets = col("wallets")
    wallets_before = col("wallets_before")
    share = money.ratio(wallet_volume, col("volume_overall"))
    top_ten_count = greatest(least(wallets, 10 - wallets_before), lit(0))

    # Double the amounts instead of halving the total to keep the comparison exact.
    shortfall = money.difference(
        expr("volume_overall - volume_before"), col("volume_before")
    )
    doubled_volume = wallet_volume + wallet_volume
    reaches_half = (shortfall > 0) & (shortfall <= expr("volume + volume"))
    wallets_needed = call_function("div", shortfall, doubled_volume) + (
        shortfall % doubled_volume > 0
    ).cast("int")

    def volume_at(rank: Column) -> Column:
        return F.max(
            when(
                rank.between(wallets_before + 1, wallets_before + wallets),
                wallet_volume,
            )
        ).cast("double")

    median_ranks = expr("(wallets_overall + 1) div 2"), expr(
        "wallets_overall div 2 + 1"
    )
    return ranked.groupBy("bridge").agg(
        F.sum(wallets).alias("wallets"),
        money.sum_amounts("volume").alias("volume_usd"),
        least(F.sum(share * top_ten_count), lit(1.0)).alias("top10_share"),
        least(F.sum(share * share * wallets), lit(1.0)).alias("hhi"),
        F.max(when(reaches_half, wallets_before + wallets_needed)).alias(
            "wallets_for_half"
        ),
        ((volume_at(median_ranks[0]) + volume_at(median_ranks[1])) / 2).alias(
            "median_volume_usd"
        ),
    )


def compute_bridge_overlap(legs: DataFrame) -> DataFrame:
    """Compute the shared wallet count and Jaccard similarity for each pair of bridges with a wallet in common.

    To avoid a self-join on wallets, each wallet is reduced to its set of bridges, whose size is bounded
    by the address book. Identical sets are aggregated before being exploded into bridge pairs.
    """
    bridge_sets = materialize(
        filter_known_wallets(legs)
        .groupBy("wallet")
        .agg(sort_array(collect_set("bridge")).alias("bridges"))
        .groupBy("bridges")
        .agg(F.count("*").alias("wallets"))
    )
    exploded = bridge_sets.select("*", posexplode("bridges").alias("place", "bridge_a"))
    wallet_counts = exploded.groupBy("bridge_a").agg(
        F.sum("wallets").alias("wallets_a")
    )
    remaining_bridges = F.slice("bridges", col("place") + 2, array_size("bridges"))
    return (
        exploded.withColumn("bridge_b", explode(remaining_bridges))
        .groupBy("bridge_a", "bridge_b")
        .agg(F.sum("wallets").alias("shared_wallets"))
        .join(wallet_counts, "bridge_a")
        .join(wallet_counts.toDF("bridge_b", "wallets_b"), "bridge_b")
        .select("bridge_a", "bridge_b", "wallets_a", "wallets_b", "shared_wallets")
        .withColumn(
            "jaccard", expr("shared_wallets / (wallets_a + wallets_b - shared_wallets)")
        )
    )
