"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every wallet."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tidegauge.functions import money
from tidegauge.operators.wallets import level_and_bridge_columns, filter_known_wallets

HLL_BITS = 14  # at most 16 KiB per sketch, for a standard error below 1%

_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
_MERGE_GROUPS = 64


def build_wallet_sketches(legs: DataFrame) -> DataFrame:
    """Count legs with a known wallet and build a HyperLogLog sketch of the wallets per day, bridge and token."""
    return (
        filter_known_wallets(legs).groupBy("day", "bridge", "token_symbol")
        # Hash the wallets first because the sketch ignores empty strings.
        .agg(
            count("*").alias("legs"),
            hll_sketch_agg(xxhash64("wallet"), HLL_BITS).alias("wallets"),
        )
    )


def estimate_wallets_per_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct wallets per day, week and month, at bridge and chain level."""
    starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = array(
        *(
            struct(lit(p).alias("period"), s.alias("period_start"))
            for p, s in starts.items()
        )
    )
    keys = ["period", "period_start"]
    return (
        sketches.select("*", inline(periods))
        .groupingSets([[*keys, "bridge"], keys], *keys, "bridge")
        .agg(F.sum("legs").alias("legs"), hll_union_agg("wallets").alias("wallets"))
        .select(
            *keys,
            *level_and_bridge_columns(),
            "legs",
            hll_sketch_estimate("wallets").alias("wallets_estimate"),
        )
    )


def estimate_amount_quantiles(legs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the exact count and maximum and approximate p50, p90 and p99 of positive amounts per bridge and token."""
    estimates = percentile_approx(
        col("amount_usd").cast("double"),
        list(_QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    return (
        legs.filter("amount_usd > 0")
        .groupBy("bridge", "token_symbol")
        .agg(
            count("*").alias("legs"),
            F.max("amount_usd").cast(money.STORAGE_TYPE).alias("max_usd"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitter_wallets(legs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every wallet with at least ``min_share`` of all legs, and none with less than half that share.

    Uses a single-pass frequent-items sketch, sized to keep the error in a wallet's share below a quarter
    of ``min_share``. Partial sketches are merged in two stages so that no task receives all of them.
    """
    max_items_tracked = math.ceil(20 / min_share)
    k = math.ceil(2 / min_share)
    merged = (
        filter_known_wallets(legs)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(wallet, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("legs"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
            ).alias("top"),
            F.sum("legs").alias("total_legs"),
        )
    )
    candidates = merged.select(
        inline("top").alias("wallet", "legs_estimate"), "total_legs"
    )
    return candidates.filter(
        col("legs_estimate") >= col("total_legs") * (0.75 * min_share)
    )
