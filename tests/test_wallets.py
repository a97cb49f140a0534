"""Edge-case tests for wallet reports, sketches and segmentation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, octet_length

from tests.rows import (
    B0,
    B2,
    B3,
    DAI,
    W1,
    W2,
    W3,
    W4,
    address,
    august_date,
    make_leg_inputs,
    make_transfer,
    values,
)
from tidegauge.models.wallet_segments import segment_wallets
from tidegauge.operators import movements, sketches, wallets
from tidegauge.operators.legs import extract_bridge_legs


def make_legs(spark, transfers):
    return extract_bridge_legs(*make_leg_inputs(spark, transfers))


def test_hop_matches_latest_strictly_earlier_withdrawal_within_one_hour(spark):
    transfers = [
        # Exactly one hour apart, across two time buckets; a withdrawal with the deposit's timestamp is excluded.
        make_transfer(B0, W1, 5, at="08-29 00:30"),
        make_transfer(B2, W1, 5, at="08-29 01:30"),
        *[make_transfer(W1, B2, 7, at="08-29 01:30")] * 2,
        # One microsecond outside the window.
        make_transfer(B0, W2, 5, at="08-29 00:30"),
        make_transfer(W2, B2, 5, at="08-29 01:30:00.000001"),
        # The latest withdrawal is from the same bridge, and there is no fallback to the older one.
        make_transfer(B0, W3, 5, at="08-29 00:10"),
        make_transfer(B2, W3, 5, at="08-29 00:20"),
        make_transfer(W3, B2, 5, at="08-29 00:30"),
        # For two withdrawals in the same block, the higher log index breaks the tie.
        make_transfer(B3, W4, 5, DAI, at="08-29 00:10", log_index=2),
        make_transfer(B0, W4, 5, at="08-29 00:10", log_index=1),
        make_transfer(W4, B2, 3, at="08-29 00:11"),
    ]
    assert values(movements.find_bridge_hops(make_legs(spark, transfers))) == [
        (august_date(29), "cbridge", "DAI", "across", "USDC", 1, 1, 3, 60),
        (august_date(29), "stargate", "USDC", "across", "USDC", 1, 1, 7, 3600),
    ]


@pytest.mark.parametrize(
    ("volumes", "for_half", "median"),
    [
        ([4], 1, 4),
        ([3] * 12, 6, 3),
        ([3] * 13, 7, 3),
        ([5, 3, 2], 1, 3),
        ([5, 3, 2, 1e-9], 2, 2.5),
        ([9, 2, 2, 2, 2, 2, 2, 1], 2, 2),
    ],
)
def test_concentration_is_exact_with_tied_volumes(spark, volumes, for_half, median):
    legs_df = make_legs(
        spark,
        [
            make_transfer(address(i), B0, volume, DAI)
            for i, volume in enumerate(volumes)
        ],
    )
    (row,) = wallets.compute_concentration(legs_df).collect()
    assert (row.wallets, row.wallets_for_half, row.median_volume_usd) == (
        len(volumes),
        for_half,
        median,
    )
    assert row.volume_usd == sum(Decimal(str(volume)) for volume in volumes)
    assert row.top10_share == pytest.approx(sum(volumes[:10]) / sum(volumes))
    assert row.hhi == pytest.approx(
        sum(volume**2 for volume in volumes) / sum(volumes) ** 2
    )


def test_rolling_7d_count_excludes_wallet_on_eighth_day(spark):
    activity = [(W1, 10), (W1, 12), (W2, 12), (W1, 20)]
    legs_df = make_legs(
        spark,
        [
            make_transfer(wallet, B0, 1, at=f"08-{day} 00:00")
            for wallet, day in activity
        ],
    )
    rows = values(
        wallets.count_rolling_active_wallets(legs_df),
        "day",
        "new_wallets",
        "wallets_7d",
        "wallets_30d",
    )
    assert [row[1:] for row in rows] == [
        (1, 1, 1),
        (0, 1, 1),
        (1, 2, 2),
        *[(0, 2, 2)] * 6,
        (0, 0, 2),
        (0, 1, 2),
    ]


def test_merging_large_wallet_sketches_preserves_accuracy(spark):
    legs_df = spark.range(600_000).select(
        date_add(lit(august_date(4)), (col("id") / 100_000).cast("int")).alias("day"),
        lit("stargate").alias("bridge"),
        (col("id") % 3).cast("string").alias("token_symbol"),
        (col("id") % 250_000).cast("string").alias("wallet"),
    )
    sketches_df = sketches.build_wallet_sketches(legs_df)
    assert sketches_df.agg(F.max(octet_length("wallets"))).first()[0] < 17_000
    for period, estimate in values(
        sketches.estimate_wallets_per_period(sketches_df), "period", "wallets_estimate"
    ):
        assert estimate == pytest.approx(
            100_000 if period == "day" else 250_000, rel=0.03
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    wallet = expr(
        "CASE WHEN id % 3 = 0 THEN 'bot' WHEN id % 1500 IN (1, 2, 4) THEN 'edge' ELSE string(id) END"
    )
    legs_df = spark.range(1_500_000).select(wallet.alias("wallet"))
    heavy_hitters = dict(
        values(sketches.find_heavy_hitter_wallets(legs_df), "wallet", "legs_estimate")
    )
    assert heavy_hitters == {
        "bot": pytest.approx(500_000, abs=750),
        "edge": pytest.approx(3_000, abs=750),
    }


@pytest.mark.parametrize("kinds", [1, 2, 5, 6])
def test_segment_count_matches_distinct_wallet_profiles_up_to_limit(spark, kinds):
    amounts = [1] * 40 + [10**exponent for exponent in range(kinds)]
    segments_df = segment_wallets(
        make_legs(
            spark, [make_transfer(address(i), B0, a) for i, a in enumerate(amounts)]
        )
    )
    assert len(set(values(segments_df, "segment"))) == min(kinds, 5)
    assert len(set(values(segments_df, "volume_usd", "segment"))) == kinds
