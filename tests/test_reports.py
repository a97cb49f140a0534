"""Tests for evidence, contrast reports, anomaly scores and their row helpers, using hand-computed cases."""

import random
import statistics
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tests.rows import WEEK_OF_FLOWS, august_date, make_flow, get_physical_plan, values
from tidegauge import schemas
from tidegauge.operators import anomalies, contrast, evidence, rows, trends
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.warehouse import FLOWS_DAILY

NET_COLUMNS = (
    "net_usd_d",
    "net_usd_p1",
    "net_usd_7avg",
    "net_dod_pct",
    "net_vs7d_pct",
    "net_share_of_chain",
)


def report(spark, day, baseline="sum", flows=WEEK_OF_FLOWS):
    targets = literal_rows(
        spark, "day date, chain string", [(august_date(day), "ethereum")] * 2
    )
    return contrast.build_report(
        literal_rows(spark, schemas.FLOWS, flows), targets, baseline
    )


def test_report_compares_day_with_previous_day_and_week(spark):
    assert values(
        report(spark, 29), "rank", "bridge", "token_symbol", *NET_COLUMNS
    ) == [
        (1, "_TOTAL", "_ALL", 60, 30, 25, 1, 1.4, None),
        (2, "stargate", "USDC", 90, 40, 60, 1.25, 0.5, 1.5),
        (3, "across", "USDT", -20, None, None, None, None, -1 / 3),
        (4, "across", "DAI", -10, -20, -20, -0.5, -0.5, -1 / 6),
    ]
    counts = values(
        report(spark, 29), "rank", "txs_d", "uw_d", "txs_p1", "txs_7avg", "uw_7avg"
    )
    assert counts[:2] == [(1, 8, 6, 6, 4, 3.5), (2, 5, 4, None, None, None)]


def test_weekly_pair_baseline_supports_mean(spark):
    assert values(report(spark, 29, "mean"), "rank", "net_usd_7avg", "net_vs7d_pct")[
        1
    ] == (2, 30, 2)
    with pytest.raises(ValueError, match="baseline"):
        report(spark, 29, "median")


def test_report_includes_chain_total_for_day_without_flows(spark):
    assert values(report(spark, 30), *NET_COLUMNS) == [(None, 60, 45, None, None, None)]


def test_ratios_are_null_when_amounts_sum_to_zero(spark):
    week = [
        make_flow(26, "a", "X", 0.1, 0),
        make_flow(27, "a", "X", 0.2, 0),
        make_flow(28, "a", "X", 0, 0.3),
    ]
    today = [
        make_flow(29, "a", "X", 0.1, 0),
        make_flow(29, "b", "X", 0.2, 0),
        make_flow(29, "c", "X", 0, 0.3),
    ]
    assert set(
        values(
            report(spark, 29, flows=week + today), "net_vs7d_pct", "net_share_of_chain"
        )
    ) == {(None, None)}


def test_report_prunes_partitions_and_chains_for_distant_targets(spark, warehouse):
    flow_rows = [
        make_flow(day, "b", "X", day, 0, chain=chain)
        for day in range(1, 32)
        for chain in ("a", "b", "c")
    ]
    table = warehouse.table(FLOWS_DAILY)
    table.append(literal_rows(spark, schemas.FLOWS, flow_rows))
    # Corrupt the partitions that should be pruned, so that reading any of them fails.
    for day in (1, *range(10, 23), 31):
        for file in Path(table.folder.path).glob(f"day={august_date(day)}/*.parquet"):
            file.write_text("damaged")
    targets = literal_rows(
        spark, "day date, chain string", [(august_date(9), "a"), (august_date(30), "b")]
    )
    filtered = contrast.filter_flows_for_targets(
        table.read(), targets, targets.agg(contrast.collect_distinct_days()).first()[0]
    )
    assert values(filtered, "chain") == [("a",)] * 8 + [("b",)] * 8
    assert values(contrast.build_report(table.read(), targets), "net_usd_7avg") == [
        (5,),
        (26,),
        (35,),
        (182,),
    ]


def test_bucketed_ranking_of_large_target_matches_unbucketed(spark, monkeypatch):
    rng = random.Random(5)
    amounts = [None, 0, 0.01, 7, 7, *(rng.randrange(10**6) for _ in range(5))]
    flows = [
        make_flow(
            29, rng.choice(["", "a", "b", "桥"]), f"T{n}", *rng.choices(amounts, k=2)
        )
        for n in range(400)
    ]
    expected = values(report(spark, 29, flows=flows))
    monkeypatch.setattr(contrast, "MOST_PAIRS_PER_TASK", 399)
    bucketed = report(spark, 29, flows=flows)
    assert "_section" in get_physical_plan(bucketed) and values(bucketed) == expected


def test_evidence_is_ranked_by_rounded_net_with_nulls_last(spark):
    amounts = {"b": (1.004, 0), "a": (0, 0.995), "0": (None, 0), "c": (0, 0)}
    flows = [
        make_flow(1, bridge, "X", *in_and_out) for bridge, in_and_out in amounts.items()
    ]
    ranked = evidence.get_top_flows(literal_rows(spark, schemas.FLOWS, flows), limit=3)
    assert values(ranked, "rank", "bridge", "net_usd") == [
        (1, "a", -1),
        (2, "b", 1),
        (3, "c", 0),
    ]
    assert "row_number(), 3, Partial" in get_physical_plan(ranked)


def test_select_flows_applies_optional_filters(spark):
    flows = literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS)
    assert evidence.select_flows(flows, bridges=[]).count() == len(WEEK_OF_FLOWS)
    assert (
        evidence.select_flows(
            flows, "ethereum", august_date(22), august_date(28), ["stargate"]
        ).count()
        == 2
    )
    assert evidence.select_flows(flows, "base").isEmpty()


def test_anomalous_bridges_are_ranked_by_absolute_zscore_with_nan_last(spark):
    score_rows = [
        ("nan", float("nan"), 9.0, True),
        ("low", -5.0, 1.0, True),
        ("rich", 5.0, -2.0, True),
    ]
    score_rows += [
        (None, 5.0, 1.0, True),
        ("calm", 99.0, 1.0, False),
        ("unjudged", 99.0, 1.0, None),
    ]
    scores = literal_rows(
        spark,
        schemas.ANOMALIES,
        [(august_date(1), "ethereum", *row) for row in score_rows],
    )
    assert values(anomalies.get_top_anomalous_bridges(scores), "rank", "bridge") == [
        (1, "rich"),
        (2, "low"),
        (3, None),
        (4, "nan"),
    ]


def test_zscore_requires_seven_days_of_history_with_nonzero_variance(spark):
    history = [1, 2, 3, 4, 5, 6, 8]
    flows = [
        make_flow(2 * day, "varied", "X", net, 0)
        for day, net in enumerate([*history, 40], 1)
    ]
    flows += [
        make_flow(day, "flat", "X", 0.1 if day < 9 else 40, 0) for day in range(1, 10)
    ]
    scored = anomalies.score_bridges(literal_rows(spark, schemas.FLOWS, flows))
    expected = (40 - statistics.mean(history)) / statistics.stdev(history)
    assert values(scored.filter("zscore_30d IS NOT NULL OR is_anom_bridge")) == [
        (august_date(16), "ethereum", "varied", 40, 7, pytest.approx(expected), True)
    ]


def test_score_day_uses_exactly_thirty_days_of_history(spark):
    flows = literal_rows(
        spark,
        schemas.FLOWS,
        [make_flow(day, "a", "X", day**2, 0) for day in range(1, 32)],
    )
    (scored,) = values(anomalies.score_day(flows, august_date(31)))
    assert scored == values(anomalies.score_bridges(flows))[-1] and scored[4] == 30


def test_zscore_of_exactly_three_is_flagged(spark):
    offsets = [-1, 1, -1, 0, 1, -1, 1, 3]
    flows = [
        make_flow(day, str(n), "X", (n + offset * 7) / 10, 0)
        for n in range(40)
        for day, offset in enumerate(offsets, 1)
    ]
    assert (
        anomalies.score_bridges(literal_rows(spark, schemas.FLOWS, flows))
        .filter("is_anom_bridge")
        .count()
        == 40
    )


def test_running_net_is_forward_filled_over_days_without_flows(spark):
    flows = [
        make_flow(1, "a", "X", 0, 1e-9),
        make_flow(2, "a", "X", 5, 0),
        make_flow(4, "a", "X", 0, 2),
        make_flow(5, "b", "X", None, 0),
    ]
    running_net = trends.compute_running_net(
        literal_rows(spark, schemas.FLOWS, flows)
    ).filter("bridge = 'a'")
    epsilon = Decimal("1e-9")
    assert [row[3:] for row in values(running_net)] == [
        (-epsilon, -epsilon, epsilon),
        (5, 5 - epsilon, 0),
        (0, 5 - epsilon, 0),
        (-2, 3 - epsilon, 2),
        (0, 3 - epsilon, 2),
    ]


def test_bucketed_running_totals_match_window_function(spark):
    rng = random.Random(3)
    amounts = [
        Decimal(rng.choice([0, 7, rng.randrange(10**12)])).scaleb(-9)
        for _ in range(500)
    ]
    input_rows = [(n, rng.choice("aab"), amount) for n, amount in enumerate(amounts)]
    df = literal_rows(spark, "id int, team string, size decimal(37,9)", input_rows)
    order = [desc("size"), "id"]
    bucketed = rows.with_running_totals(
        df, ["team"], [rows.magnitude_bucket("size", 4)], order, ["size"]
    )
    team_window = Window.partitionBy("team")
    expected = df.select(
        "id",
        coalesce(
            F.sum("size").over(
                team_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        ),
        F.sum("size").over(team_window),
    )
    assert values(bucketed, "id", "size_before", "size_overall") == values(expected)


def test_repeat_rows_handles_counts_above_block_size(spark):
    counts = [("a", 1), ("b", 65_536), ("c", 65_537), ("d", 200_000)]
    repeated = rows.repeat_rows(
        literal_rows(spark, "name string, copies bigint", [*counts, ("e", 0)]), "copies"
    )
    assert values(repeated.groupBy("name").count()) == counts


def test_range_bucket_distributes_names_with_common_prefix(spark):
    names = spark.range(1000).selectExpr("format_string('bridge-%04d', id) AS name")
    buckets = [
        n
        for _, n in values(
            names.withColumn("section", rows.range_bucket(names, col("name")))
        )
    ]
    assert buckets == sorted(buckets) and len(set(buckets)) >= 64
