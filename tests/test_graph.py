"""Tests for graph algorithms on cases missing from the sample tables: long chains and skewed senders."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.rows import (
    B0,
    B2,
    W1,
    W2,
    W3,
    W4,
    address,
    make_leg_inputs,
    make_transfer,
    utc,
    values,
)
from tests.test_queries import check_query
from tidegauge.operators import components, graph
from tidegauge.sources.scratch import ScratchFolder


def make_payments(spark, transfers):
    return graph.extract_payments(*make_leg_inputs(spark, transfers))


def test_trace_computes_min_hops_and_earliest_arrival_independently(spark):
    transfers = [
        make_transfer(B0, W1, 1, at="08-01"),
        make_transfer(W1, W2, 1, at="08-01"),
        make_transfer(B0, W2, 1, at="08-09"),
        make_transfer(W2, W3, 1, at="08-05"),
        make_transfer(W3, W1, 1, at="08-06"),
        # These edges are not traversed: one is too early, one has zero value, and one goes to a bridge.
        make_transfer(W3, W4, 1, at="08-04"),
        make_transfer(W3, W4, "000", at="08-07"),
        make_transfer(W3, B2, 1, at="08-07"),
    ]
    reached = graph.trace_withdrawals(make_payments(spark, transfers))
    assert values(reached) == [
        (W1, 1, utc("08-01")),
        (W2, 1, utc("08-01")),
        (W3, 3, utc("08-05")),
    ]


def test_tracing_long_chain_runs_fewer_than_two_jobs_per_hop(spark):
    nodes = [B0, *map(address, range(1, 201))]
    back_edges = [make_transfer(node, nodes[1], 1) for node in nodes[2:]]
    payments = make_payments(
        spark, [make_transfer(*pair, 1) for pair in pairwise(nodes)] + back_edges
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    reached = graph.trace_withdrawals(payments)
    assert scheduler.numTotalJobs() - jobs_before < 2 * 200
    assert values(reached, "address", "hops") == [
        (address(hops), hops) for hops in range(1, 201)
    ]


def test_clustering_excludes_hubs_and_bridges(spark):
    hub = address(1)
    transfers = [make_transfer(hub, wallet, 1) for wallet in (W1, W2, W3)]
    transfers += [make_transfer(B0, wallet, 1) for wallet in (W1, W3, W4)]
    transfers += [
        make_transfer(W2, W1, 1),
        make_transfer(W3, W4, 1),
        make_transfer(W4, W3, 1),
    ]
    clustered = graph.cluster_addresses(
        make_payments(spark, transfers), max_counterparties=2
    )
    assert values(clustered) == [
        (W1, W1, 2, 1),
        (W2, W1, 2, 1),
        (W3, W3, 2, 2),
        (W4, W3, 2, 2),
    ]


def test_connected_components_merges_chains_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_ARROW_BATCHES_AT_ONCE", 1)
    edges = (
        spark.range(60_000)
        .filter("id % 20000 > 0")
        .selectExpr("string(id) AS address", "string(id - 1) AS other")
    )
    with ScratchFolder(spark) as scratch:
        labelled = components.connected_components(
            edges.union(edges.select("other", "address")), scratch
        )
        node_id = col("address").cast("int")
        component_stats = (
            labelled.groupBy("component")
            .agg(F.min(node_id), F.max(node_id), count("*"))
            .drop("component")
        )
        assert values(component_stats) == [
            (start, start + 19_999, 20_000) for start in (0, 20_000, 40_000)
        ]


@pytest.mark.parametrize("name", ["withdrawal_trace", "address_flow_rank"])
def test_skew_handling_for_hot_senders_preserves_results(
    spark, data_root, monkeypatch, name
):
    monkeypatch.setattr(graph, "_LEAST_HOT_EDGES", 1)
    monkeypatch.setattr(graph, "task_count", lambda edges: 60)
    check_query(spark, name, data_root / "sf0.001")
