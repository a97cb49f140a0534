"""Queries over the full stablecoin payment graph."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import graph
from tidegauge.sources.inputs import InputTables


def withdrawal_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every address reachable from a bridge withdrawal, with its earliest arrival and minimum hop count.

    Paths start at a bridge, follow stablecoin payments in non-decreasing time order and never re-enter a
    bridge. Path length is unbounded.
    """
    return graph.trace_withdrawals(_load_payments(InputTables(spark, data_dir)))


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into connected components to estimate how many entities use the bridges.

    Bridges and hubs with more than 100 counterparties do not connect addresses. Each address gets its
    cluster's ID (the smallest address), size and number of ``bridge_users``.
    """
    return graph.cluster_addresses(_load_payments(InputTables(spark, data_dir)))


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's centrality in the payment graph using weighted PageRank.

    Edges are weighted by transaction count. Scores are taken after 20 iterations and sum to 1;
    ``is_bridge`` distinguishes known bridges from other hubs.
    """
    return graph.compute_pagerank(_load_payments(InputTables(spark, data_dir)))


def _load_payments(inputs: InputTables) -> DataFrame:
    return graph.extract_payments(
        inputs.transfers(), inputs.tokens(), inputs.address_book()
    )
