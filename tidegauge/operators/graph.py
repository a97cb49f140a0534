"""Graph algorithms on stablecoin payments: withdrawal tracing, address clustering and PageRank.

The algorithms are iterative joins and aggregations. Each iteration is checkpointed to shared scratch
storage, which truncates the lineage and limits the cost of a lost executor to one iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tidegauge.functions.text import POSITIVE_DIGITS
from tidegauge.operators.address_book import get_bridge_addresses
from tidegauge.operators.components import connected_components
from tidegauge.operators.transfers import filter_stablecoin_transfers
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import broadcast_if_small, task_count

MAX_COUNTERPARTIES = 100

_INTERVAL_GROWTH = 4
_LONGEST_INTERVAL = 32
_LEAST_HOT_EDGES = 50_000
_MAX_HOPS_PER_BATCH = 16
_SMALL_FRONTIER_THRESHOLD = 100_000


def extract_payments(
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return positive-value stablecoin transfers between two addresses, flagging bridge senders and receivers."""
    bridges = (
        get_bridge_addresses(book, scope.chain)
        .select("bridge_address", lit(True))
        .distinct()
    )
    bridges = broadcast_if_small(bridges)
    return (
        filter_stablecoin_transfers(transfers, tokens, scope)
        .filter(col("value").rlike(POSITIVE_DIGITS))
        .join(bridges.toDF("sender", "from_bridge"), "sender", "left")
        .join(bridges.toDF("receiver", "to_bridge"), "receiver", "left")
        .select(
            "sender",
            "receiver",
            "transaction_hash",
            "block_timestamp",
            "from_bridge",
            "to_bridge",
        )
        .fillna(False, ["from_bridge", "to_bridge"])
    )


def trace_withdrawals(payments: DataFrame) -> DataFrame:
    """Find all addresses reachable from a bridge withdrawal via payments with non-decreasing timestamps.

    This is a breadth-first search: level n finds the addresses reached earlier in n hops than in fewer, and
    only those are expanded. An address's minimum ``hops`` and earliest arrival may therefore come from
    different paths. At increasing intervals, edges too late to improve any arrival time are permanently
    pruned, so later iterations do not need to join against the older arrivals.

    Once the frontier is small, several hops are batched per checkpoint, and only the edge partitions that
    contain frontier addresses are read.
    """

    def min_by_address(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            F.min("hops").alias("hops"), F.min("arrival").alias("arrival")
        )

    def filter_earlier(
        df: DataFrame, address_col: str, time_col: str, frontiers: list[DataFrame]
    ) -> DataFrame:
        if not frontiers:
            return df
        visited = scratch.together(frontiers).selectExpr(
            "address AS known", "arrival AS since"
        )
        return df.join(
            visited, expr(f"{address_col} = known AND {time_col} >= since"), "left_anti"
        )

    with ScratchFolder(payments.sparkSession) as scratch:
        all_edges = scratch.save(
            payments.filter("NOT to_bridge").drop("transaction_hash", "to_bridge")
        )
        seeds = all_edges.filter("from_bridge").selectExpr(
            "receiver AS address", "1 AS hops", "block_timestamp AS arrival"
        )
        frontier, frontier_size = scratch.save_and_measure(
            min_by_address(seeds).withColumn("level", lit(1)), count("level")
        )
        edges = all_edges.filter("NOT from_bridge").drop("from_bridge")
        older_frontiers, recent_frontiers, level = [], [frontier], 1
        while frontier_size:
            edges = scratch.save(
                filter_earlier(edges, "receiver", "block_timestamp", recent_frontiers)
            )
            older_frontiers, recent_frontiers = older_frontiers + recent_frontiers, []
            prune_interval = min(
                _INTERVAL_GROWTH * len(older_frontiers), _LONGEST_INTERVAL
            )
            with _prepare_outgoing_join(edges, for_lookups=True) as join_edges:
                while frontier_size and len(recent_frontiers) < prune_interval:
                    batch_hops = (
                        min(level, _MAX_HOPS_PER_BATCH)
                        if frontier_size <= _SMALL_FRONTIER_THRESHOLD
                        else 1
                    )
                    frontier, level = (
                        frontier.filter("level IS NOT NULL"),
                        level + batch_hops,
                    )
                    for _ in range(batch_hops):
                        frontier = _expand_frontier(join_edges(frontier))
                    improved = filter_earlier(
                        frontier, "address", "arrival", recent_frontiers
                    )
                    frontier, frontier_size = scratch.save_and_measure(
                        improved, count("level")
                    )
                    recent_frontiers.append(frontier)
        reached = min_by_address(scratch.together(older_frontiers + recent_frontiers))
        return materialize(reached.withColumnRenamed("arrival", "first_reached_at"))


def _expand_frontier(frontier_edges: DataFrame) -> DataFrame:
    """Add the frontier's receivers to it. ``level`` is the current hop if it improved the arrival, else null."""
    candidates = """inline(array(
        struct(address, hops, arrival, int(NULL) AS level),
        struct(receiver AS address, level + 1 AS hops, block_timestamp AS arrival, level + 1 AS level)))"""
    previous_arrival = F.min(when(isnull("level"), col("arrival")))
    level = when(~previous_arrival.eqNullSafe(F.min("arrival")), F.max("level"))
    by_address = (
        frontier_edges.selectExpr(candidates)
        .filter("address IS NOT NULL")
        .groupBy("address")
    )
    return by_address.agg(
        F.min("hops").alias("hops"),
        F.min("arrival").alias("arrival"),
        level.alias("level"),
    )


def cluster_addresses(
    payments: DataFrame, max_counterparties: int = MAX_COUNTERPARTIES
) -> DataFrame:
    """Cluster addresses into connected components, each identified by its smallest address.

    Bridges and hubs with more than ``max_counterparties`` neighbors are excluded, as they would merge all clusters.
    """
    with ScratchFolder(payments.sparkSession) as scratch:
        pairs = scratch.save(_build_undirected_edges(payments))
        both_directions = expr(
            "array(struct(address, other), struct(other AS address, address AS other))"
        )
        edges = pairs.filter("other IS NOT NULL").select(inline(both_directions))
        hubs = scratch.save(
            edges.groupBy("address")
            .count()
            .filter(col("count") > max_counterparties)
            .drop("count")
        )
        edges = edges.join(hubs, "address", "left_anti").join(
            hubs.toDF("other"), "other", "left_anti"
        )

        bridge_users = pairs.filter("other IS NULL").select(
            "address", lit(True).alias("with_bridge")
        )
        members = materialize(
            connected_components(edges, scratch).join(bridge_users, "address", "left")
        )

    cluster_stats = members.groupBy("component").agg(
        F.min("address").alias("cluster"),
        count("*").alias("cluster_size"),
        count("with_bridge").alias("bridge_users"),
    )
    # Materialize first: AQE only splits a giant cluster's skewed partition if neither join side ends in an aggregation.
    return members.join(materialize(cluster_stats), "component").drop(
        "component", "with_bridge"
    )


def compute_pagerank(
    payments: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each address, with edges weighted by transaction count.

    The score of dangling nodes is redistributed evenly across all nodes. ``damping`` must be below 1.
    """
    with ScratchFolder(payments.sparkSession) as scratch:
        weighted_edges = scratch.save(
            payments.groupBy("sender", "receiver", "from_bridge", "to_bridge").agg(
                count_distinct("transaction_hash").alias("weight")
            )
        )
        endpoints = array(
            expr("struct(sender AS address, from_bridge AS is_bridge, weight)"),
            expr("struct(receiver AS address, to_bridge AS is_bridge, 0L AS weight)"),
        )
        nodes = (
            weighted_edges.select(inline(endpoints))
            .groupBy("address", "is_bridge")
            .agg(F.sum("weight").alias("paid_out"))
        )
        # Replacing addresses with numeric IDs makes the rows shuffled in each iteration several times smaller.
        nodes, num_nodes = scratch.save_and_measure(
            nodes.withColumn("id", monotonically_increasing_id()), count("*")
        )
        edges = scratch.save(
            weighted_edges.join(
                nodes.selectExpr("address AS sender", "id AS sender_id", "paid_out"),
                "sender",
            )
            .join(
                nodes.selectExpr("address AS receiver", "id AS receiver_id"), "receiver"
            )
            .selectExpr(
                "sender_id AS sender",
                "receiver_id AS receiver",
                "weight / paid_out AS share",
            )
        )

        # All nodes share one base score, and incoming contributions are stored as multiples of it. This keeps
        # per-iteration literals out of the join, so its generated code is compiled only once.
        base, received = 1 / max(num_nodes, 1), nodes.selectExpr(
            "id AS address", "0D AS received"
        ).limit(0)
        relative_score = 1 + zeroifnull("received")
        with _prepare_outgoing_join(edges) as join_edges:
            for _ in range(iterations if num_nodes else 0):
                contribs = (
                    join_edges(received)
                    .groupBy("receiver")
                    .agg(F.sum(relative_score * col("share")).alias("paid"))
                )
                contribs, total_contrib = scratch.save_and_measure(
                    contribs, F.sum("paid")
                )
                prev_base, base = base, (1 - damping * base * total_contrib) / num_nodes
                received = contribs.select(
                    "receiver", col("paid") * (damping * prev_base / base)
                ).toDF(*received.columns)
        scored = nodes.join(received.withColumnRenamed("address", "id"), "id", "left")
        return materialize(
            scored.select(
                "address", "is_bridge", (relative_score * base).alias("score")
            )
        )


def _build_undirected_edges(payments: DataFrame) -> DataFrame:
    """Return the distinct unordered address pairs linked by a payment. A null ``other`` represents any bridge."""
    return (
        payments.filter("NOT (from_bridge AND to_bridge)")
        .selectExpr(
            "if(from_bridge, receiver, if(to_bridge, sender, least(sender, receiver))) AS address",
            "if(from_bridge OR to_bridge, NULL, greatest(sender, receiver)) AS other",
        )
        .distinct()
    )


@contextmanager
def _prepare_outgoing_join(
    edges: DataFrame, for_lookups: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition materialized edges by sender, cache them, and yield a function that joins ``address`` rows to them.

    Iterations then shuffle only the addresses, never the edges. Hot senders, which have more edges than the
    average task, are salted across all tasks; by definition there are fewer hot senders than tasks.

    By default the join preserves all edges. With ``for_lookups`` it preserves all addresses instead, and matches
    those with a non-null ``level`` to their outgoing payments at or after their ``arrival``.
    """
    tasks = task_count(edges)
    hot_keys = []
    if tasks > 1:
        skew_threshold = max(edges.count() // tasks, _LEAST_HOT_EDGES)
        hot_keys = [
            row.sender
            for row in edges.groupBy("sender")
            .count()
            .filter(col("count") > skew_threshold)
            .collect()
        ]

    def choose_salt(address_col: str, hot_salt: Column, default_salt: Column) -> Column:
        return when(col(address_col).isin(hot_keys), hot_salt).otherwise(default_salt)

    join_keys = ["sender", "shard"] if hot_keys else ["sender"]
    if hot_keys:
        edges = edges.withColumn(
            "shard", choose_salt("sender", pmod(F.hash(*edges.columns), tasks), lit(0))
        )
    if for_lookups:
        # Pre-sort so that the sort-merge join can skip edge partitions for which it has no addresses.
        num_partitions = _choose_lookup_partitions(edges.sparkSession, tasks)
        edges = (
            edges.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
    else:
        edges = edges.repartition(tasks, *join_keys).persist()

    def join_edges(addresses: DataFrame) -> DataFrame:
        if hot_keys:
            salts = choose_salt("address", sequence(lit(0), lit(tasks - 1)), lit([0]))
            addresses = addresses.withColumn("shard", explode(salts))
        if not for_lookups:
            return edges.join(
                addresses.withColumnRenamed("address", "sender").hint("shuffle_hash"),
                join_keys,
                "left",
            )
        key_condition = (
            "address = sender AND own_shard = shard" if hot_keys else "address = sender"
        )
        join_condition = expr(
            f"{key_condition} AND level IS NOT NULL AND block_timestamp >= arrival"
        )
        return addresses.withColumnRenamed("shard", "own_shard").join(
            edges.hint("merge"), join_condition, "left"
        )

    try:
        yield join_edges
    finally:
        edges.unpersist()


def _choose_lookup_partitions(spark: SparkSession, tasks: int) -> int:
    """Use the shuffle partition count, saving a shuffle per hop, unless it is too low or far too high for the edges."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        configured
        if tasks <= configured <= 4 * max(tasks, spark.sparkContext.defaultParallelism)
        else tasks
    )
