"""Connected components of a graph of any size and diameter."""

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.sources.scratch import ScratchFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_BATCHES_AT_ONCE = 100  # One million edges at Spark's default batch size


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``address, component`` for ``address, other`` edges, which must be given in both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Edges are partitioned by
    address, and each address is labelled with the lowest-hashing address reachable within its task.
    The labels become the nodes of a graph that is smaller by a constant factor, and this repeats
    until no edges remain. The result is backed by tables in ``scratch``.
    """
    levels = []
    for seed in count():
        local_labels = edges.hint("rebalance", "address").mapInPandas(
            partial(_label_local_components, seed), "address string, component string"
        )
        labels = scratch.save(
            local_labels.groupBy("address").agg(F.min("component").alias("component"))
        )
        levels.append(labels)
        contracted_edges = (
            edges.join(labels, "address")
            .join(labels.toDF("other", "other_component"), "other")
            .selectExpr("component AS address", "other_component AS other")
            .where("address <> other")
        )
        edges, edge_count = scratch.save_and_measure(
            contracted_edges.distinct(), F.count("*")
        )
        if not edge_count:
            break

    def propagate_labels(coarse_labels: DataFrame, fine_labels: DataFrame) -> DataFrame:
        resolved = fine_labels.join(
            coarse_labels.toDF("component", "final"), "component", "left"
        )
        return resolved.selectExpr("address", "coalesce(final, component) AS component")

    return reduce(propagate_labels, reversed(levels))


def _label_local_components(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _ARROW_BATCHES_AT_ONCE)):
        edges = pd.concat(chunk)
        codes, addresses = pd.factorize(
            np.concatenate([edges["address"], edges["other"]])
        )
        hash_order = np.argsort(
            pd.util.hash_array(addresses, hash_key=f"{seed:016d}", categorize=False)
        )
        src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
        labels = _find_min_reachable_nodes(src, dst, len(addresses))
        src = np.unique(src)
        yield pd.DataFrame(
            {
                "address": addresses[hash_order[src]],
                "component": addresses[hash_order[labels[src]]],
            }
        )


def _find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return, for each node, the lowest node ID in its connected component."""
    parents = np.arange(num_nodes)
    while ((src_roots := parents[src]) != (dst_roots := parents[dst])).any():
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
