"""Connected components over row ids, each labeled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tidegauge.operators.components import connected_components
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prepare_skewed_join

EDGE_SCHEMA = "id long, other long"
EDGES_PER_TASK = 1_000_000


def group_links(
    edges: DataFrame, scratch: ScratchFolder, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id, component`` for each id that the ``id, other`` edges connect to a smaller id.

    Graphs with up to ``edges_per_task`` edges use a single union-find. Larger graphs are contracted iteratively,
    with a union-find in each task. The result is backed by tables in ``scratch``.
    """
    edges, edge_count = scratch.save_and_measure(
        edges.filter("id <> other"), count("*")
    )
    if edge_count <= edges_per_task:
        return (
            edges.coalesce(1)
            .mapInArrow(_partition_spanning_forest, EDGE_SCHEMA)
            .toDF("id", "component")
        )

    string_edges = edges.select(
        col("id").cast("string").alias("address"), col("other").cast("string")
    )
    labeled = connected_components(
        string_edges.union(string_edges.select("other", "address")), scratch
    )
    members = scratch.save(
        labeled.select(
            col("address").cast("long").alias("id"), col("component").alias("group")
        )
    )
    min_ids = members.groupBy("group").agg(F.min("id").alias("component"))
    return (
        members.join(prepare_skewed_join(min_ids), "group")
        .filter("id <> component")
        .select("id", "component")
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining on ``id``. A row absent from ``components`` is its own root."""
    component_columns = {
        "component_id": coalesce("component", "id"),
        "kept": col("component").isNull(),
    }
    return (
        rows.join(components, "id", "left")
        .withColumns(component_columns)
        .drop("component")
    )


def spanning_forest(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Return one edge from each non-root id to its component's root. ``src`` and ``dst`` are indices into ``ids``."""
    roots = ids[union_find(len(ids), src, dst)]
    return pa.record_batch({"id": ids[roots != ids], "other": roots[roots != ids]})


def union_find(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, by hooking roots under smaller ones and compressing paths."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _partition_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["id"], batch["other"]]) for batch in batches]:
        ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        yield spanning_forest(ids, *endpoints.reshape(2, -1))
