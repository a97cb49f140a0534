"""Cluster near-duplicate embeddings using a pivot-permutation index.

Each vector is indexed by its nearest pivots, ordered by distance. Similar vectors rank the pivots almost
identically, so they appear together in some pivot's posting list. Within a list, pairs that share enough pivots
are verified by cosine similarity. A pair is counted only in the list of its best-ranked shared pivot, so lists
can be processed independently and return only a per-vector count and a spanning forest.

As pivots become more numerous and more densely packed, similar vectors agree less on the nearest ones. The number
of pivots per vector is therefore increased, up to all pivots, until pairs sampled from the data reach the target recall.

Two exact optimizations avoid quadratic time on long posting lists. Vectors within half the threshold angle of
their nearest pivot form its ball and, by the triangle inequality, all match without being compared. A list that
is still long without its largest ball is partitioned by a second pivot, which candidates must also share.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    lit,
    md5,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidegauge.llm.batches import to_lists, to_matrix
from tidegauge.llm.components import (
    EDGES_PER_TASK,
    group_links,
    union_find,
    with_component,
)
from tidegauge.llm.samples import seeded_sample
from tidegauge.llm.tiles import assign_tiles
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import broadcast_if_small, prepare_skewed_join

_CELLS_PER_BATCH = 2**22
_PIVOTS_PER_BATCH = 256


@dataclass(frozen=True)
class PivotIndex:
    """Index settings. Vectors match if they reach ``min_cosine`` and share at least ``min_shared`` nearest pivots.

    Each vector is assigned at least ``nearest`` pivots. This number is increased until recall reaches
    ``min_recall`` on the least similar matches of ``probes`` sampled vectors.

    Pivots are a seeded sample of ``pivots_per_root`` times the square root of the vector count, capped at
    ``max_pivots``. Every vector is indexed. A tile contains two blocks of about ``block_size`` vectors each.
    """

    min_cosine: float = 0.95
    nearest: int = 8
    min_shared: int = 2
    pivots_per_root: int = 16
    max_pivots: int = 32_768
    block_size: int = 512
    links_per_task: int = EDGES_PER_TASK
    seed: int = 0
    min_recall: float = 0.99
    probes: int = 2_000


def group_similar_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex(), id_column: str = "vec_id"
) -> DataFrame:
    """Return one row per input row with its integer id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other rows that match directly, by double-precision cosine similarity of
    ``embedding``; identical vectors and duplicate rows match each other. ``component_id`` is the smallest id in
    the connected component, and ``kept`` is true if that is the row's own id. Vectors of different dimensions
    never match. Neither do vectors that are null, empty or zero, contain a null or non-finite value, or have a
    null id. Rows with a null id are kept with a null component. Other columns are ignored.
    """
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding") if is_float else col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col(id_column).isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        col(id_column).cast("long").alias("id"),
        when(is_valid, unhex(md5(vector.cast("string")))).alias("digest"),
        vector.alias("vector"),
    )
    result_scratch = ScratchFolder(embeddings.sparkSession)
    members = result_scratch.save(rows.drop("vector"))
    with ScratchFolder(embeddings.sparkSession) as scratch:
        by_vector = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
        deduplicated = by_vector.agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        distinct, count = scratch.save_and_measure(deduplicated, F.count("*"))
        pivots = _choose_pivots(distinct, count, index)
        index = _calibrate(distinct, count, pivots, index)
        indexed = scratch.save(_assign_pivots(distinct, pivots, index))
        matches = scratch.save(
            _search_similar_pairs(indexed, index, scratch).union(
                _guaranteed_edges(indexed)
            )
        )
        degrees = result_scratch.save(
            matches.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        )
        canonical_ids = distinct.filter("copies > 1").select(
            "digest", col("id").alias("other")
        )
        edges = (
            matches.select("id", "other")
            .distinct()
            .union(members.join(canonical_ids, "digest").select("id", "other"))
        )
        components = result_scratch.save(
            group_links(edges, scratch, index.links_per_task)
        )
    return with_component(members.join(degrees, "digest", "left"), components).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )


def _sample_by_dimension(
    distinct: DataFrame, sample_size: int, count: int, seed: int
) -> dict[int, np.ndarray]:
    sample = (
        seeded_sample(distinct, "digest", sample_size, count, seed)
        .select("vector")
        .toArrow()["vector"]
    )
    return {
        unit_vectors.shape[1]: unit_vectors
        for _, unit_vectors in _group_by_dimension(sample.combine_chunks())
    }


def _choose_pivots(
    distinct: DataFrame, count: int, index: PivotIndex
) -> dict[int, np.ndarray]:
    sample_size = min(index.pivots_per_root * isqrt(count), index.max_pivots)
    sample = _sample_by_dimension(distinct, sample_size, count, index.seed)
    return {
        dim: select_diverse_pivots(unit_vectors, index.min_cosine)
        for dim, unit_vectors in sample.items()
    }


def _calibrate(
    distinct: DataFrame, count: int, pivots: dict[int, np.ndarray], index: PivotIndex
) -> PivotIndex:
    """Return the index with ``nearest`` increased until both kinds of calibration pairs reach ``min_recall``.

    Each probe is paired with its least similar match in the whole table, to capture the directions of real matches.
    Matches may be too rare for the probes to have any, so each is also paired with a copy rotated by the threshold angle.
    """
    sample = _sample_by_dimension(distinct, index.probes, count, index.seed + 1)
    probes = {
        dim: vectors
        for dim, vectors in sample.items()
        if len(pivots.get(dim, ())) > index.nearest
    }
    if not probes:
        return index
    per_task = distinct.select("vector").mapInArrow(
        partial(_find_farthest_matches, probes, index.min_cosine),
        "probe long, cosine double, partner array<double>",
    )
    per_probe = per_task.groupBy(size("partner"), "probe").agg(
        F.min(struct("cosine", "partner")).alias("link")
    )
    farthest = per_probe.select("probe", "link.partner").toArrow()
    pair_sets = [
        (vectors, _random_vectors_at_cosine(vectors, index.min_cosine, index.seed))
        for vectors in probes.values()
    ]
    for indices, neighbors in _group_by_dimension(farthest["partner"].combine_chunks()):
        pair_sets.append(
            (
                probes[neighbors.shape[1]][farthest["probe"].to_numpy()[indices]],
                neighbors,
            )
        )
    return replace(
        index,
        nearest=max(
            _required_pivot_count(pairs, pivots[pairs[0].shape[1]], index)
            for pairs in pair_sets
        ),
    )


def _find_farthest_matches(
    probes: dict[int, np.ndarray], min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``probe, cosine, partner`` for each probe's farthest non-parallel match in this partition, by brute force."""
    farthest = {
        dim: (np.full(len(queries), np.inf), np.zeros_like(queries))
        for dim, queries in probes.items()
    }
    for _, unit_vectors in chain.from_iterable(
        _group_by_dimension(batch["vector"]) for batch in batches
    ):
        if (queries := probes.get(unit_vectors.shape[1])) is not None:
            lowest, neighbors = farthest[unit_vectors.shape[1]]
            for chunk in np.array_split(
                unit_vectors, 1 + len(unit_vectors) * len(queries) // _CELLS_PER_BATCH
            ):
                cosines = queries @ chunk.T
                cosines[(cosines < min_cosine) | (cosines > 1 - 1e-9)] = np.inf
                farther = cosines.min(axis=1) < lowest
                lowest[farther], neighbors[farther] = (
                    cosines[farther].min(axis=1),
                    chunk[cosines[farther].argmin(axis=1)],
                )
    for lowest, neighbors in farthest.values():
        if len(matched := np.flatnonzero(lowest < np.inf)):
            yield pa.record_batch(
                {
                    "probe": matched,
                    "cosine": lowest[matched],
                    "partner": to_lists(neighbors[matched]),
                }
            )


def _random_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    """Rotate each vector in a random direction so that its similarity to the original is exactly ``cosine``."""
    noise = np.random.default_rng([abs(seed), *unit_vectors.shape]).normal(
        size=unit_vectors.shape
    )
    orthogonal = _normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + sqrt(1 - cosine**2) * orthogonal


def _required_pivot_count(
    pairs: tuple[np.ndarray, np.ndarray], pivots: np.ndarray, index: PivotIndex
) -> int:
    """Return the number of nearest pivots needed to reach ``min_recall`` on the pairs, searching in 25% steps."""
    k = index.nearest
    while k < len(pivots):
        pair_pivots = np.sort(
            np.hstack([nearest_pivots(vectors, pivots, k) for vectors in pairs])
        )
        if (
            np.mean((np.diff(pair_pivots) == 0).sum(axis=1) >= index.min_shared)
            >= index.min_recall
        ):
            break
        k = min(k + max(k // 4, 1), len(pivots))
    return k


def _assign_pivots(
    distinct: DataFrame, pivots: dict[int, np.ndarray], index: PivotIndex
) -> DataFrame:
    """Add each vector's dimension as ``length``, its nearest ``pivots`` in order, and its ``ball`` (-1 if none)."""
    half_angle_cosine = sqrt((1 + index.min_cosine) / 2) + 1e-9

    def assign_batch(vectors: pa.Array) -> pa.Array:
        # If a dimension has too few pivots, all of its vectors get the same ones, so every pair is compared.
        ranked = np.tile(np.arange(index.nearest, dtype=np.int32), (len(vectors), 1))
        balls = np.full(len(vectors), -1, np.int32)
        for indices, unit_vectors in _group_by_dimension(vectors):
            if (dim_pivots := pivots.get(unit_vectors.shape[1])) is not None:
                ranked[indices, : len(dim_pivots)] = nearest_pivots(
                    unit_vectors, dim_pivots, min(index.nearest, len(dim_pivots))
                )
                closest = ranked[indices, 0]
                balls[indices] = np.where(
                    (unit_vectors * _normalize_rows(dim_pivots[closest])).sum(axis=1)
                    >= half_angle_cosine,
                    closest,
                    -1,
                )
        return pa.StructArray.from_arrays(
            [to_lists(ranked), pa.array(balls)], ["pivots", "ball"]
        )

    assignment = arrow_udf(assign_batch, "struct<pivots array<int>, ball int>")(
        "vector"
    )
    return distinct.withColumns(
        {"length": size("vector"), "pivots": assignment.pivots, "ball": assignment.ball}
    )


def _guaranteed_edges(indexed: DataFrame) -> DataFrame:
    """Return edges within a ball, or else between identical vectors, in the schema of ``_search_similar_pairs``."""
    in_ball = indexed.filter("ball >= 0")
    balls = in_ball.groupBy("length", "ball").agg(
        (F.sum("copies") - 1).alias("n_links"), F.min("id").alias("other")
    )
    ball_edges = in_ball.join(
        prepare_skewed_join(balls.filter("n_links > 0")), ["length", "ball"]
    )
    duplicate_edges = indexed.filter("ball < 0 AND copies > 1").selectExpr(
        "digest", "id", "copies - 1", "id"
    )
    return ball_edges.select("digest", "id", "n_links", "other").union(duplicate_edges)


def _search_similar_pairs(
    indexed: DataFrame, index: PivotIndex, scratch: ScratchFolder
) -> DataFrame:
    """Return ``digest, id, n_links, other`` per tile and matched vector; ``other`` is its union-find root in the tile."""
    list_key = ["length", "pivot", "part"]
    n_other_pivots = index.nearest - 1
    postings = indexed.withColumns(
        {"part": lit(0), "parts": lit(1), "pivot": explode("pivots")}
    )
    sizes, max_outer_blocks = scratch.save_and_measure(
        _plan_oversized_posting_lists(postings, list_key, index), F.max("outer")
    )
    if index.min_shared > 1 and (max_outer_blocks or 0) > n_other_pivots:
        part_counts = sizes.filter(col("outer") > n_other_pivots).select(
            "length", "pivot", (col("outer") * n_other_pivots).alias("parts")
        )
        part_ids = array_distinct(
            transform(expr("array_remove(pivots, pivot)"), lambda p: p % col("parts"))
        )
        postings = postings.drop("parts").join(
            broadcast_if_small(part_counts), ["length", "pivot"], "left"
        )
        postings = postings.fillna(1, "parts").withColumn("part", explode(part_ids))
        sizes = scratch.save(_plan_oversized_posting_lists(postings, list_key, index))

    sized_postings = postings.join(broadcast_if_small(sizes), list_key, "left").fillna(
        {"outer": 1, "inner": 0}
    )
    outer = col("outer")
    inner = col("inner")
    in_core = col("ball").eqNullSafe(col("core"))
    tiled = assign_tiles(
        sized_postings.filter(outer > 0), xxhash64("digest"), in_core, outer, inner
    )
    # A block appears in several tiles. Count intra-block pairs only in the tile it shares with the next block.
    is_owner_tile = array_contains("tile", (col("block") + 1) % (outer + inner)).alias(
        "at_home"
    )
    member = struct(
        "id", "digest", "copies", "vector", "pivots", "ball", "block", is_owner_tile
    )
    tiles = tiled.groupBy(*list_key, "parts", "tile").agg(
        collect_list(member).alias("members")
    )
    candidate_tiles = tiles.filter("size(members) > 1").select(
        struct("pivot", "part", "parts").alias("list"), "members"
    )
    return candidate_tiles.mapInArrow(
        partial(_verify_tiles, index),
        "digest binary, id long, n_links long, other long",
    )


def _plan_oversized_posting_lists(
    postings: DataFrame, list_key: list[str], index: PivotIndex
) -> DataFrame:
    """Return the largest ball (``core``) and the ``inner`` and ``outer`` block counts of each multi-block list."""
    largest_ball = F.max(when(col("ball") >= 0, struct("count", "ball"))).alias(
        "largest"
    )
    list_stats = (
        postings.groupBy(*list_key, "ball")
        .count()
        .groupBy(list_key)
        .agg(F.sum("count").alias("total"), largest_ball)
    )
    core_size = zeroifnull("largest.count")
    return list_stats.filter(col("total") > index.block_size).select(
        *list_key,
        col("largest.ball").alias("core"),
        ceil(core_size / index.block_size).alias("inner"),
        ceil((col("total") - core_size) / index.block_size).alias("outer"),
    )


def _verify_tiles(
    index: PivotIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for list_info, tile in chain.from_iterable(
        zip(batch["list"].to_pylist(), batch["members"]) for batch in batches
    ):
        members = tile.values.take(pc.sort_indices(tile.values.field("id")))
        ids, digests, copies, vectors, pivots, *tiling_columns = members.flatten()
        balls, blocks, is_owner_tile = (
            column.to_numpy(zero_copy_only=False) for column in tiling_columns
        )
        left, right, second_pivot = candidate_pairs(
            to_matrix(pivots), list_info["pivot"], index.min_shared
        )
        in_this_tile = (second_pivot % list_info["parts"] == list_info["part"]) & (
            (blocks[left] != blocks[right]) | is_owner_tile[left]
        )
        needs_check = (balls[left] < 0) | (balls[left] != balls[right])
        unit_vectors = _normalize_rows(to_matrix(vectors))
        is_match = (
            in_this_tile
            & needs_check
            & ((unit_vectors @ unit_vectors.T)[left, right] >= index.min_cosine)
        )
        if is_match.any():
            left = left[is_match]
            right = right[is_match]
            copies = copies.to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(
                n_links,
                np.concatenate([left, right]),
                copies[np.concatenate([right, left])],
            )
            roots = ids.take(union_find(len(ids), left, right))
            result = pa.record_batch(
                {"digest": digests, "id": ids, "n_links": n_links, "other": roots}
            )
            yield result.filter(n_links > 0)


def candidate_pairs(
    ranked: np.ndarray, pivot: int, min_shared: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share at least ``min_shared`` pivots, with ``pivot`` as the best-ranked one.

    Shared pivots are ranked by the sum of their positions in the two rows, then by pivot id. The third array
    holds the highest id among each pair's other shared pivots.
    """
    n_rows, k = ranked.shape
    pivot_rank = np.argmax(ranked == pivot, axis=1)
    n_shared = np.ones(n_rows**2, np.int16)
    second_pivot = np.zeros(n_rows**2, ranked.dtype)
    outranked = np.zeros(n_rows**2, bool)
    order = np.argsort(ranked, axis=None, kind="stable")
    pivot_ids, starts, counts = np.unique(
        ranked.ravel()[order], return_index=True, return_counts=True
    )
    for count in np.unique(counts[(counts > 1) & (pivot_ids != pivot)]):
        # Process all other pivots that occur in exactly `count` rows together, one per matrix row.
        other_pivots = (counts == count) & (pivot_ids != pivot)
        rows, ranks = np.divmod(order[starts[other_pivots, None] + np.arange(count)], k)
        rank_diff = pivot_rank[rows] - ranks
        ranks_better = (
            2 * (rank_diff[:, :, None] + rank_diff[:, None, :])
            + (pivot_ids[other_pivots] < pivot)[:, None, None]
            > 0
        )
        pair_indices = (rows[:, :, None] * n_rows + rows[:, None, :]).ravel()
        np.add.at(n_shared, pair_indices, np.int16(1))
        np.maximum.at(
            second_pivot, pair_indices, np.repeat(pivot_ids[other_pivots], count**2)
        )
        outranked[pair_indices[ranks_better.ravel()]] = True
    left, right = np.nonzero(
        np.triu(((n_shared >= min_shared) & ~outranked).reshape(n_rows, n_rows), 1)
    )
    return left, right, second_pivot[left * n_rows + right]


def select_diverse_pivots(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the sampled vectors that are not close to an earlier one.

    Pivots within a near-duplicate cluster would be ranked by noise, so its members would no longer share any.
    """
    unit_vectors = unit_vectors.astype(np.float32)
    keep_masks = []
    for start in range(0, len(unit_vectors), _PIVOTS_PER_BATCH):
        end = start + _PIVOTS_PER_BATCH
        is_close = unit_vectors[start:end] @ unit_vectors[:end].T >= 1 - 2 * (
            1 - min_cosine
        )
        keep_masks.append(~np.tril(is_close, start - 1).any(axis=1))
    return unit_vectors[np.concatenate(keep_masks)]


def nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    ranked = []
    for chunk in np.array_split(
        unit_vectors.astype(np.float32),
        1 + len(unit_vectors) * len(pivots) // _CELLS_PER_BATCH,
    ):
        distance = -chunk @ pivots.T
        top_k = np.argpartition(distance, k - 1, axis=1)[:, :k]
        ranked.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distance, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(ranked)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _normalize_rows(to_matrix(vectors.take(indices)))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling first so that squaring cannot overflow or underflow."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
