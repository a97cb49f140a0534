"""Tests for near-duplicate vector detection, using a brute-force all-pairs comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tidegauge.llm import queries
from tidegauge.llm.embedding_dedup import (
    PivotIndex,
    candidate_pairs,
    group_similar_vectors,
)
from tidegauge.sources.inputs import literal_rows

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(rows):
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, centers, cosine):
    """Generate one random vector per center with exactly the given cosine similarity to it."""
    noise = rng.normal(size=centers.shape)
    orthogonal = l2_normalize(
        noise - (noise * centers).sum(axis=1, keepdims=True) * centers
    )
    return cosine * centers + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        n: (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in components
    }


def collect_vector_groups(spark, vectors, index=PivotIndex()):
    result = group_similar_vectors(
        literal_rows(spark, SCHEMA, enumerate(vectors.tolist())), index
    )
    return {vec_id: tuple(row) for vec_id, row in collect_by_id(result).items()}


def test_each_candidate_pair_is_generated_exactly_once():
    top_pivots = np.argsort(np.random.default_rng(0).random((80, 14)), axis=1)[:, :4]
    pair_counts = Counter()
    for pivot in range(14):
        rows = np.flatnonzero((top_pivots == pivot).any(axis=1))
        pair_counts.update(
            zip(
                *(
                    rows[indices]
                    for indices in candidate_pairs(top_pivots[rows], pivot, 2)[:2]
                )
            )
        )
    assert pair_counts == {
        (a, b): 1
        for a, b in combinations(range(80), 2)
        if len({*top_pivots[a]} & {*top_pivots[b]}) >= 2
    }


@pytest.mark.parametrize("common_direction", [0, 2.5])
def test_high_recall_and_no_false_positives_near_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    centers = l2_normalize(rng.normal(size=(2000, 64)) + common_direction)
    vectors = np.vstack(
        [
            centers,
            random_vectors_at_cosine(rng, centers[:1000], 0.9501),
            random_vectors_at_cosine(rng, centers[1000:], 0.9499),
        ]
    )
    result = collect_vector_groups(spark, vectors)
    expected = brute_force_groups(vectors)
    assert all(result[n][1] <= expected[n][1] for n in expected)
    assert sum(row[1] for row in result.values()) >= 0.95 * sum(
        row[1] for row in expected.values()
    )


@pytest.mark.parametrize(
    "index",
    [
        PivotIndex(block_size=60, links_per_task=50),
        PivotIndex(block_size=25, max_pivots=40),
        PivotIndex(max_pivots=3),
    ],
    ids=["tiled lists", "split lists", "too few pivots"],
)
def test_clusters_exact_duplicates_and_chain_match_brute_force(spark, index):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(400, 32)))
    tight_cluster = random_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 250, axis=0), 0.999
    )
    loose_clusters = random_vectors_at_cosine(
        rng, np.repeat(base_vectors[:2], 60, axis=0), 0.976
    )
    chain = np.pad(
        [[np.cos(step / 5), np.sin(step / 5)] for step in range(12)], ((0, 0), (0, 30))
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                tight_cluster,
                loose_clusters,
                tight_cluster[:20],
                loose_clusters[:5],
                base_vectors[5:9] * 4,
                chain,
            ]
        )
    )
    assert collect_vector_groups(spark, vectors, index) == brute_force_groups(vectors)


def test_query_matches_brute_force(spark, data_root):
    rows = sorted(
        read_parquet_rows(data_root / "sf0.01", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    result = collect_by_id(queries.similar_vector_groups(spark, data_root / "sf0.01"))
    assert {n: tuple(row) for n, row in result.items()} == brute_force_groups(
        np.array([row["embedding"] for row in rows])
    )


def test_handles_edge_case_vectors_and_empty_table(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, -1.0]), (23, [-1.0, -1.0])]
    embeddings = with_conflicting_columns(literal_rows(spark, SCHEMA, rows))
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(None, 0, None, True), (23, 1, 23, True), (23, 1, 23, True)]
    assert Counter(map(tuple, group_similar_vectors(embeddings).collect())) == Counter(
        expected
    )
    assert group_similar_vectors(embeddings.limit(0)).collect() == []


@pytest.mark.parametrize(
    "crowded", [30_000, 10_000], ids=["all crowded", "a third crowded"]
)
def test_recall_in_dense_regions_with_thousands_of_pivots(spark, crowded):
    rng = np.random.default_rng(3)
    centers = l2_normalize(
        rng.normal(size=(30_000, 64)) + 1.9 * (np.arange(30_000) < crowded)[:, None]
    )
    result = collect_vector_groups(
        spark,
        np.vstack([centers, random_vectors_at_cosine(rng, centers[:1500], 0.9501)]),
    )
    recall = np.mean([result[n][2] == result[30_000 + n][2] for n in range(1500)])
    assert recall >= 0.95


def test_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(4)
    vectors = np.pad(rng.normal(size=(6000, 24)) + 1.5, ((0, 0), (0, 104)))
    result = collect_vector_groups(spark, vectors)
    expected = brute_force_groups(vectors)
    assert all(result[n][1] <= expected[n][1] for n in expected)
    recall = sum(row[1] for row in result.values()) / sum(
        row[1] for row in expected.values()
    )
    assert recall >= 0.97
