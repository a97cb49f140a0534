"""Tests for SuperMinHash and near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    reference_components,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tidegauge.llm import queries
from tidegauge.llm.components import union_find
from tidegauge.llm.superminhash import shingle_hashes, shingles, compute_signatures
from tidegauge.llm.text_dedup import TextSimilarity, group_near_duplicates


def reference_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(texts, width):
    shingle_sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(
            sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id])), 2
        )
        if 100 * len(shingle_sets[left]) >= 80 * len(shingle_sets[right]) > 0
        and 180 * len(shingle_sets[left] & shingle_sets[right])
        >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]))
    ]
    return sorted(
        (n, len(shingle_sets[n]), root, root == n)
        for n, root in reference_components(shingle_sets, edges).items()
    )


def random_elements(rng, count):
    return rng.integers(0, 2**64, count, dtype=np.uint64)


@given(st.text("abAB É\n\t"), st.integers(1, 5))
def test_hash_and_shingle_counts_match_reference(text, width):
    assert len(shingle_hashes(text.encode(), width)) == len(
        shingles(text.encode(), width)
    )
    assert len(shingles(text.encode(), width)) == len(reference_shingles(text, width))


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find(edges):
    endpoints = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(union_find(30, *endpoints))) == reference_components(
        range(30), edges
    )


@pytest.mark.parametrize("size", [1, 7, 500, 70_000])
def test_early_stopping_does_not_change_signatures(size):
    elements = random_elements(np.random.default_rng(size), size)
    singleton_signatures = compute_signatures(list(elements[:, None]), 16)
    assert (np.sort(singleton_signatures >> 32, axis=1) == np.arange(16)).all()
    assert (
        compute_signatures([elements[:0], elements], 16)[1]
        == singleton_signatures.min(axis=0)
    ).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    unions = [random_elements(rng, 60) for _ in range(2000)]
    agreement = compute_signatures(
        [union[:45] for union in unions], 240
    ) == compute_signatures([union[15:] for union in unions], 240)
    assert agreement.mean() == pytest.approx(0.5, abs=0.003)
    assert agreement.mean(axis=1).var() < 0.6 * 0.5 * 0.5 / 240


def test_query_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(data_root / "sf0.01", "documents")
    }
    result = queries.near_duplicate_groups(spark, data_root / "sf0.01")
    assert sorted(map(tuple, result.collect())) == brute_force_groups(texts, 2)


@pytest.mark.parametrize(
    "similarity",
    [
        TextSimilarity(),
        TextSimilarity(
            shingle_words=2, block_bytes=20_000, crowded_blocks=2, links_per_task=40
        ),
    ],
)
def test_handles_duplicates_transitive_matches_borderline_pairs_and_boilerplate(
    spark, similarity
):
    boilerplate = generate_text("passage", 70)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_random_words(generate_text(0, 200), seed, seed % 16)
        for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{boilerplate} {generate_text(seed, 6 + seed % 15)}" for seed in range(200)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 6 + seed % 15)} a b c d e f g h i"
        for seed in range(0, 200, 7)
    ]
    texts += [
        "a b c d e",
        "A B C D E F",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]  # Each shingle width has a pair at exactly 80% Jaccard similarity
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    result = group_near_duplicates(make_documents(spark, texts, ids=ids), similarity)
    assert sorted(map(tuple, result.collect())) == brute_force_groups(
        dict(zip(ids, texts)), similarity.shingle_words
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(3, 100_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "É",
                "é",
                long_text,
                replace_random_words(long_text, 1, 500),
            ],
            start=-3,
        )
    )
    extra_rows = [(None, "one"), (50, "twice"), (50, "twice"), (51, "one"), (51, None)]
    ids, all_texts = zip(*texts.items(), *extra_rows)
    docs = with_conflicting_columns(make_documents(spark, all_texts, ids=ids))
    expected = [
        (None, 1, None, True),
        (50, 1, 50, True),
        (50, 1, 50, True),
        (51, 1, 0, False),
        (51, 0, 0, False),
    ]
    assert Counter(map(tuple, group_near_duplicates(docs).collect())) == Counter(
        brute_force_groups(texts, 5) + expected
    )
    assert group_near_duplicates(docs.limit(0)).collect() == []
