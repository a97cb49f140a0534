"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tidegauge.llm import queries
from tidegauge.llm.mixing import (
    TokenBudget,
    bounded_knapsack,
    fit_budget,
    fixed_weights,
    mix_sources,
    build_mixed_dataset,
    rotating_weights,
)


def reference_targets(sizes):
    """Compute per-source targets, capping each at three times the source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def sum_by_source(rows, field):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[field]
    return sums


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 4), max_size=5),
    st.integers(0, 150),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), int)
    counts = np.array(list(counts_by_size.values()), int)
    feasible_totals = {
        int(np.dot(choice, sizes))
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = bounded_knapsack(sizes, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert selected_counts @ sizes == min(
        feasible_totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 20_000)
    counts = 1 + 10**11 // sizes**2
    budget = int(sizes @ counts * 0.37)
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected_counts == budget and (selected_counts <= counts).all()
    assert selected_counts[10_000:].sum() / counts[10_000:].sum() == pytest.approx(
        0.37, abs=0.01
    )


def test_query_meets_every_target(spark, data_root):
    rows = queries.source_mix(spark, data_root / "sf0.01").collect()
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_parquet_rows(data_root / "sf0.01", "documents")
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    targets = reference_targets(sum_by_source(rows, "size"))
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_source(rows, "taken") == pytest.approx(targets, abs=0.5)
    assert all(row.taken <= 3 * row.size for row in rows)


def test_caps_small_sources_and_counts_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 10 + n % 7) for n in range(60)),
        generate_text(0, 50_000),
        "",
        "twice",
        "twice",
    ]
    sources = (
        [None] * len(EDGE_CASE_TEXTS)
        + ["é", "Z", "a", "😀", "\uffff", "a"] * 10
        + ["long", "blank", "a", "a"]
    )
    ids = [None, *range(len(texts) - 3), 99, 99]
    docs = with_conflicting_columns(make_documents(spark, texts, sources, ids))
    rows = mix_sources(docs, rotating_weights(1, 2, 3)).collect()
    assert sorted(row.size for row in rows) == sorted(
        len(split_words(text)) for text in texts
    )
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(sum_by_source(rows, "size"))
    )
    assert {row.copies for row in rows if row.source not in ("long", "blank")} == {3}
    assert mix_sources(docs.limit(0), rotating_weights(1)).collect() == []


def test_tie_breaking_depends_on_seed_not_partitioning(spark):
    docs = make_documents(spark, ["x" * 5] * 3000, ["hot"] * 2900 + ["unwanted"] * 100)

    def sample_doc_ids(rows, seed):
        mix_df = mix_sources(
            rows,
            fixed_weights({"hot": 0.7}),
            TokenBudget(share=0.5, seed=seed),
            size=col("n_chars"),
        )
        return {row.doc_id for row in mix_df.filter("copies > 0").collect()}

    baseline_ids = sample_doc_ids(docs, seed=1)
    assert len(baseline_ids) == 1500 and max(baseline_ids) < 2900
    assert (
        sample_doc_ids(docs.repartition(7), seed=1)
        == baseline_ids
        != sample_doc_ids(docs, seed=2)
    )


def test_mixed_dataset_matches_copy_counts_when_quota_splits_duplicate_rows(spark):
    ids = [*range(200), *[777] * 101]
    texts = [
        *(generate_text(n, 5 + n % 4) for n in range(200)),
        *["the same row again"] * 101,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, "a"] * 100 + ["repeats"] * 101, ids)
    )
    weight = fixed_weights({None: 1, "a": 5, "repeats": 2})
    expected_copies = Counter()
    for allocation in mix_sources(docs, weight).collect():
        expected_copies[allocation.doc_id] += allocation.copies

    mixed_rows = build_mixed_dataset(docs, weight).collect()
    assert (
        expected_copies[777] % 101
        and Counter(row.doc_id for row in mixed_rows) == +expected_copies
    )
    assert set(mixed_rows) < set(docs.collect())
