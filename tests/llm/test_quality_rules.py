"""Tests for text statistics, robust covariance estimation and the quality filter that uses them."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tidegauge.llm import queries
from tidegauge.llm.quality_rules import evaluate_quality
from tidegauge.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 6)] == pytest.approx(
        [5.0239, 14.4494], abs=1e-4
    )


def test_covariance_fit_tolerates_20_percent_outliers_and_warns_if_not_converged(
    spark, caplog
):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([0, 0, 0], true_covariance, 4000)
    strata = {
        "tainted": np.vstack([inliers, rng.normal([3, -3, 0], 0.3, (1000, 3))]),
        "shifted": inliers + 5,
    }
    rows = [
        (name, *point)
        for name, points in strata.items()
        for point in (np.rint(points * 1024) / 1024).tolist()
    ]
    points_df = literal_rows(
        spark,
        "stratum string, x0 double, x1 double, x2 double",
        [*rows, ("tiny", 0.0, 0.0, 0.0)],
    )
    with ScratchFolder(spark) as scratch:
        fits = collect_by_id(
            RobustCovariance([0.01] * 3).fit(points_df, scratch, min_points=2)
        )
        assert not caplog.records
        RobustCovariance([0.01] * 3, max_steps=1).fit(points_df, scratch)
    assert "still improving" in caplog.text
    assert fits.keys() == strata.keys()
    for name, center in (("tainted", 0), ("shifted", 5)):
        assert fits[name].center == pytest.approx([center] * 3, abs=0.06)
        assert np.linalg.inv(fits[name].precision) == pytest.approx(
            true_covariance, abs=0.12
        )
        assert fits[name].log_det == pytest.approx(
            -np.linalg.slogdet(fits[name].precision)[1]
        )


def test_query_counts_are_exact_and_verdicts_match_labels(spark, data_root):
    result = collect_by_id(queries.quality_verdicts(spark, data_root / "sf0.01"))
    for row in read_parquet_rows(data_root / "sf0.01", "documents"):
        assert (
            reference_counts(row["text"]).items()
            <= result[row["doc_id"]].asDict().items()
        )
    labeled_rows = [
        (result[row["doc_id"]], row["quality"])
        for row in read_parquet_rows(data_root / "sf0.01", "labels")
    ]
    assert not any(row.kept for row, _ in labeled_rows if row.base_failed)
    assert (
        np.mean(
            [row.kept == label for row, label in labeled_rows if not row.base_failed]
        )
        >= 0.99
    )


def test_outliers_are_detected_per_source(spark):
    tabular_texts = [generate_text(seed).replace(" ", " | ") for seed in range(62)]
    texts = [*tabular_texts, *(generate_text(seed) for seed in range(301))]
    sources = [None] * 60 + ["web", "rare"] + ["web"] * 300 + ["rare"]
    result = collect_by_id(evaluate_quality(make_documents(spark, texts, sources)))
    assert {doc_id for doc_id, row in result.items() if not row.kept} == {60, 61}


def test_duplicate_lines_and_repeated_words_each_trigger_rejection(spark):
    def wrap_lines(words):
        return [
            " ".join(words[start : start + 60]) for start in range(0, len(words), 60)
        ]

    baseline_docs = [generate_text(seed, 600).split() for seed in range(100)]
    words = baseline_docs[0]
    with_duplicate_lines = wrap_lines(words[:510]) + random.Random(0).choices(
        words[510:520], k=90
    )
    with_repeated_words = wrap_lines(words[:465] + words[:135])
    with_minor_repetition = wrap_lines(words) + [" ".join(words[:6])] * 2
    texts = map(
        "\n".join,
        [
            *map(wrap_lines, baseline_docs),
            with_duplicate_lines,
            with_repeated_words,
            with_minor_repetition,
        ],
    )
    result = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    assert not any(row.base_failed for row in result.values())
    assert {doc_id for doc_id, row in result.items() if not row.kept} == {100, 101}


def test_edge_case_rows_use_base_rules_when_corpus_is_too_small_to_fit(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "😀#", " ", "\n", "\r", "\t"], k=40))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(1, 200_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[None] * len(texts))
    )
    rows = evaluate_quality(docs).collect()
    fields = list(reference_counts(""))
    assert sorted([row[name] for name in fields] for row in rows) == sorted(
        [*reference_counts(t).values()] for t in texts
    )
    assert all(row.kept != row.base_failed and row.distance is None for row in rows)
    assert evaluate_quality(docs.limit(0)).collect() == []
