"""Tests for the quality and toxicity classifiers. The insulting sentences are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tidegauge.llm import queries, toxicity
from tidegauge.llm.boosting import BoostingParams, fit_boosted_trees, sigmoid
from tidegauge.llm.quality_classifier import fit_quality_model, score_quality
from tidegauge.llm.samples import seeded_sample, get_valid_labels
from tidegauge.llm.string_kernel import NystromMap
from tidegauge.sources.inputs import literal_rows

INSULTS = ["idiot", "moron", "stupid", "worthless"]
BENIGN_WORDS = "you are a the my really such good idea studio morning worth student more world iron lesson topic".split()
MODELS = [
    (fit_quality_model, score_quality),
    (toxicity.fit_toxicity_model, toxicity.score_toxicity),
]


def make_labels(spark, rows):
    return literal_rows(spark, queries.SCHEMAS["labels"], rows)


@pytest.mark.parametrize(
    ("query", "column", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.7, 0.98),
        (queries.toxicity_scores, "toxic", 0.3, 0.9),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, data_root, query, column, threshold, least_f1
):
    result = collect_by_id(query(spark, data_root / "sf0.1"))
    assert len(result) == len(read_parquet_rows(data_root / "sf0.1", "documents"))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labelled = (
        (row[column], result[row["doc_id"]])
        for row in read_parquet_rows(data_root / "sf0.1", "labels")
    )
    confusion = Counter(
        (label, row.predicted) for label, row in labelled if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, data_root, tmp_path, query
):
    original_dir = data_root / "sf0.001"
    flipped_labels = [
        f"if(crc32(string(doc_id)) % 4 = 2, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    ]
    projections = {
        "labels": ["doc_id", *flipped_labels],
        "documents": ["doc_id", "text"],
    }
    for table, columns in projections.items():
        modified_df = queries.read_table(spark, original_dir, table).selectExpr(
            *columns
        )
        modified_df.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert collect_by_id(query(spark, tmp_path)) == collect_by_id(
        query(spark, original_dir)
    )


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_handles_edge_case_rows_invalid_labels_and_empty_tables(spark, fit, score):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000,
        generate_text(0, 100_000),
        "same words",
        "same words",
        "no id",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[*range(len(texts) - 3), 50, 50, None])
    )
    mixed_labels = [(n, n % 2, n % 2) for n in range(8)] + [
        (50, 1, 1),
        (50, 1, 1),
        (None, 1, 1),
        (8, None, 7),
        (404, 0, 0),
    ]
    for rows in (mixed_labels, mixed_labels[:1], []):
        model = fit(docs, make_labels(spark, rows))
        result = score(docs, model).collect()
        scores = {row.text: row.score for row in result}
        assert len(result) == len(texts) and all(
            0 <= row.score <= 1 and row.kept == "mine" for row in result
        )
        assert scores[None] == scores[""]
    assert (
        score(
            docs.limit(0), fit(docs.limit(0), make_labels(spark, mixed_labels))
        ).collect()
        == []
    )


def test_samples_are_bounded_and_exclude_invalid_labels(spark):
    rows = [(1, 1, 0), (1, 1, 1), (2, 0, None), (2, 1, 1), (3, 5, 0), (None, 1, 1)]
    assert get_valid_labels(
        make_labels(spark, rows), "quality", "doc_id"
    ).collect() == [(1, 1)]
    ids = spark.range(5000)
    assert seeded_sample(ids, "id", 40, 5000).collect() == seeded_sample(
        ids.repartition(5), "id", 5000, 5000
    ).head(40)


def test_boosted_trees_learn_xor_and_match_per_row_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingParams(trees=40, depth=3)
    )
    assert np.mean((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    expected = [
        sigmoid(model.prior + sum(get_leaf_value(tree, row) for tree in range(40)))
        for row in rows[:50]
    ]
    assert model.probabilities(rows[:50]) == pytest.approx(expected)


def reference_kernel(word_a, word_b, decay):
    """Compute the normalised string kernel by enumerating all subsequences of length three."""

    def compute_spectrum(word):
        weights = Counter()
        for subsequence in combinations(enumerate(f"^{word}$"), 3):
            positions, characters = zip(*subsequence)
            weights[characters] += decay ** (positions[-1] - positions[0] + 1)
        norm = np.linalg.norm(list(weights.values()))
        return Counter(
            {characters: weight / norm for characters, weight in weights.items()}
        )

    spectrum_a = compute_spectrum(word_a)
    spectrum_b = compute_spectrum(word_b)
    return sum(
        weight * spectrum_b[characters] for characters, weight in spectrum_a.items()
    )


def test_nystrom_coordinates_reproduce_the_kernel_with_landmarks():
    landmarks = ["idiot", "banana", "a", "été", "stupid"]
    words = ["idxiot", "nanana", "été", "x", "stuuupid"]
    nystrom = NystromMap.of(landmarks, 0.6)
    expected = [
        [reference_kernel(word, landmark, 0.6) for landmark in landmarks]
        for word in words
    ]
    assert nystrom.coordinates(words) @ nystrom.coordinates(
        landmarks
    ).T == pytest.approx(np.array(expected), abs=1e-5)
    weights = np.arange(5.0)
    assert nystrom.function(weights)(words) == pytest.approx(
        nystrom.coordinates(words) @ weights, abs=1e-5
    )


def test_svm_converges_to_zero_gradient():
    features = np.random.default_rng(0).normal(size=(200, 5))
    labels = np.sign(features[:, 0] + features[:, 1] ** 2 - 1)
    weights, bias = toxicity.fit_svm(features, labels, np.full(200, 2.0))
    dual_coefs = 2.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert [*weights, bias] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()], abs=1e-2
    )


def test_scores_stay_calibrated_when_negative_coefficient_is_zeroed():
    rng = np.random.default_rng(0)
    features = np.column_stack([4 * rng.random((2000, 3)), np.ones(2000)])
    is_toxic = rng.random(2000) < sigmoid(features @ [2, 1, -2, -4])
    weights = toxicity.calibrate(features, is_toxic)
    assert weights[2] == 0 and sigmoid(features @ weights).mean() == pytest.approx(
        is_toxic.mean(), abs=0.01
    )


def test_benign_words_in_duplicated_toxic_text_are_not_flagged():
    duplicated_text = generate_text(
        "copied", 150, syllables="ka zu mi po ve lo".split()
    )
    toxic = [
        f"{replace_random_words(duplicated_text, seed, 2)} idiot" for seed in range(60)
    ] + [f"{generate_text(n, 40)} idiot" for n in range(40)]
    clean = [generate_text(seed, 40) for seed in range(100, 300)]
    model = toxicity.train(
        [text.encode() for text in toxic + clean], np.arange(300) < 100
    )
    assert (
        model.kernel(duplicated_text.lower().replace(".", "").split()) + model.bias
    ).max() < 0


def test_detects_obfuscated_insults_and_insults_in_long_texts():
    rng = random.Random(0)
    sentences = [
        rng.choices(BENIGN_WORDS, k=7) + generate_text(n, 3).split() for n in range(400)
    ]
    for sentence in sentences[:100]:
        sentence.insert(rng.randrange(8), rng.choice(INSULTS))
    model = toxicity.train(
        [" ".join(sentence).encode() for sentence in sentences], np.arange(400) < 100
    )

    obfuscated_insults = ["IDIOT!", "i.d.i.o.t", "i d i o t", "worth-less", "a,moron"]
    obfuscated_insults += ["stuupid", "worthxless", "mor0on", "idiiot"]
    toxic = [f"you are really {word} today" for word in obfuscated_insults] + [
        f"{generate_text(1, 50_000)} moron"
    ]
    clean = [
        "you are a good student",
        "more iron in the morning",
        "worth a lesson",
        "",
        generate_text(1, 50_000),
    ]
    scores = model.scores([text.encode() for text in toxic + clean]).to_pylist()
    assert [
        text[-40:]
        for text, score in zip(toxic + clean, scores)
        if (score >= 0.3) != (text in toxic)
    ] == []
