"""End-to-end and per-stage tests for the corpus pipeline. All credentials are fake."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm.bpe import ByteBpeTokenizer

LEAKED = "9f1c" + "04be7a3d52c8" * 3
TUTORIAL = "7e2b" + "61d0c9a4f385" * 3


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [generate_text(seed, 100 + seed) for seed in range(90)]
    texts[1] += f" token = {LEAKED}"
    texts[10:30] = [f"{text} token = {TUTORIAL}" for text in texts[10:30]]
    rejected_texts = [
        None,
        "too short",
        "spam " * 200,
        generate_text(99).replace(" ", "### "),
        texts[2],
        replace_random_words(texts[3], 0, 1),
    ]
    docs = make_documents(
        spark, texts + rejected_texts, [f"source{n % 6}" for n in range(96)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    token_ids = pa.array(
        [np.frombuffer(row.packed_ids, "<u4").astype(np.int32) for row in rows]
    )
    texts[1] = texts[1].replace(LEAKED, "[SECRET]")
    assert ByteBpeTokenizer.load().decode(token_ids).to_pylist() == [
        texts[row.doc_id] for row in rows
    ]
    assert all(row.lossless for row in rows)
    assert {n for n in range(90) if n % 3 == 2} | {1} <= {row.doc_id for row in rows}
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(texts[row.doc_id].split())
    words_per_unit_weight = sum(len(text.split()) for text in texts) / 12
    # Documents are never split, so a source can miss its target by half the length of the shortest document.
    assert word_counts == pytest.approx(
        {f"source{n}": words_per_unit_weight * (1 + n % 3) for n in range(6)}, abs=50
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, name, stage
):
    clean_text = generate_text(0)
    text_with_secret = f"{generate_text(1)} {LEAKED}"
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        text_with_secret,
        text_with_secret,
        long_text,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, None, None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), ids)
    )
    result = stage(spark, docs, "")
    rows = result.collect()
    assert stage(spark, docs.limit(0), "").collect() == []
    if name == "bpe_encoding":
        assert [row.lossless for row in rows] == [True] * len(texts)
        return

    expected = {
        "quality_rules": texts[len(EDGE_CASE_TEXTS) :],
        "near_dedup": [*EDGE_CASE_TEXTS, clean_text, text_with_secret, long_text],
        "secret_scan": [text and text.replace(LEAKED, "[SECRET]") for text in texts],
        "source_mix": texts,
    }
    assert result.dtypes == docs.dtypes
    assert Counter(row.text for row in rows) == Counter(expected[name])
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
