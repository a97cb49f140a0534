"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference implementation."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tidegauge.llm import bpe, queries

ADVERSARIAL_TEXTS = [
    *(
        "a" * 1001,
        "=" * 777,
        " " * 99 + "x",
        "\n\n\n x \n",
        "I'll don't 'S ''s x'",
        "12345678901234567890",
    ),
    *("<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endoftext", "<|ENDOFTEXT|>"),
    "\x1c\x1d a\x85\x85b\u180e\u200b ",
    generate_text(1, 2000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBpeTokenizer.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def assert_same_ids(tokenizer, library, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert [
        text
        for text, actual_ids, reference in zip(texts, ids.to_pylist(), expected)
        if actual_ids != reference.ids
    ][:5] == []
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encode_matches_reference_on_adversarial_texts(tokenizer, library):
    assert_same_ids(tokenizer, library, ADVERSARIAL_TEXTS)


def test_pretokenization_matches_reference_across_code_points(tokenizer, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids(
        tokenizer,
        library,
        [f"{character}'s\n\n{character}" for character in characters],
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab '\n.1ést"), min_size=1, max_size=8))
def test_encode_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_on_arbitrary_ids(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_joinable_byte_pairs_match_vocabulary(tokenizer):
    non_special_tokens = tokenizer.tokens.to_pylist()[:50_256]
    assert set(zip(*tokenizer.joinable.nonzero())) == {
        pair for token in non_special_tokens for pair in zip(token, token[1:])
    }


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpeTokenizer.load("word_bpe_49k.json")


def test_query_digests_match_reference(spark, data_root, library):
    result = collect_by_id(queries.token_round_trip(spark, data_root / "sf0.01"))
    for row in read_parquet_rows(data_root / "sf0.01", "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        )
        assert tuple(result[row["doc_id"]]) == (row["doc_id"], len(ids), *digests)


def test_round_trip_handles_edge_case_rows_and_empty_table(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(2, 500) * 1000]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[None] * len(texts))
    ).selectExpr("*", "1 AS token_ids")
    rows = (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer).drop("token_ids").collect()
    )
    assert len(rows) == len(texts)
    assert all(
        row.decoded == (row.text or "") and bool(row.n_tokens) == bool(row.text)
        for row in rows
    )
    assert bpe.encode_and_decode(docs.limit(0), tokenizer).collect() == []
    invalid_ids_df = spark.sql(
        "VALUES (NULL), (array(64, NULL, -1, 99999)) AS encoded(token_ids)"
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df, tokenizer).collect()] == [
        "",
        "a",
    ]
