"""Byte-level BPE encoding and decoding that produces the same ids as the ``tokenizers`` library.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can join
them, so the text can be split between them without changing the result. Splitting at these boundaries and
those of the pre-tokenization pattern leaves short fragments. Each distinct fragment is encoded once and
independently, so merges can be vectorized across all fragments in a chunk of texts.
"""

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, size
from tokenizers.pre_tokenizers import ByteLevel

from tidegauge.llm.batches import CHUNK_BYTES, chunk_slices, map_texts, offsets

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE = np.iinfo(np.int32).max


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer built from token bytes indexed by id, merge id pairs in rank order and special token ids."""

    def __init__(
        self, tokens: list[bytes], merges: list[tuple[int, int]], special_ids: list[int]
    ):
        token_to_id = {
            token: index
            for index, token in enumerate(tokens)
            if index not in special_ids
        }
        self.tokens = pa.array(tokens, pa.large_binary())
        self.special_ids = {tokens[index].decode(): index for index in special_ids}
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._merge_keys = np.array(
            [left << 32 | right for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [token_to_id[tokens[left] + tokens[right]] for left, right in merges],
            np.int64,
        )
        self.joinable = np.zeros((256, 256), bool)
        for (
            left,
            right,
        ) in (
            merges
        ):  # every adjacent byte pair in a token spans the boundary of some merge
            self.joinable[tokens[left][-1], tokens[right][0]] = True

    @classmethod
    def load(cls, name: str = "byte_bpe_50k.json", folder: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        id_to_token = {
            index: token.translate(char_to_byte).encode("latin-1", "ignore")
            for token, index in vocab.items()
        }
        special_tokens = {
            added["id"]: added["content"].encode() for added in spec["added_tokens"]
        }
        id_to_token |= special_tokens
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(vocab[left], vocab[right]) for left, right in pairs]
        return cls(
            [id_to_token.get(index, b"") for index in range(max(id_to_token) + 1)],
            merges,
            list(special_tokens),
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        pieces = [self._split(text.decode(errors="replace")) for text in texts]
        dict_encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.large_string()
        ).dictionary_encode()
        special_ids = pa.array(
            [[index] for index in self.special_ids.values()], pa.list_(pa.int32())
        )
        lookup = pa.concat_arrays(
            [special_ids, self._encode_pieces(dict_encoded.dictionary)]
        )
        special_index = pc.index_in(
            dict_encoded.dictionary, pa.array(list(self.special_ids), pa.large_string())
        )
        lookup_index = pc.coalesce(
            special_index,
            pa.array(np.arange(len(special_ids), len(lookup), dtype=np.int32)),
        )
        return _concat_lists(
            lookup.take(lookup_index.take(dict_encoded.indices)),
            offsets([len(p) for p in pieces]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        tokens = pa.LargeListArray.from_arrays(
            offsets(_list_lengths(ids)), self.tokens.take(valid_ids).fill_null(b"")
        )
        joined = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        """Split the text on special tokens, keeping them intact, and pre-tokenize the spans in between."""
        special_tokens = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        if not special_tokens:
            return _pre_tokenize(text)
        parts = re.split(f"({'|'.join(map(re.escape, special_tokens))})", text)
        return list(
            chain(
                *(
                    [part] if part in special_tokens else _pre_tokenize(part)
                    for part in parts
                )
            )
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Split pieces between unmergeable bytes, encode the distinct fragments and concatenate the ids per piece."""
        data, piece_bounds = _flatten_bytes(pieces)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[piece_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._merge(*_flatten_bytes(fragments.dictionary)).take(
            fragments.indices
        )
        return _concat_lists(encoded, np.searchsorted(bounds, piece_bounds))

    def _merge(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Apply BPE merges. Each pass merges all occurrences of the lowest-ranked pair in every active fragment."""
        merges = pd.Index(self._merge_keys)
        symbols = self._byte_ids[
            data
        ]  # a merged token is stored at the left position; the right one is set to -1
        fragment_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        positions = np.arange(len(data))
        while len(positions):
            current = symbols[positions]
            fragment = fragment_ids[positions]
            rank = np.append(merges.get_indexer(current[:-1] << 32 | current[1:]), -1)
            starts = np.flatnonzero(np.diff(fragment, prepend=-1))
            rank[starts - 1] = -1
            rank[rank < 0] = _NO_MERGE
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(rank))
            )
            is_active = min_rank != _NO_MERGE
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero((rank == min_rank) & is_active)
            )
            symbols[positions[to_merge]], symbols[positions[to_merge + 1]] = (
                self._merged_ids[rank[to_merge]],
                -1,
            )
            is_active[to_merge + 1] = False
            positions = positions[is_active]
        return pa.ListArray.from_arrays(
            offsets(symbols >= 0)[bounds], symbols[symbols >= 0].astype(np.int32)
        )

    def _round_trip(self, texts: list[bytes]) -> pa.StructArray:
        ids = self.encode(texts)
        packed = pa.array(
            [text_ids.values.to_numpy().astype("<u4").tobytes() for text_ids in ids],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [packed, self.decode(ids)], ["packed_ids", "decoded"]
        )


def encode(documents: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and the token count ``n_tokens``.

    Special tokens are not inserted, but any that appear literally in a text map to their ids. Null and empty texts
    produce no tokens. Rows are encoded independently, and existing columns with these two names are replaced.
    """
    encoded = documents.withColumn(
        "token_ids", map_texts(tokenizer.encode, "text", "array<int>")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def decode(encoded: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens. Null decodes to empty text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(_list_lengths(batch), CHUNK_BYTES // 4):
                yield tokenizer.decode(batch[chunk])

    return encoded.withColumn("decoded", arrow_udf(apply, "string")("token_ids"))


def encode_and_decode(documents: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Encode and decode in a single pass, adding or replacing ``packed_ids``, ``n_tokens`` and ``decoded``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
    """
    result = map_texts(
        tokenizer._round_trip, "text", "struct<packed_ids binary, decoded string>"
    )
    round_tripped = documents.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )
    return round_tripped.withColumn("n_tokens", expr("length(packed_ids) div 4"))


def _pre_tokenize(text: str) -> list[str]:
    """Split on ``SPLIT_PATTERN``, deferring to ``tokenizers`` for new Unicode characters, where regex engines disagree."""
    if text.replace("\n", " ").isprintable() or all(
        unicodedata.category(char) != "Cn" for char in set(text)
    ):
        return regex.findall(SPLIT_PATTERN, text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 onward to the non-printable bytes they represent in vocabulary files."""
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(non_printable)}


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    unsupported += [
        added[option]
        for added in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's concatenated bytes and element offsets. The array must not be sliced."""
    bounds = offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_start) % 2 == 0]
