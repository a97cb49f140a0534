"""Helpers for processing columns with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidegauge.llm.expressions import null_to_empty

CHUNK_BYTES = 2 * 2**20


def map_texts(
    function: Callable[[list[bytes]], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to whole UTF-8 texts in chunks of about ``chunk_bytes``. Nulls are treated as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch).to_numpy(), chunk_bytes):
                yield function(batch[chunk].to_pylist())

    return arrow_udf(apply, result_type)(null_to_empty(text).cast("binary"))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by at most the size of one item."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each item's start offset in a concatenated buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
