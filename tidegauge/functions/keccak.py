"""Keccak-256, the hash used by Ethereum, as a vectorized column function.

Neither Spark nor ``hashlib`` provides it: SHA3-256 uses the same sponge construction with different padding.
The permutation follows FIPS 202 and is applied to a batch of messages, one NumPy column per message.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, concat_ws, lit, lower
from pyspark.sql.types import BinaryType

# Pickle this module by value with the UDF so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KECCAK_PADDING = 0x01  # SHA-3 uses 0x06
_BLOCK_BYTES = 136
_BLOCK_LANES = _BLOCK_BYTES // 8
_MESSAGES_PER_BATCH = 1024  # keeps the state and its temporaries in the CPU cache


def _rho_pi_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the source lane index and rotation offset for each output lane of the rho and pi steps."""
    source = np.zeros(25, np.intp)
    rotation = np.zeros((25, 1), np.uint64)
    x, y = 1, 0
    for step in range(1, 25):
        source_lane = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        source[x + 5 * y], rotation[x + 5 * y] = (
            source_lane,
            step * (step + 1) // 2 % 64,
        )
    return source, rotation


def _iota_constants() -> np.ndarray:
    """Generate the 24 round constants of the iota step using the standard's linear-feedback shift register."""
    constants, lfsr = [0] * 24, 1
    for round_index in range(24):
        for power in range(7):
            constants[round_index] |= (lfsr & 1) << (2**power - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return np.array(constants, np.uint64)


_SOURCE, _LEFT = _rho_pi_tables()
_RIGHT_SHIFTS = (64 - _LEFT) % 64
_IOTA = _iota_constants()
_PREVIOUS = np.roll(np.arange(5), 1)
_NEXT = np.roll(np.arange(5), -1)


def _permute(state: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to a state array of shape (25 lanes, number of messages).

    The steps run in place because allocating a new array for each would take longer than the arithmetic.
    """
    lanes = np.ascontiguousarray(state)
    permuted = np.empty_like(lanes)
    wrapped = np.empty((5, 7, lanes.shape[1]), np.uint64)
    planes = lanes.reshape(5, 5, -1)
    for round_constant in _IOTA:
        parity = np.bitwise_xor.reduce(planes, axis=0)
        planes ^= parity[_PREVIOUS] ^ ((parity << 1) | (parity >> 63))[_NEXT]

        lanes.take(_SOURCE, axis=0, out=permuted, mode="clip")
        np.right_shift(permuted, _RIGHT_SHIFTS, out=lanes)
        permuted <<= _LEFT
        np.bitwise_or(permuted.reshape(planes.shape), planes, out=wrapped[:, :5])

        wrapped[:, 5:] = wrapped[:, :2]
        np.invert(wrapped[:, 1:6], out=planes)
        planes &= wrapped[:, 2:]
        planes ^= wrapped[:, :5]
        lanes[0] ^= round_constant
    return lanes


def _pad(message: bytes, padding: int) -> bytes:
    pad_bytes = bytearray(_BLOCK_BYTES - len(message) % _BLOCK_BYTES)
    pad_bytes[0] |= padding
    pad_bytes[-1] |= 0x80
    return message + pad_bytes


def _sponge(sorted_messages: Sequence[bytes], padding: int) -> list[bytes]:
    """Hash a batch of messages. They must be sorted longest first, so those with blocks remaining form a prefix."""
    padded = b"".join(_pad(message, padding) for message in sorted_messages)
    blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_LANES)
    block_counts = np.array(
        [len(message) // _BLOCK_BYTES + 1 for message in sorted_messages]
    )
    block_offsets = np.cumsum(block_counts) - block_counts
    state = np.zeros((25, len(sorted_messages)), np.uint64)
    for block_index in range(block_counts[0]):
        num_active = np.count_nonzero(block_counts > block_index)
        state[:_BLOCK_LANES, :num_active] ^= blocks[
            block_offsets[:num_active] + block_index
        ].T
        state[:, :num_active] = _permute(state[:, :num_active])
    return [lanes.tobytes() for lanes in state[:4].T.astype("<u8")]


def compute_digests(
    messages: Sequence[bytes], padding: int = _KECCAK_PADDING
) -> list[bytes]:
    """Return the 32-byte digest of each message, in input order."""
    digests = [b""] * len(messages)
    sorted_indices = sorted(
        range(len(messages)), key=lambda index: -len(messages[index])
    )
    for start in range(0, len(messages), _MESSAGES_PER_BATCH):
        batch_indices = sorted_indices[start : start + _MESSAGES_PER_BATCH]
        for index, digest in zip(
            batch_indices,
            _sponge([messages[index] for index in batch_indices], padding),
        ):
            digests[index] = digest
    return digests


def _digest_array(messages: pa.Array) -> pa.Array:
    digest_buffer = pa.py_buffer(b"".join(compute_digests(messages.to_pylist())))
    return pa.Array.from_buffers(
        pa.binary(32), len(messages), [None, digest_buffer]
    ).cast(pa.binary())


def keccak256(text: Column | str) -> Column:
    """Return the ``0x``-prefixed lowercase hex digest of a string's UTF-8 bytes. Null hashes as an empty string."""
    digest = arrow_udf(_digest_array, BinaryType())(
        coalesce(text, lit("")).cast("binary")
    )
    # With concat, Spark would infer a nullable result, and a join on it would hash every value twice.
    return concat_ws("", lit("0x"), lower(F.hex(digest)))
