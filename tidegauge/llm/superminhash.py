"""SuperMinHash signatures (Ertl, 2017) of word shingles, and their LSH band keys.

Each set element generates its own random permutation of the signature slots and assigns the j-th slot the
candidate value j + r, with r random in [0, 1). Each slot keeps its minimum. An element that is the minimum in
one slot is therefore unlikely to be the minimum in others, which halves the variance of the similarity estimate
for sets smaller than the signature. Once all slots are filled, later iterations cannot lower them, so a large
set needs only one iteration per element.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

from tidegauge.llm.batches import chunk_slices

_EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENTS_PER_BATCH = 2**15
# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def shingles(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of ``width`` words, with ASCII letters lowercased.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each of the ``shingles``, in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 29)) * _MIX_1 + word_hashes[offset:]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_signatures(hash_sets: Sequence[np.ndarray], slots: int) -> np.ndarray:
    """Return one signature row per set of hashes. Each value packs iteration j in its upper 32 bits and r in its lower."""
    # The signature of a union is the element-wise minimum of its subsets' signatures, so large sets can be chunked.
    offsets = [
        (row, start)
        for row, hashes in enumerate(hash_sets)
        for start in range(0, len(hashes), _ELEMENTS_PER_BATCH)
    ]
    chunks = [
        hash_sets[row][start : start + _ELEMENTS_PER_BATCH] for row, start in offsets
    ]
    rows = np.array([row for row, _ in offsets], int)
    sizes = np.array([len(chunk) for chunk in chunks], int)
    signatures = np.full((len(hash_sets), slots), _EMPTY_SLOT, np.uint64)
    for batch in chunk_slices(sizes, _ELEMENTS_PER_BATCH):
        _update_signatures(
            signatures,
            np.repeat(rows[batch], sizes[batch]),
            np.concatenate(chunks[batch]),
        )
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one hash per band of each signature. Two sets share a key if they match in all slots of that band."""
    salted = signatures + np.arange(signatures.shape[1], dtype=np.uint64) * _GOLDEN
    return (
        _mix_bits(salted).reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)
    )


def _update_signatures(
    signatures: np.ndarray, rows: np.ndarray, elements: np.ndarray
) -> None:
    """Update ``signatures`` in place, running one Fisher-Yates shuffle seeded by each element, vectorised across elements."""
    slots = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * slots
    active_rows, sizes = np.unique(rows, return_counts=True)
    row_offsets, rng_state = rows * slots, elements
    for j in range(slots):
        rng_state = rng_state + _GOLDEN
        random_bits = _mix_bits(rng_state)
        swap_indices = (
            perm_offsets + j + ((random_bits >> 32) * (slots - j) >> 32).view(np.int64)
        )
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + j]
        np.minimum.at(
            flat_signatures, row_offsets + slot, (random_bits & 0xFFFFFFFF) | j << 32
        )

        can_improve = signatures[active_rows].max(axis=1) >> 32 > j
        if not can_improve.any():
            return
        if not can_improve.all():
            active_mask = np.repeat(can_improve, sizes)
            row_offsets = row_offsets[active_mask]
            perm_offsets = perm_offsets[active_mask]
            rng_state = rng_state[active_mask]
            active_rows = active_rows[can_improve]
            sizes = sizes[can_improve]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
