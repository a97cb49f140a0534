"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nystrom approximation.

Each word is padded with boundary markers and represented by all its three-character subsequences. A
subsequence's weight decays with the number of characters it skips, so "idiot", "idxiot" and "iidiiot" are
similar while an anagram is not.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

_ALPHABET_SIZE = 128
_RESERVED_SYMBOLS = (
    "^$" + string.ascii_lowercase + string.digits
)  # Other characters are hashed to the remaining ids
_CELLS_PER_BATCH = 2**17


@dataclass(frozen=True)
class KernelFunction:
    """A weighted sum of kernels against fixed words, expanded into one weight per subsequence."""

    decay: float
    codes: np.ndarray
    weights: np.ndarray

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        weight_lookup = np.zeros(_ALPHABET_SIZE**3)
        weight_lookup[self.codes] = self.weights
        values = np.zeros(len(words), np.float32)
        for word_indices, codes, weights, norms in _subsequences(words, self.decay):
            values[word_indices] = (weight_lookup.take(codes) * weights).sum(
                axis=0
            ) / norms
        return values


@dataclass(frozen=True)
class NystromMap:
    """Feature map whose dot products approximate the kernel, and are exact if either word is a landmark.

    A word's coordinates are its kernel values against the landmarks, multiplied by the inverse square root of
    the landmark kernel matrix. ``basis`` combines both steps, with one row per subsequence in ``codes``.
    """

    decay: float
    codes: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, landmarks: Sequence[str], decay: float) -> Self:
        codes = np.unique(
            np.concatenate(
                [
                    batch_codes.ravel()
                    for _, batch_codes, _, _ in _subsequences(landmarks, decay)
                ]
            )
        )
        features = _subsequence_features(landmarks, codes, decay)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (features @ features.T).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        inverse_sqrt = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
        return cls(decay, codes, features.T @ inverse_sqrt.astype(np.float32))

    def coordinates(self, words: Sequence[str]) -> np.ndarray:
        batches = (words[start : start + 512] for start in range(0, len(words), 512))
        return np.concatenate(
            [
                _subsequence_features(batch, self.codes, self.decay) @ self.basis
                for batch in batches
            ]
        )

    def function(self, coefficients: np.ndarray) -> KernelFunction:
        """Return a function computing ``coordinates(words) @ coefficients`` at a cost independent of the landmark count."""
        return KernelFunction(
            self.decay, self.codes, self.basis @ coefficients.astype(np.float32)
        )


def _subsequence_features(
    words: Sequence[str], codes: np.ndarray, decay: float
) -> np.ndarray:
    """Return a matrix of normalised weights, with one row per word and one column per subsequence in ``codes``."""
    code_to_column = np.full(_ALPHABET_SIZE**3, len(codes), np.int32)
    code_to_column[codes] = np.arange(len(codes))
    features = np.zeros((len(words), len(codes) + 1), np.float32)
    for word_indices, batch_codes, weights, norms in _subsequences(words, decay):
        flat_indices = word_indices * features.shape[1] + code_to_column[batch_codes]
        np.add.at(
            features.reshape(-1),
            flat_indices.ravel(),
            (weights / norms).astype(np.float32).ravel(),
        )
    return features[:, :-1]


def _subsequences(
    words: Sequence[str], decay: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word indices, subsequence codes, subsequence weights and word norms for each batch of equal-length words.

    Words are laid out along the last axis so that every operation is vectorised over long rows.
    """
    lengths = np.fromiter(map(len, words), int, len(words)) + 2
    symbols = _encode_symbols("^" + "$^".join(words) + "$")
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        first, second, third = np.array(list(combinations(range(length), 3))).T
        weights = decay ** (third - first - 2)[:, None]
        group_indices = np.flatnonzero(lengths == length)
        for word_indices in np.array_split(
            group_indices, 1 + len(group_indices) * len(weights) // _CELLS_PER_BATCH
        ):
            chars = symbols[offsets[word_indices] + np.arange(length)[:, None]]
            codes = (
                (chars * _ALPHABET_SIZE**2)[first]
                + (chars * _ALPHABET_SIZE)[second]
                + chars[third]
            )
            yield word_indices, codes, weights, np.sqrt(_self_kernel(chars, decay))


def _self_kernel(chars: np.ndarray, decay: float) -> np.ndarray:
    """Compute the unnormalised kernel of each word with itself.

    Each matching character pair is treated as the middle of a subsequence, and contributes the decayed sum of
    the matches before it times the decayed sum of the matches after it.
    """

    def decayed_cumsum(matches: np.ndarray) -> np.ndarray:
        sums = matches.copy()
        for view in (sums, sums.swapaxes(0, 1)):
            for i in range(1, len(view)):
                view[i] += decay * view[i - 1]
        return sums

    matches = (chars[:, None] == chars).astype(np.float32)
    prefix_sums = decayed_cumsum(matches[:-2, :-2])
    suffix_sums = decayed_cumsum(matches[:1:-1, :1:-1])[::-1, ::-1]
    return (prefix_sums * matches[1:-1, 1:-1] * suffix_sums).sum(
        axis=(0, 1), dtype=float
    )


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    reserved_ids = np.array(
        [_RESERVED_SYMBOLS.find(chr(cp)) for cp in range(128)], np.int32
    )[np.minimum(code_points, 127)]
    return np.where(
        reserved_ids >= 0,
        reserved_ids,
        len(_RESERVED_SYMBOLS)
        + code_points % (_ALPHABET_SIZE - len(_RESERVED_SYMBOLS)),
    )
