"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence is scored by its most toxic words, but its label does not identify them. The SVM is therefore
trained with multiple-instance learning (Andrews et al., 2002): every word of a clean sentence must fall below
the margin, and the top-scoring word of a toxic sentence above it. The same applies to multi-sentence passages.
Word scores are not averaged, so a toxic word has the same effect regardless of document length.

Obfuscation is handled in two ways. Punctuation within a word and spaces between single letters are removed,
and the subsequence kernel tolerates inserted, doubled or omitted letters.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, length, lit, xxhash64

from tidegauge.llm.batches import CHUNK_BYTES, map_texts, offsets
from tidegauge.llm.boosting import sigmoid
from tidegauge.llm.expressions import null_to_empty
from tidegauge.llm.samples import seeded_sample, get_valid_labels
from tidegauge.llm.string_kernel import KernelFunction, NystromMap
from tidegauge.llm.superminhash import band_keys, shingle_hashes, compute_signatures
from tidegauge.sources.scratch import ScratchFolder

_MAX_WORD_LENGTH = 20  # longer words are split into overlapping chunks
_TOP_K_WORDS = 3
_NON_TOXIC_MARGIN = (
    -1.0
)  # non-toxic edge of the SVM margin; lower word margins are clipped to this
_STEM_LENGTH = 5
_TOXIC_WORD_PRIOR_ODDS = (
    1e-3  # odds that a word is toxic before its counts are observed
)
_TOXIC_WORD_RATE_IN_CLEAN = (
    0.05  # how often a toxic word occurs in clean texts, relative to other words
)

_PUNCTUATION = re.compile(r"[\W_]+")
_SPELLED_OUT = re.compile(r"\s\w(?:\W{1,3}\w\b){2,}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class is sampled up to ``max_rows`` texts and ``max_bytes`` in total.

    The first text of a class is always included. Each of the ``iterations`` reselects the most toxic words,
    picks up to ``landmarks`` words for the Nystrom map, and fits the SVM with the penalty ``cost``. ``decay``
    is the factor applied to a subsequence's weight for each skipped character.
    """

    max_rows: int = 2_000
    max_bytes: int = 4 * 2**20
    landmarks: int = 384
    decay: float = 0.6
    cost: float = 16.0
    iterations: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A word's margin is ``kernel(word) + bias``. ``calibration`` maps a text's top margins to a probability."""

    kernel: KernelFunction
    bias: float
    calibration: np.ndarray

    def scores(self, texts: list[bytes]) -> pa.Array:
        bags = _BagsOfWords(texts)
        return pa.array(
            sigmoid(
                bags.evidence(self.kernel(bags.vocabulary) + self.bias)
                @ self.calibration
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
) -> ToxicityModel:
    """Fit a model on a seeded, bounded sample of labelled sentences or longer texts.

    Null ids, null labels and ids with conflicting labels are ignored, and documents are deduplicated by id.
    If either class has no words, the model scores every text with the smoothed fraction of toxic labels.
    """
    valid_labels = get_valid_labels(labels, label_column, id_column)
    counts = Counter(dict(valid_labels.groupBy("label").count().collect()))
    clean, toxic = (
        seeded_sample(
            valid_labels.filter(f"label = {n}"), "id", training.max_rows, counts[n]
        )
        for n in (0, 1)
    )
    texts = documents.select(
        col(id_column).alias("id"), null_to_empty("text").cast("binary").alias("text")
    )
    sampled = (
        texts.join(broadcast(clean.union(toxic)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        sample = scratch.save(
            sampled.select("label", xxhash64("id").alias("draw"), "text")
        )
        total_bytes, hash_cutoffs = Counter(), {}
        for label, id_hash, size in sorted(
            sample.select("label", "draw", length("text")).collect()
        ):
            total_bytes[label] += size
            if total_bytes[label] <= training.max_bytes or label not in hash_cutoffs:
                hash_cutoffs[label] = id_hash
        within_budget = col("draw") <= get(
            lit([hash_cutoffs.get(0, 0), hash_cutoffs.get(1, 0)]), "label"
        )
        examples = sample.filter(within_budget).toArrow().sort_by("draw")
    is_toxic = examples["label"].to_numpy() == 1
    model = train(examples["text"].to_pylist(), is_toxic, training)
    # The classes were sampled at different rates, so shift the intercept to restore the original class prior.
    oversampling = (
        (is_toxic.sum() + 1)
        / (counts[1] + 1)
        * (counts[0] + 1)
        / ((~is_toxic).sum() + 1)
    )
    return replace(
        model,
        calibration=model.calibration
        - np.append(np.zeros(_TOP_K_WORDS), np.log(oversampling)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null and empty texts get the lowest score. Rows are scored independently, and existing columns with these
    names are overwritten.
    """
    scored = documents.withColumn(
        "score", map_texts(model.scores, "text", "double", 2 * CHUNK_BYTES)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train(
    texts: list[bytes],
    is_toxic: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on in-memory texts.

    Near-duplicates are removed first; otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """
    unique_indices = _get_deduplicated_indices(texts, is_toxic)
    bags = _BagsOfWords([texts[i] for i in unique_indices])
    is_toxic = is_toxic[unique_indices]
    toxic_counts = bags.texts_per_word(is_toxic)
    clean_counts = bags.texts_per_word(~is_toxic)
    if not (toxic_counts.any() and clean_counts.any()):
        prior = np.append(
            np.zeros(_TOP_K_WORDS),
            np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 3)),
        )
        return ToxicityModel(
            KernelFunction(training.decay, np.zeros(0, int), np.zeros(0)),
            _NON_TOXIC_MARGIN,
            prior,
        )

    frequent_clean = np.argsort(-clean_counts, kind="stable")[
        : min(training.landmarks, np.count_nonzero(clean_counts))
    ]
    initial_margins = _estimate_initial_margins(
        bags.vocabulary, toxic_counts, clean_counts
    )
    negatives = frequent_clean
    margins = initial_margins
    for _ in range(training.iterations):
        predicted_toxic = np.flatnonzero(
            (margins > 0) & (initial_margins > 0) & (toxic_counts > clean_counts)
        )
        # Include the count-based margins when picking each text's top word, so early errors do not self-reinforce.
        positives = np.union1d(
            bags.worst_words(margins + initial_margins)[is_toxic[bags.with_words]],
            predicted_toxic,
        )
        positives = positives[np.argsort(-initial_margins[positives], kind="stable")]
        # Hard negative mining: only the clean words closest to the margin can affect the fit.
        by_margin = np.argsort(-margins, kind="stable")
        negatives = np.union1d(
            negatives, by_margin[clean_counts[by_margin] > 0][: training.landmarks]
        )
        hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        landmark_ids = [
            *positives[: training.landmarks // 2],
            *frequent_clean[: training.landmarks // 8],
            *hard_negatives,
        ]
        nystrom = NystromMap.of(
            bags.spell(list(dict.fromkeys(landmark_ids))[: training.landmarks]),
            training.decay,
        )

        features = nystrom.coordinates(bags.spell([*positives, *negatives]))
        targets = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        # A toxic text may be mislabelled, so down-weight positives that the counts do not support.
        confidence = sigmoid(2 * initial_margins[positives])
        costs = training.cost * np.concatenate(
            [
                confidence * np.sqrt(toxic_counts[positives]),
                np.sqrt(clean_counts[negatives]),
            ]
        )
        weights, bias = fit_svm(features, targets, costs)
        kernel = nystrom.function(weights)
        margins = kernel(bags.vocabulary) + bias
    return ToxicityModel(kernel, bias, calibrate(bags.evidence(margins), is_toxic))


def fit_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise their squared L2 norm plus squared hinge loss, by Newton's method."""
    signed = np.column_stack([features, np.ones(len(features))]) * targets[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - signed @ weights, 0) ** 2

    weights = np.zeros(signed.shape[1])
    while True:
        in_margin = signed @ weights < 1
        weighted = signed[in_margin].T * costs[in_margin]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + weighted @ signed[in_margin],
                weighted.sum(axis=1),
            )
            - weights
        )
        best = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(best) > loss(weights) * (1 - 1e-10):
            return weights[:-1], float(weights[-1])
        weights = best


def readings(token: str) -> list[str]:
    """Return a token's candidate words: the token without punctuation, and its punctuation-separated parts."""
    words = [token]
    if not token.isalnum():
        parts = [part for part in _PUNCTUATION.split(token) if part]
        words = (
            parts
            if len(parts) < 2
            else ["".join(parts), *(part for part in parts if len(part) > 2)]
        )
    if len(token) <= _MAX_WORD_LENGTH:
        return words
    stride = _MAX_WORD_LENGTH // 2
    return [
        word[i : i + _MAX_WORD_LENGTH]
        for word in words
        for i in range(0, max(len(word) - stride, 1), stride)
    ]


class _BagsOfWords:
    """Texts dictionary-encoded as sequences of word ids, so that each distinct word is scored once."""

    def __init__(self, texts: list[bytes]):
        lowered = (" " + text.decode(errors="replace").lower() for text in texts)
        normalized = (
            _SPELLED_OUT.sub(lambda match: " " + _PUNCTUATION.sub("", match[0]), text)
            for text in lowered
        )
        tokens = pc.utf8_split_whitespace(pa.array(normalized, pa.large_string()))
        encoded_tokens = tokens.flatten().dictionary_encode()
        variants = pa.array(
            map(readings, encoded_tokens.dictionary.to_pylist()),
            pa.large_list(pa.large_string()),
        )
        encoded_words = variants.flatten().dictionary_encode()
        per_token = pa.LargeListArray.from_arrays(
            variants.offsets, encoded_words.indices
        ).take(encoded_tokens.indices)

        self.vocabulary: list[str] = encoded_words.dictionary.to_pylist()
        self.words = per_token.values.to_numpy()
        self.sizes = np.diff(per_token.offsets.take(tokens.offsets))
        self.with_words = self.sizes > 0

    def spell(self, word_ids: list[int]) -> list[str]:
        return [self.vocabulary[word_id] for word_id in word_ids]

    def texts_per_word(self, mask: np.ndarray) -> np.ndarray:
        distinct = [
            np.unique(words)
            for words, is_selected in zip(self.runs(), mask)
            if is_selected
        ]
        return np.bincount(
            np.concatenate([self.words[:0], *distinct]), minlength=len(self.vocabulary)
        )

    def runs(self) -> list[np.ndarray]:
        return np.split(self.words, np.cumsum(self.sizes)[:-1])

    def worst_words(self, margins: np.ndarray) -> np.ndarray:
        """Return the id of the highest-margin word in each text that has words."""
        return self.words[self._peaks(margins[self.words])]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text features: how far each top-k word exceeds the non-toxic margin, and a 1 for the intercept.

        The distances are squared so that the borderline words in any long text do not add up to a toxic score.
        """
        excess = (np.clip(margins - _NON_TOXIC_MARGIN, 0, 2) ** 2)[self.words]
        features = np.tile(np.append(np.zeros(_TOP_K_WORDS), 1), (len(self.sizes), 1))
        for rank in range(_TOP_K_WORDS):
            top_indices = self._peaks(excess)
            features[self.with_words, rank] = excess[top_indices]
            excess[top_indices] = 0
        return features

    def _peaks(self, values: np.ndarray) -> np.ndarray:
        sizes = self.sizes[self.with_words]
        starts = offsets(sizes)[:-1]
        max_indices = np.flatnonzero(
            values == np.repeat(np.maximum.reduceat(values, starts), sizes)
        )
        return max_indices[np.searchsorted(max_indices, starts)]


def _get_deduplicated_indices(texts: list[bytes], is_toxic: np.ndarray) -> list[int]:
    """Return the indices of texts that share no LSH band with an earlier text of the same class."""
    if not texts:
        return []
    keys = (
        band_keys(
            compute_signatures(
                [shingle_hashes(text, width=3) for text in texts], slots=64
            ),
            bands=16,
        )
        ^ is_toxic[:, None]
    )
    first_seen = {}
    return [
        i
        for i, text_keys in enumerate(keys)
        if min(first_seen.setdefault(key, i) for key in text_keys) == i
    ]


def _estimate_initial_margins(
    words: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Estimate initial margins as the arcsinh-scaled log odds that a word, or its stem, is toxic.

    Assumes that ordinary words occur in clean texts at the base rate, and toxic words far less often.
    """
    clean_rate = clean_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    log_ratios = toxic_counts * np.log(
        (1 - _TOXIC_WORD_RATE_IN_CLEAN * clean_rate) / (1 - clean_rate)
    ) + clean_counts * np.log(_TOXIC_WORD_RATE_IN_CLEAN)
    stem_ids = (
        pa.array([word[:_STEM_LENGTH] for word in words])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return (
        np.arcsinh(
            np.log(_TOXIC_WORD_PRIOR_ODDS)
            + np.maximum(log_ratios, np.bincount(stem_ids, log_ratios)[stem_ids])
        )
        / 2
    )


def calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights.

    A more toxic word must never lower a score, so features with a negative slope are dropped and the rest refitted.
    """
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    weights = np.zeros(features.shape[1])
    ridge = np.append(np.ones(_TOP_K_WORDS), 1e-3)
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(ridge)
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge * weights
        )
    is_negative = np.append(weights[:-1] < 0, False)
    return (
        calibrate(features * ~is_negative, is_toxic) if is_negative.any() else weights
    )
