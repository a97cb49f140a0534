"""Document quality classifier using gradient-boosted trees over document-level text statistics.

The features capture structure rather than vocabulary, so one model covers all languages. Training uses a
bounded sample of labelled documents; scoring is a single pass without a shuffle.
"""

import operator
import string
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tidegauge.llm.batches import map_texts, to_lists
from tidegauge.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from tidegauge.llm.samples import seeded_sample, get_valid_labels

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "code": b"=_/\\{}[]()@+^~`",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def document_features(text: bytes) -> dict[str, float]:
    """Compute the quality features of a text. All values are finite, and 0 for an empty text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    word_lengths = np.fromiter(map(len, words), float, len(words))
    word_freqs = np.fromiter(Counter(words).values(), float) / n_words
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / (
        len(text) or 1
    )
    return dict(zip(BYTE_CLASSES, byte_freqs @ _CLASS_MEMBERS)) | {
        "byte_entropy": _entropy(byte_freqs[byte_freqs > 0]),
        "words": len(words),
        "mean_word_length": word_lengths.sum() / n_words,
        "longest_word": word_lengths.max(initial=0),
        "short_words": np.count_nonzero(word_lengths <= 3) / n_words,
        "distinct_words": len(word_freqs) / n_words,
        "commonest_word": word_freqs.max(initial=0),
        "word_entropy": _entropy(word_freqs) / np.log(n_words + 1),
        "doubled_words": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_word_pairs": (n_words - 1 - len(set(zip(words, words[1:]))))
        / n_words,
        "words_per_line": len(words) / n_lines,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line.endswith((b".", b"?", b'"')) for line in lines)
        / n_lines,
    }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
    label_column: str = "quality",
    id_column: str = "doc_id",
) -> BoostedTrees:
    """Train the classifier on a seeded sample of at most ``max_rows`` labelled ids.

    Features are computed on the executors, so no text is collected to the driver. Null ids, null labels and
    ids with conflicting labels are ignored, and documents are deduplicated by id. If there are no labels,
    the model predicts 0.5 for every text.
    """
    valid_labels = get_valid_labels(labels, label_column, id_column)
    sample = seeded_sample(valid_labels, "id", max_rows, valid_labels.count())
    labelled_df = documents.select(col(id_column).alias("id"), "text").join(
        broadcast(sample), "id"
    )
    features_df = labelled_df.select(
        "id",
        "label",
        map_texts(_feature_lists, "text", "array<double>").alias("features"),
    )
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(document_features(b"")))
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), boosting)


def score_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability that ``text`` is high quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null text is treated as empty. Rows are scored independently, and existing columns with these names are replaced.
    """
    scored_df = documents.withColumn(
        "score", map_texts(partial(_score_batch, model), "text", "double")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _entropy(probabilities: np.ndarray) -> float:
    return -(probabilities @ np.log(probabilities))


def _feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array([list(document_features(text).values()) for text in texts])


def _feature_lists(texts: list[bytes]) -> pa.Array:
    return to_lists(_feature_matrix(texts))


def _score_batch(model: BoostedTrees, texts: list[bytes]) -> pa.Array:
    return pa.array(model.probabilities(_feature_matrix(texts)))
