"""Quality rules that adapt to each language and source: documents unlike their peers are rejected.

The texts are read once and never shuffled. All that follows works on a few numbers per document, with
built-in functions only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tidegauge.llm.robust_covariance import RobustCovariance, quantize
from tidegauge.llm.text_statistics import compute_text_statistics
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import broadcast_if_small

# Each statistic, transformed to be roughly normal, and a spread of it that is harmless in any kind of prose.
# The last two are bounded, so their spreads must be small enough to let them cross the cutoff alone: among peers
# without repeats, a long text does from 47% duplicate lines or 39% repeated words. Their totals are padded by a
# short paragraph, because one sentence said twice is already a large share of a short text.
TRANSFORMED_STATISTICS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / (n_lines + 3))": 0.11,
    "sqrt(n_repeat_words / (n_words + 50))": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """A document fails outright with under ``min_words`` words, or over ``max_repeat_percent`` repeated ones.

    The others are compared with the documents that agree with them in all ``peer_columns``. If those are
    fewer than ``min_peers``, the last column is left out, and so on up to the whole corpus. The cutoff would
    reject the share ``outlier_rate`` of normally distributed statistics.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    peer_columns: Sequence[str] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.75
    outlier_rate: float = 1e-6
    statistics: Mapping[str, float] = field(default_factory=TRANSFORMED_STATISTICS.copy)


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
) -> DataFrame:
    """One row per input row: its id, its ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the Mahalanobis distance from the minimum-covariance-determinant estimate of the peers.
    It is null for a document that failed outright, as null and empty texts do, and in a corpus too small
    to have peers, where all others are kept. A null language or source is a value like any other. Repeated
    rows each count as a peer and get the same verdict. Other columns are ignored.
    """
    covariance = RobustCovariance(list(rules.statistics.values()), rules.support)
    scratch = ScratchFolder(documents.sparkSession)
    peers = array(*(col(name).cast("string") for name in rules.peer_columns)).cast(
        "array<string>"
    )
    statistics = inline(array(compute_text_statistics("text")))
    counted = documents.select(
        col(id_column).alias("id"), peers.alias("peers"), statistics
    )
    counts = counted.drop("id", "peers").columns

    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    failed = (col("n_words") < max(rules.min_words, 1)) | repetitive
    point = {
        x: when(~failed, quantize(expr(term)))
        for x, term in zip(covariance.coordinates, rules.statistics)
    }
    measured = scratch.save(counted.withColumns({"base_failed": failed} | point))

    strata = [
        F.slice("peers", 1, depth) for depth in range(len(rules.peer_columns), -1, -1)
    ]
    points = measured.filter("NOT base_failed").select(
        explode(array(*strata)).alias("stratum"), *point
    )
    estimates = covariance.fit(points, scratch, rules.min_peers)
    lookup = broadcast_if_small(
        estimates.select("stratum", struct("center", "precision"))
    )

    judged = measured.withColumn("squared", lit(None).cast("double"))
    distance = covariance.squared_distance("fit.center", "fit.precision")
    for stratum in strata:
        with_fit = judged.withColumn("stratum", stratum).join(
            lookup.toDF("stratum", "fit"), "stratum", "left"
        )
        judged = with_fit.withColumn("squared", coalesce("squared", distance)).drop(
            "fit"
        )

    typical = coalesce(
        col("squared") <= covariance.cutoff(1 - rules.outlier_rate), lit(True)
    )
    return judged.select(
        col("id").alias(id_column),
        *counts,
        "base_failed",
        (~col("base_failed") & typical).alias("kept"),
        sqrt(F.abs("squared")).alias("distance"),
    )
