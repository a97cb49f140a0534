"""Cluster bridge users into behavioural segments."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit, struct

from tidegauge.functions import money
from tidegauge.models.fitting import build_feature_vector
from tidegauge.operators.wallets import filter_known_wallets
from tidegauge.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

_FEATURES = {
    "activity": "log1p(legs)",
    "size": "log1p(volume_usd)",
    "breadth": "log1p(bridges)",
    "direction": "inflow_share",
}


def build_wallet_profiles(legs: DataFrame) -> DataFrame:
    """Aggregate legs per wallet into leg count, volume, distinct bridge count and deposit share."""
    return (
        filter_known_wallets(legs)
        .groupBy("wallet")
        .agg(
            count("*").alias("legs"),
            money.sum_amounts("amount_usd").cast("double").alias("volume_usd"),
            count_distinct("bridge").alias("bridges"),
            (count_if("is_inflow") / count("*")).alias("inflow_share"),
        )
    )


def segment_wallets(
    legs: DataFrame,
    segments: int = 5,
    min_explained: float = 0.5,
    max_starts: int = 5,
    max_iterations: int = 50,
) -> DataFrame:
    """Add a ``segment`` to the output of ``build_wallet_profiles``, using k-means on standardised features.

    K-means can converge to a poor local optimum, so it is run up to ``max_starts`` times, retrying if a segment
    is empty or less than ``min_explained`` of the variance is explained. The best fit is used, with a warning
    if it still fails either check or has not converged in ``max_iterations``.
    """
    stats_expr = struct(
        *(
            expr(f"struct(avg({sql}), stddev_pop({sql}))").alias(name)
            for name, sql in _FEATURES.items()
        )
    )
    profiles, stats = ScratchFolder(legs.sparkSession).save_and_measure(
        build_wallet_profiles(legs), stats_expr
    )
    scaled_cols = {
        name: (expr(_FEATURES[name]) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, stats)
        if stddev
    }
    if not scaled_cols:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumns(scaled_cols).select(
        *profiles.columns, build_feature_vector(list(scaled_cols))
    )

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        sizes = model.summary.clusterSizes
        return segments - sum(map(bool, sizes)), model.summary.trainingCost / (
            sum(sizes) * len(scaled_cols)
        )

    models = []
    for seed in range(max_starts):
        kmeans = KMeans(
            k=segments, seed=seed, initSteps=2 + seed, tol=0.01, maxIter=max_iterations
        )
        models.append(kmeans.setPredictionCol("segment").fit(features_df))
        num_empty, unexplained_ratio = evaluate_fit(models[-1])
        if unexplained_ratio < 1e-12 or (
            not num_empty and unexplained_ratio <= 1 - min_explained
        ):
            break

    best_model = min(models, key=evaluate_fit)
    num_empty, unexplained_ratio = evaluate_fit(best_model)
    if num_empty or unexplained_ratio > 1 - min_explained:
        log.warning(
            "%d segments are empty, and the rest explain %.2f of the variance",
            num_empty,
            1 - unexplained_ratio,
        )
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "The wallet segments have not converged in %d iterations", max_iterations
        )
    return best_model.transform(features_df).drop("features")
