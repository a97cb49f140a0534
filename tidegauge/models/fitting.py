"""Fit linear models and convert them to plain column expressions.

Scoring with an expression stays within whole-stage codegen and lets one query apply several models.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a Spark ML feature vector."""
    return array_to_vector(
        array(*(col(name).cast("double") for name in features))
    ).alias("features")


def fit_linear(
    examples: DataFrame, features: Sequence[str], target: Column, penalty: float
) -> Column:
    """Fit a ridge regression on ``target`` and return its prediction column, or zero if there are no examples."""
    train_df = examples.select(build_feature_vector(features), target.alias("label"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(regParam=penalty, solver="normal").fit(train_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_probability(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> Column:
    """Fit a logistic regression and return the probability of ``label``, or a constant if either class is missing.

    If the model has not converged after ``max_iterations``, a warning is logged and it is used as is.
    """
    train_df = examples.select(
        build_feature_vector(features), col(label).cast("double").alias("label")
    )
    n_total, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))
    model = LogisticRegression(regParam=penalty, maxIter=max_iterations, tol=1e-4).fit(
        train_df
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The model of %s has not converged in %d iterations", label, max_iterations
        )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (col(name) * float(weight) for name, weight in zip(features, weights)),
        lit(intercept),
    )
