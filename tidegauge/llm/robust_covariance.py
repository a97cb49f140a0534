"""Minimum covariance determinant (MCD) estimation in Spark SQL, for any number of strata at once.

The estimate is the mean and covariance of the most concentrated fraction of a stratum's points. It is computed
with concentration steps (Rousseeuw and Van Driessen, 1999), initialised from the medians and quartiles. A fixed
regularisation term is added to each variance (as in Boudt et al., 2020), so that a statistic that is almost
always 0 cannot make the covariance singular.

A step never sorts or shuffles individual points. It aggregates their moments into narrow bins of Mahalanobis
distance, then includes bins in ascending order until the support fraction is reached. The last bin is weighted
proportionally.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    percentile,
    rint,
)

from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import broadcast_if_small

log = logging.getLogger(__name__)

_GRID_RESOLUTION = 1024
_BINS_PER_LOG_UNIT = 32
_IQR_IN_SIGMAS = 1.349
_REWEIGHTING_QUANTILE = 0.975


def quantize(value: Column) -> Column:
    """Round a coordinate to a fixed grid, so sums are exact in any order and a median needs only a few thousand counters."""
    return rint(value * _GRID_RESOLUTION) / _GRID_RESOLUTION


@dataclass(frozen=True)
class RobustCovariance:
    """Regularised MCD estimator for points with columns ``stratum, x0, x1, ...``.

    Points need one coordinate, rounded with ``quantize``, per entry in ``added_spreads``. ``support`` is the
    fraction of points assumed to be inliers. Iteration stops when no stratum's log determinant decreases by
    more than ``tolerance``, or with a warning after ``max_steps``.
    """

    added_spreads: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    @property
    def coordinates(self) -> list[str]:
        return [f"x{axis}" for axis in range(len(self.added_spreads))]

    def fit(
        self, points: DataFrame, scratch: ScratchFolder, min_points: int = 1
    ) -> DataFrame:
        """Return ``stratum, center, precision, log_det`` for strata with at least ``min_points``, saved in ``scratch``."""
        estimates = scratch.save(self._start(points, min_points))
        for _ in range(self.max_steps):
            next_estimates = self._concentrate(self._measured(points, estimates))
            estimates, improvement = scratch.save_and_measure(
                next_estimates, F.max(col("earlier_log_det") - col("log_det"))
            )
            if improvement is None or improvement <= self.tolerance:
                break
        else:
            log.warning(
                "The robust covariance was still improving after %d steps.",
                self.max_steps,
            )
        return scratch.save(self._reweight(self._measured(points, estimates)))

    def squared_distance(
        self, center: str = "center", precision: str = "precision"
    ) -> Column:
        """Return the squared Mahalanobis distance of a point that has been joined with an estimate."""
        terms = (
            f"{1 + (i != j)} * {precision}[{i}][{j}] * (x{i} - {center}[{i}]) * (x{j} - {center}[{j}])"
            for i, j in self._axis_pairs()
        )
        return expr(" + ".join(terms))

    def cutoff(self, fraction: float) -> float:
        """Return the squared distance threshold that covers ``fraction`` of normally distributed points."""
        return chi_square_quantile(fraction, len(self.added_spreads))

    def _start(self, points: DataFrame, min_points: int) -> DataFrame:
        quartiles = array(
            *(percentile(name, [0.25, 0.5, 0.75]) for name in self.coordinates)
        )
        stratum_stats = points.groupBy("stratum").agg(
            count("*").alias("points"), quartiles.alias("quartiles")
        )
        variance = f"pow((q[2] - q[0]) / {_IQR_IN_SIGMAS}D, 2)"
        initial_estimates = stratum_stats.filter(
            col("points") >= min_points
        ).selectExpr(
            "stratum",
            "transform(quartiles, q -> q[1]) AS center",
            f"transform(quartiles, (q, i) -> transform(quartiles, (r, j) -> if(i = j, {variance}, 0D))) AS scatter",
        )
        # The initial scatter is not the covariance of any subset, so always count the first step as an improvement.
        return self._invert(initial_estimates).withColumn("log_det", lit(math.inf))

    def _measured(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        joined_df = points.join(broadcast_if_small(estimates), "stratum")
        return joined_df.select(
            "stratum",
            *self.coordinates,
            "log_det",
            self.squared_distance().alias("distance"),
        )

    def _concentrate(self, distances_df: DataFrame) -> DataFrame:
        distance_bin = floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
        bins_df = distances_df.groupBy(
            "stratum", col("log_det").alias("earlier_log_det"), distance_bin
        ).agg(*self._sums())
        stratum_window = Window.partitionBy("stratum")
        n_preceding = F.sum("n").over(stratum_window.orderBy("ring")) - col("n")
        n_remaining = ceil(F.sum("n").over(stratum_window) * self.support) - n_preceding
        weighted_df = bins_df.withColumn(
            "weight", least(lit(1.0), n_remaining / col("n"))
        ).filter("weight > 0")
        weighted_sums = (
            expr(f"sum(weight * {name}) AS {name}") for name in self._moments()
        )
        return self._estimate(
            weighted_df.groupBy("stratum", "earlier_log_det").agg(*weighted_sums),
            self.support,
        )

    def _reweight(self, distances_df: DataFrame) -> DataFrame:
        """Re-estimate from all inliers of the raw MCD estimate to improve statistical efficiency."""
        inliers_df = distances_df.filter(
            col("distance") <= self.cutoff(_REWEIGHTING_QUANTILE)
        )
        return self._estimate(
            inliers_df.groupBy("stratum").agg(*self._sums()), _REWEIGHTING_QUANTILE
        )

    def _estimate(self, moments_df: DataFrame, fraction: float) -> DataFrame:
        """Build estimates from the moments of the closest ``fraction`` of points, correcting for the truncated tails."""
        axes = range(len(self.added_spreads))
        consistency_factor = fraction / chi_square_cdf(
            self.cutoff(fraction), len(axes) + 2
        )

        def covariance_row_sql(i: int) -> str:
            return ", ".join(
                f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
                for j in axes
            )

        estimate_columns = {
            "center": expr(f"array({', '.join(f's{i} / n' for i in axes)})"),
            "scatter": expr(
                f"array({', '.join(f'array({covariance_row_sql(i)})' for i in axes)})"
            ),
        }
        return self._invert(
            moments_df.withColumns(estimate_columns).drop(*self._moments())
        )

    def _invert(self, estimates: DataFrame) -> DataFrame:
        """Replace ``scatter`` with its regularised inverse and log determinant, using in-place Gauss-Jordan elimination."""
        added_variances = ", ".join(f"{std_dev**2}D" for std_dev in self.added_spreads)
        inverse_sql = f"""aggregate(
            sequence(0, size(scatter) - 1),
            struct(
                transform(scatter, (line, i) -> transform(line, (v, j) -> v + if(i = j, array({added_variances})[i], 0D))) AS m,
                0D AS log_det),
            (state, k) -> struct(
                transform(state.m, (line, i) -> transform(line, (v, j) -> CASE
                    WHEN i = k AND j = k THEN 1 / v
                    WHEN i = k THEN v / line[k]
                    WHEN j = k THEN -v / state.m[k][k]
                    ELSE v - line[k] * state.m[k][j] / state.m[k][k] END)) AS m,
                state.log_det + ln(state.m[k][k]) AS log_det))"""
        inverse_columns = inline(array(expr(inverse_sql))).alias("precision", "log_det")
        return estimates.select("*", inverse_columns).drop("scatter")

    def _axis_pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.added_spreads)), 2))

    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{axis}": name for axis, name in enumerate(self.coordinates)}
        return (
            {"n": "1D"}
            | first_moments
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._axis_pairs()}
        )

    def _sums(self) -> list[Column]:
        return [
            expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function. ``value`` must be positive."""
    x, shape = value / 2, dof / 2
    terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1)
        for k in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
