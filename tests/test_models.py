"""Tests that model fitting logs a warning when it fails to converge or misses its quality threshold."""

from tests.rows import B0, address, make_leg_inputs, make_transfer
from tidegauge.models.fitting import fit_probability
from tidegauge.models.wallet_segments import segment_wallets
from tidegauge.operators.legs import extract_bridge_legs


def test_regression_warns_when_not_converged(spark, caplog):
    training_df = spark.range(200).selectExpr(
        "id % 17 AS x", "id % 5 AS y", "id % 17 + id % 3 > 9 AS flag"
    )
    fit_probability(training_df, ["x", "y"], "flag", 0.01)
    assert not caplog.records
    fit_probability(training_df, ["x", "y"], "flag", 0.01, max_iterations=1)
    assert "has not converged in 1 iterations" in caplog.text


def test_segmentation_warns_when_explained_variance_is_below_threshold(spark, caplog):
    legs = extract_bridge_legs(
        *make_leg_inputs(
            spark, [make_transfer(address(n), B0, n) for n in range(1, 40)]
        )
    )
    assert (
        segment_wallets(
            legs, segments=2, min_explained=0.99, max_starts=1, max_iterations=1
        ).count()
        == 39
    )
    assert "of the variance" in caplog.text and "not converged" in caplog.text
