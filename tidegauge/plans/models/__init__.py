"""Queries that train models and return predictions, on held-out rows where labels are available."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.models.anomaly_flags import score_flags
from tidegauge.models.bridge_addresses import score_addresses
from tidegauge.models.volume_forecast import forecast_volume
from tidegauge.models.wallet_segments import segment_wallets
from tidegauge.plans.shared import load_valid_legs
from tidegauge.sources.inputs import InputTables


def flow_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual volume per bridge and token for the last 14 days.

    Volume is inflow plus outflow. The model is trained on the days before this holdout period, and each
    prediction uses only earlier days; ``last_volume_usd`` is the naive baseline forecast.
    """
    return forecast_volume(InputTables(spark, data_dir).flows())


def anomaly_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from flows alone the probability that the monitor flags each bridge in the last 30 days.

    The model is trained on the monitor's earlier flags; ``label`` is the actual flag. ``score`` can be used
    to route briefings when the monitor is unavailable.
    """
    inputs = InputTables(spark, data_dir)
    return score_flags(inputs.flows(), inputs.anomalies())


def bridge_address_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active address by its behavioural similarity to known bridges.

    An active address has at least five counterparties. Each ``fold`` is scored by a model trained on the
    other, so a high ``score`` with ``in_book`` false suggests a bridge missing from the address book.
    """
    inputs = InputTables(spark, data_dir)
    return score_addresses(inputs.transfers(), inputs.tokens(), inputs.address_book())


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bridge users into five behavioural segments.

    Returns one row per wallet. The features are leg count, volume, bridge count and share of deposits.
    Segment IDs are arbitrary.
    """
    return segment_wallets(load_valid_legs(InputTables(spark, data_dir)))
