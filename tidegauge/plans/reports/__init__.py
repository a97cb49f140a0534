"""Reports over the flow table: anomalies, evidence, contrasts and trends."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import anomalies, contrast, evidence, trends
from tidegauge.plans.shared import load_requested_targets
from tidegauge.sources.inputs import InputTables


def bridge_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bridge's daily net flow against its previous 30 days and flag outliers.

    ``zscore_30d`` requires at least seven prior active days with non-zero variance; an absolute z-score of 3
    or more sets ``is_anom_bridge``. The result can replace the external monitor's output.
    """
    return anomalies.score_bridges(InputTables(spark, data_dir).flows())


def top_anomalous_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most anomalous bridges flagged by the monitor per day and chain.

    ``rank`` orders by absolute score, then absolute net flow. The result is empty if there is no monitor table.
    """
    return anomalies.get_top_anomalous_bridges(InputTables(spark, data_dir).anomalies())


def bridge_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 largest flows per day and chain, rounded to cents.

    There is one row per bridge and token, with ``rank`` ordered by absolute rounded net flow. Template
    briefings cite these rows on days without anomalies.
    """
    return evidence.get_top_flows(InputTables(spark, data_dir).flows())


def anomaly_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 largest flows per day and chain, restricted to the most anomalous bridges.

    The columns match ``bridge_evidence``, with ranks computed over the bridges in ``top_anomalous_bridges``.
    These are the source rows for briefings on the anomaly route.
    """
    inputs = InputTables(spark, data_dir)
    return evidence.get_top_flows_for_bridges(
        inputs.flows(), anomalies.get_top_anomalous_bridges(inputs.anomalies())
    )


def chain_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain's daily totals with the previous day and the trailing seven-day mean.

    Returns one row per chain and calendar day between its first and last flows. The column suffixes are
    ``_d`` for the current day, ``_p1`` for the previous day and ``_7avg`` for the mean over active days in
    the preceding week. ``_pct`` columns are fractions of a signed baseline.
    """
    flows = InputTables(spark, data_dir).flows()
    return contrast.contrast_chains(flows, contrast.build_chain_calendar(flows))


def pair_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily flows per bridge and token with the previous day, preceding week and chain net flow.

    Returns one row per flow row. The ``_7avg`` columns here contain weekly sums, consistent with existing
    briefings; use ``pair_week_mean_contrast`` for the means.
    """
    return contrast.contrast_pairs(InputTables(spark, data_dir).flows())


def pair_week_mean_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily flows per bridge and token with their trailing seven-day mean.

    Returns one row per flow row. Means are computed over the ``active_days`` in the preceding seven days;
    inactive days are excluded rather than treated as zero.
    """
    return contrast.compute_weekly_means(InputTables(spark, data_dir).flows())


def contrast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-level and bridge/token-level contrast rows for each requested day and chain.

    ``rank`` puts the chain row first and orders the rest by absolute net flow. A target without flows still
    gets a chain row. These are the source rows for briefings when no bridge is flagged.
    """
    inputs = InputTables(spark, data_dir)
    return contrast.build_report(inputs.flows(), load_requested_targets(inputs))


def flow_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly totals by chain, bridge and token, with each row's share of its parent level.

    Weeks start on Monday. ``level`` is total, chain, bridge or token, and rolled-up dimensions are set to
    _ALL.
    """
    return trends.compute_weekly_drilldown(InputTables(spark, data_dir).flows())


def bridge_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bridge's cumulative net inflow and drawdown per day.

    Inactive days are filled in through the last day in the flow table. ``drawdown_usd`` is the decline from
    the running maximum balance, assuming an opening balance of zero.
    """
    return trends.compute_running_net(InputTables(spark, data_dir).flows())


def cross_chain_bridge_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bridge's daily net inflows and net outflows across chains.

    Funds enter a bridge on a source chain and leave on a destination chain, so the largest of each show where
    assets migrate. ``imbalance_usd`` is the unmatched amount, either in transit or moved on an untracked chain.
    """
    return trends.compute_cross_chain_balance(InputTables(spark, data_dir).flows())
