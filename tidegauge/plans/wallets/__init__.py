"""Queries for bridge wallet activity: exact reports and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.flows import store_wallet_sketches
from tidegauge.operators import movements, sketches, wallets
from tidegauge.plans.shared import load_valid_legs
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.warehouse import Warehouse


def large_wallet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets with a daily bridge volume of at least one million dollars.

    Returns one row per day and wallet, with volume, deposits and withdrawals across all bridges and tokens.
    Addresses in the address book also count as wallets.
    """
    return wallets.find_large_movers(load_valid_legs(InputTables(spark, data_dir)))


def anomaly_top_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wallets contributing to the net flow of each flagged bridge and day.

    Wallets are ranked by absolute net flow; ``share`` is that value divided by the sum of all wallets'
    absolute net flows. A share near 1 means that a single wallet caused the anomaly.
    """
    inputs = InputTables(spark, data_dir)
    return wallets.get_top_movers_for_anomalies(
        load_valid_legs(inputs), inputs.anomalies()
    )


def distinct_wallet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct wallets per day at bridge and chain level, alongside the summed counts.

    Reports sum the flow table's wallet counts, which counts a wallet once per bridge and token; that
    value is ``summed_wallets``. ``depositors`` and ``withdrawers`` may overlap.
    """
    return wallets.count_distinct_wallets(load_valid_legs(InputTables(spark, data_dir)))


def rolling_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new wallets and daily, weekly and monthly active wallets per bridge.

    Returns one row per bridge and calendar day since its first activity. Counts are exact, over trailing
    1-, 7- and 30-day windows that include the current day.
    """
    return wallets.count_rolling_active_wallets(
        load_valid_legs(InputTables(spark, data_dir))
    )


def wallet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each bridge's volume is among its largest wallets.

    Returns one row per bridge across all days, with the top ten wallets' share, the Herfindahl index, the
    minimum number of wallets covering half the volume, and the median wallet volume. All metrics are exact.
    """
    return wallets.compute_concentration(load_valid_legs(InputTables(spark, data_dir)))


def bridge_wallet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wallets shared by each pair of bridges.

    Returns one row per pair with at least one shared wallet, with the Jaccard similarity of their wallet sets.
    """
    return wallets.compute_bridge_overlap(load_valid_legs(InputTables(spark, data_dir)))


def bridge_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily amounts transferred directly between bridge addresses.

    Returns one row per day, sending bridge, receiving bridge and token. Operators use these transfers to
    rebalance liquidity, but the flows count them like user transfers.
    """
    inputs = InputTables(spark, data_dir)
    return movements.compute_rebalancing_flows(
        load_valid_legs(inputs), inputs.address_book()
    )


def wallet_bridge_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that wallets withdrew from one bridge and deposited into another within an hour.

    Each deposit is matched to the wallet's most recent prior withdrawal. Hops are counted per day and route
    (source and destination bridge and token); frequent fast hops suggest arbitrage.
    """
    return movements.find_bridge_hops(load_valid_legs(InputTables(spark, data_dir)))


def approx_wallet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wallets per day, week and month from stored daily sketches.

    Returns rows at bridge and chain level. One HyperLogLog sketch is stored per day, bridge and token, so
    any period can be estimated to within a few percent without rescanning the transfers.
    """
    daily_sketches = store_wallet_sketches(
        Warehouse.sandbox(spark), load_valid_legs(InputTables(spark, data_dir))
    )
    return sketches.estimate_wallets_per_period(daily_sketches)


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer amount quantiles per bridge and token.

    The median and the 90th and 99th percentiles of positive amounts can be used to set alert thresholds.
    The count and maximum are exact.
    """
    return sketches.estimate_amount_quantiles(
        load_valid_legs(InputTables(spark, data_dir))
    )


def approx_heavy_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter wallets with at least 0.2% of all bridge transfers, with estimated counts.

    These are mostly bots and market makers. Wallets below 0.1% are never reported, and memory usage does
    not grow with the number of wallets.
    """
    return sketches.find_heavy_hitter_wallets(
        load_valid_legs(InputTables(spark, data_dir))
    )
