"""Near-real-time alerts on large net flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from tidegauge.operators.legs import extract_bridge_legs
from tidegauge.operators.movements import (
    aggregate_quarter_hour_flows,
    aggregate_sliding_hours,
)
from tidegauge.settings import ALERT_THRESHOLD_USD, DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import TableSpec, partition_by_period
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.memory import update_running_sums
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

QUARTER_HOUR_FLOWS = TableSpec(
    "quarter_hour_flows",
    "bridge string, quarter timestamp, in_usd decimal(37,9), out_usd decimal(37,9), legs bigint, batch bigint",
    keys=("bridge", "quarter"),
    partition_by=(partition_by_period("quarter", days=1),),
)

FLOW_ALERTS = TableSpec(
    "hourly_flow_alerts",
    """bridge string, window_start timestamp, in_usd decimal(38,9), out_usd decimal(38,9),
       net_usd decimal(38,9), legs bigint, withdrawn boolean""",
    keys=("bridge", "window_start"),
    partition_by=(partition_by_period("window_start", days=7),),
    cluster_by=("window_start",),
)


def start_flow_alerts(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    threshold_usd: int = ALERT_THRESHOLD_USD,
    scope: Scope = DEFAULT_SCOPE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a query that alerts when a bridge's absolute net flow in a one-hour sliding window reaches ``threshold_usd``.

    If late-arriving transfers bring a window back below the threshold, its alert stays in the table, marked as
    withdrawn. State is stored as running totals per bridge and 15-minute bucket; each micro-batch reads only
    the affected daily partitions and those adjacent to them.
    """
    state_table, alerts_table = map(warehouse.table, (QUARTER_HOUR_FLOWS, FLOW_ALERTS))
    join_keys = list(FLOW_ALERTS.keys)

    def write_batch(legs_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(legs_df.sparkSession) as scratch:
            batch_flows_df, days = scratch.save_and_measure(
                aggregate_quarter_hour_flows(legs_df), state_table.partition_values()
            )
            totals_df = update_running_sums(
                state_table, batch_flows_df, batch_id, days, scratch
            )
            adjacent_days_df = state_table.read(
                {str(int(day) + offset) for day in days for offset in (-1, 1)}
                - set(days)
            )
            combined_df = totals_df.unionByName(
                adjacent_days_df.drop("batch"), allowMissingColumns=True
            )
            windows_df = aggregate_sliding_hours(
                combined_df, bool_or("changed").alias("changed")
            ).filter("changed")
            flagged_df = windows_df.withColumn(
                "withdrawn", F.abs("net_usd") < threshold_usd
            )
            changed_df, weeks = scratch.save_and_measure(
                flagged_df, alerts_table.partition_values()
            )
            withdrawn_df = changed_df.filter("withdrawn").join(
                alerts_table.read(weeks), join_keys, "left_semi"
            )
            alerts_table.upsert(
                changed_df.filter("NOT withdrawn").unionByName(withdrawn_df)
            )

    return start(
        extract_bridge_legs(transfers, tokens, book, scope),
        warehouse,
        "flow_alerts",
        write_batch,
        pace,
    )


def read_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts that have not been withdrawn."""
    return warehouse.read(FLOW_ALERTS).filter("NOT withdrawn").drop("withdrawn")
