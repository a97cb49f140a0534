"""Input and output helpers shared by the built-in queries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegauge.concurrency import run_concurrently
from tidegauge.operators import requests
from tidegauge.operators.legs import extract_bridge_legs
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.sizing import spread
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import Warehouse


def load_valid_legs(inputs: InputTables) -> DataFrame:
    """Load the valid bridge legs of all transfers."""
    return extract_bridge_legs(
        inputs.transfers(), inputs.tokens(), inputs.address_book()
    )


def load_requested_targets(inputs: InputTables) -> DataFrame:
    """Load the latest valid briefing request for each day and chain."""
    return requests.get_latest_per_target(
        requests.resolve_requests(spread(inputs.briefing_requests()))
    )


def create_sandbox_warehouse(
    spark: SparkSession, seed_data: Mapping[TableSpec, DataFrame]
) -> Warehouse:
    """Create a sandbox warehouse and seed its tables with the given DataFrames."""
    warehouse = Warehouse.sandbox(spark)
    run_concurrently(
        spark,
        *(partial(warehouse.table(spec).append, df) for spec, df in seed_data.items())
    )
    return warehouse


def read_table_with_actions(
    warehouse: Warehouse, spec: TableSpec, actions: DataFrame
) -> DataFrame:
    """Read a table and join each row's upsert ``action``, defaulting to "kept"."""
    return (
        warehouse.read(spec)
        .join(actions, list(spec.keys), "left")
        .fillna("kept", "action")
    )
