"""Job that mirrors the on-chain registry in a table."""

from pyspark.sql import DataFrame

from tidegauge.concurrency import run_concurrently
from tidegauge.operators.registry import (
    decode_events,
    deduplicate_events,
    build_keyed_state,
    get_latest_entries,
)
from tidegauge.settings import REGISTRY_ADDRESS
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.warehouse import REGISTRY_STATE, UNDECODABLE_EVENTS, Warehouse


def rebuild_state(
    warehouse: Warehouse, receipts: DataFrame, contract: str = REGISTRY_ADDRESS
) -> DataFrame:
    """Overwrite the state table with the latest digest per key across all registry receipts, and return it.

    Also overwrites the quarantine table with the undecodable events and their raw data.
    """
    with ScratchFolder(warehouse.spark) as scratch:
        events = scratch.save(deduplicate_events(decode_events(receipts, contract)))
        state = build_keyed_state(get_latest_entries(events.filter("valid")))
        rebuilt_state = state.selectExpr(
            "*", "block_number AS rebuilt_through", "NULL AS batch"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REGISTRY_STATE).replace_all(rebuilt_state),
            lambda: warehouse.table(UNDECODABLE_EVENTS).replace_all(
                events.filter("NOT valid")
            ),
        )
    return read_registry_state(warehouse)


def read_registry_state(warehouse: Warehouse) -> DataFrame:
    """Return the latest publication and the publication count for each registry key."""
    return warehouse.read(REGISTRY_STATE).drop(
        "log_index", "position", "rebuilt_through", "batch"
    )
