"""Queries for the on-chain registry's events, state and history."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.registry import rebuild_state
from tidegauge.operators import registry
from tidegauge.plans.shared import load_requested_targets
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.sizing import spread
from tidegauge.sources.warehouse import Warehouse


def registry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the publish events of all contracts and flag those that fail to decode.

    Events are deduplicated by transaction and log ``position``, since a receipt may be delivered more than
    once. If an event is not ``valid``, all seven published fields are null.
    """
    return registry.deduplicate_events(
        registry.decode_events(_load_receipts(spark, data_dir)).drop("data")
    )


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest digest for each registry key.

    Events are taken in on-chain order, regardless of sender. The job persists the state as a table and
    quarantines the registry's undecodable events.
    """
    return rebuild_state(Warehouse.sandbox(spark), _load_receipts(spark, data_dir))


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry digest for each requested day and chain.

    Like the contract, this returns 32 zero bytes for an unknown key; ``published`` distinguishes that case
    from a published all-zero digest.
    """
    inputs = InputTables(spark, data_dir)
    return registry.look_up_digests(
        load_requested_targets(inputs), registry.get_current_digests(inputs.receipts())
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's digest history, with the publisher and validity range of each version.

    Consecutive events with the same digest are collapsed into one ``version``, valid from ``from_block`` to
    ``to_block``. ``to_block`` is null for the current version.
    """
    return registry.build_version_history(
        registry.get_distinct_valid_events(_load_receipts(spark, data_dir))
    )


def registry_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the registry's publishers and the number of current entries written by each.

    Returns one row per sender account. The registry is permissionless, so any ``entries_held`` by an account
    other than the expected publisher should be investigated.
    """
    return registry.summarize_publishers(
        registry.get_distinct_valid_events(_load_receipts(spark, data_dir))
    )


def _load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(InputTables(spark, data_dir).receipts())
