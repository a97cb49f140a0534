"""Jobs that prepare publish calls for an external signer. They do not sign or send transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tidegauge.concurrency import run_concurrently
from tidegauge.operators.attestations import (
    attest,
    get_next_nonce,
    find_pending_records,
    publish_calls,
    select_briefings,
)
from tidegauge.operators.registry import get_current_digests
from tidegauge.settings import PUBLISHER_ADDRESS, REGISTRY_ADDRESS, TIME_ZONE
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.warehouse import PUBLISH_CALLS, Warehouse


class NonceInUseError(ValueError):
    """Raised when a nonce is already assigned to a queued call. Only one call per nonce can be sent."""


def run_attestations(
    warehouse: Warehouse,
    briefings: DataFrame,
    day: date | None = None,
    first: date | None = None,
    last: date | None = None,
    first_nonce: int | None = None,
    dry_run: bool = False,
    time_zone: str = TIME_ZONE,
    chain: str | None = None,
    sent: int = 0,
) -> DataFrame:
    """Queue a publish call for each briefing on ``day``, from ``first`` to ``last``, or by default yesterday.

    If ``chain`` is given, only its briefings are selected. Calls already in the queue are left unchanged. New
    nonces start after the highest queued one, or at ``sent`` (the publisher's transaction count) if that is
    higher. ``first_nonce`` overrides this, but raises ``NonceInUseError`` if it would duplicate a queued nonce.

    Returns the calls for the selected briefings; ``queued_in_run`` numbers the runs that have added to the queue.
    A dry run returns the same rows without writing to the warehouse.
    """
    selected = select_briefings(briefings, day, first, last, time_zone)
    records = attest(
        selected if chain is None else selected.filter(col("chain") == chain)
    )
    if (warehouse.folder / PUBLISH_CALLS.name).exists():
        queue = (
            warehouse.read(PUBLISH_CALLS)
            if dry_run
            else warehouse.table(PUBLISH_CALLS).read()
        )
        calls = _extend_queue(queue, materialize(records), first_nonce, sent)
    else:
        calls = materialize(
            _build_new_calls(
                records, sent if first_nonce is None else first_nonce, earlier_runs=0
            )
        )
    if not dry_run:
        warehouse.table(PUBLISH_CALLS).upsert(calls)
    return calls


def run_catch_up(
    warehouse: Warehouse,
    briefings: DataFrame,
    receipts: DataFrame,
    contract: str = REGISTRY_ADDRESS,
    publisher: str = PUBLISHER_ADDRESS,
) -> DataFrame:
    """Queue calls for briefings whose digest is missing from the registry, starting at the publisher's next nonce.

    The nonce is cleared on queued calls that are no longer needed, so the rows with a nonce are exactly
    those the signer must process. Returns those rows, each with its ``reason``.
    """
    queue = warehouse.table(PUBLISH_CALLS)
    with ScratchFolder(warehouse.spark) as scratch:
        records, first_nonce, (_, earlier_runs) = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(
                find_pending_records(
                    attest(briefings), get_current_digests(receipts, contract)
                )
            ),
            lambda: get_next_nonce(receipts, publisher),
            lambda: _get_queue_position(queue.read()),
        )
        calls = materialize(_build_new_calls(records, first_nonce, earlier_runs))
    obsolete_calls = (
        queue.read()
        .filter("nonce IS NOT NULL")
        .join(calls, list(PUBLISH_CALLS.keys), "left_anti")
    )
    queue.upsert(
        calls.unionByName(obsolete_calls.drop("nonce"), allowMissingColumns=True)
    )
    return calls


def _build_new_calls(
    records: DataFrame, first_nonce: int, earlier_runs: int
) -> DataFrame:
    return publish_calls(records, first_nonce).withColumn(
        "queued_in_run", lit(earlier_runs + 1)
    )


def _get_queue_position(queue: DataFrame) -> tuple[int, int]:
    """Return the nonce after the highest queued one, and the number of runs that have queued calls."""
    return queue.agg(
        zeroifnull(F.max("nonce") + 1), zeroifnull(F.max("queued_in_run"))
    ).first()


def _extend_queue(
    queue: DataFrame, records: DataFrame, first_nonce: int | None, sent: int
) -> DataFrame:
    """Return one call per record, reusing the queued call if there is one and building a new call otherwise."""
    join_keys = list(PUBLISH_CALLS.keys)
    queued_calls = queue.filter("nonce IS NOT NULL")
    new_records = records.join(queued_calls, join_keys, "left_anti")
    next_nonce, earlier_runs = _get_queue_position(queue)
    if first_nonce is None:
        first_nonce = max(sent, next_nonce)
    elif conflict := queued_calls.filter(
        col("nonce").between(first_nonce, first_nonce + new_records.count() - 1)
    ).first():
        raise NonceInUseError(
            f"nonce {conflict.nonce} is held by the queued call for {conflict.day} on {conflict.chain}"
        )
    return materialize(
        _build_new_calls(new_records, first_nonce, earlier_runs).unionByName(
            queued_calls.join(records, join_keys, "left_semi")
        )
    )
