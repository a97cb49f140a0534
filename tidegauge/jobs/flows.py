"""Jobs that aggregate transfers into flow tables: the daily run, backfills and wallet sketches."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidegauge.concurrency import run_concurrently
from tidegauge.functions.days import date_range, yesterday
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.operators.address_book import find_new_entries
from tidegauge.operators.flows import FLOW_KEY, compute_flows_and_rejects
from tidegauge.operators.legs import match_legs
from tidegauge.operators.rows import classify_upsert_actions
from tidegauge.operators.sketches import build_wallet_sketches
from tidegauge.operators.transfers import filter_by_date_range
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import (
    ADDRESS_BOOK,
    BACKFILL_CHANGES,
    FLOWS_DAILY,
    FLOWS_DATA,
    REJECTED_LEGS,
    WALLET_SKETCHES,
    Warehouse,
)

log = logging.getLogger(__name__)


def update_address_book(warehouse: Warehouse, additions: DataFrame) -> DataFrame:
    """Append and return the additions not yet in the address book. Existing entries are left unchanged."""
    address_book = warehouse.table(ADDRESS_BOOK)
    new_entries, count = ScratchFolder(warehouse.spark).save_and_measure(
        find_new_entries(address_book.read(), additions), F.count("*")
    )
    if count:
        address_book.append(new_entries)
        log.info("Added %d entries to the address book", count)
    return new_entries


def run_daily_flows(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    additions: DataFrame | None = None,
    day: date | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> None:
    """Update the address book, then upsert the flows for ``day`` (by default yesterday) into both flow tables."""
    day = day or yesterday(scope.time_zone)
    address_book = _load_address_book(warehouse, additions)
    legs = match_legs(
        filter_by_date_range(transfers, day, day, scope.time_zone),
        tokens,
        address_book,
        scope,
    )
    with ScratchFolder(warehouse.spark) as scratch:
        store_flows(
            warehouse,
            *compute_flows_and_rejects(legs, scratch),
            tables=(FLOWS_DAILY, FLOWS_DATA),
        )


def run_backfill(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    start_day: date,
    end_day: date,
    additions: DataFrame | None = None,
    run_id: str | None = None,
    days_per_step: int = 31,
    tables: Sequence[TableSpec] = (FLOWS_DAILY,),
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Recompute flows from ``start_day`` through ``end_day`` in batches and upsert them into ``tables``.

    A rerun with the same ``run_id``, which defaults to the chain and date range, processes only the
    unfinished days; pass a new ID to recompute every day. Returns each key that the run has written to
    the first table, with its ``action``: inserted or updated.
    """
    run_id = run_id or f"{scope.chain} {start_day} {end_day}"
    progress = ProgressTracker(warehouse, "backfill", run_id)
    change_log = warehouse.table(BACKFILL_CHANGES)
    address_book = _load_address_book(warehouse, additions)
    finished_days = progress.finished()
    for days in _batch_consecutive_days(
        [
            day
            for day in date_range(start_day, end_day)
            if str(day) not in finished_days
        ],
        days_per_step,
    ):
        legs = match_legs(
            filter_by_date_range(transfers, days[0], days[-1], scope.time_zone),
            tokens,
            address_book,
            scope,
        )
        with ScratchFolder(warehouse.spark) as scratch:
            flows, rejects = compute_flows_and_rejects(legs, scratch)
            # Record actions once, before the upsert; afterwards every key would be classified as an update.
            actions = classify_upsert_actions(
                warehouse.table(tables[0]).read(days), flows, FLOW_KEY
            )
            change_log.insert_new(actions.withColumn("run_id", lit(run_id)))
            store_flows(warehouse, flows, rejects, tables)
        progress.mark(*days)
    return change_log.read().filter(col("run_id") == run_id).drop("run_id")


def store_flows(
    warehouse: Warehouse,
    flows: DataFrame,
    rejects: DataFrame,
    tables: Sequence[TableSpec] = (FLOWS_DAILY,),
) -> None:
    """Upsert materialized flows for complete days and overwrite those days' quarantine partitions with ``rejects``.

    Previously rejected legs are removed from quarantine once their day is recomputed without them.
    """
    quarantine = warehouse.table(REJECTED_LEGS)

    def store_rejects() -> None:
        recomputed_partitions = (
            []
            if quarantine.is_empty()
            else flows.select("day", "chain").distinct().collect()
        )
        quarantine.replace_partitions(rejects, covering=recomputed_partitions)

    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(spec).upsert, flows) for spec in tables),
        store_rejects,
    )


def store_wallet_sketches(warehouse: Warehouse, legs: DataFrame) -> DataFrame:
    """Overwrite the wallet sketches for the complete days in ``legs`` and return all stored sketches."""
    table = warehouse.table(WALLET_SKETCHES)
    with ScratchFolder(warehouse.spark) as scratch:
        table.replace_partitions(scratch.save(build_wallet_sketches(legs)))
    return table.read()


def _load_address_book(warehouse: Warehouse, additions: DataFrame | None) -> DataFrame:
    if additions is not None:
        update_address_book(warehouse, additions)
    return warehouse.table(ADDRESS_BOOK).read()


def _batch_consecutive_days(
    days: Sequence[date], max_batch_size: int
) -> Iterator[list[date]]:
    """Split days sorted in ascending order into batches of at most ``max_batch_size`` consecutive days."""
    batch: list[date] = []
    for day in days:
        if batch and (
            len(batch) == max_batch_size or day != batch[-1] + timedelta(days=1)
        ):
            yield batch
            batch = []
        batch.append(day)
    if batch:
        yield batch
