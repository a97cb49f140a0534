"""Streaming aggregation of transfers into daily flows, either live or finalized at the morning run.

Each micro-batch is pre-aggregated by flow key and wallet. The live query adds these partial sums to running
sums immediately; the closed-days query stages them in a journal until their day closes.
"""

from dataclasses import replace
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tidegauge.concurrency import run_concurrently
from tidegauge.functions.days import local_day, local_instant
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.operators.flows import (
    FLOW_INPUTS,
    FLOW_KEY,
    combine_wallet_flows,
    compute_flows_and_rejects,
    flows_from_sums,
    wallet_flows,
)
from tidegauge.operators.legs import (
    LEG_COLUMNS,
    REJECT_DETAILS,
    is_late_arrival,
    match_legs,
)
from tidegauge.settings import DAILY_RUN_TIME, DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prefilter_by_broadcast
from tidegauge.sources.tables import DerivedPartition, TableSpec
from tidegauge.sources.warehouse import FLOWS_DAILY, REJECTED_LEGS, Warehouse
from tidegauge.streaming.memory import (
    update_running_sums,
    filter_before_batch,
    with_batch_id,
    append_to_journal,
)
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

_KEY_SCHEMA = "day date, chain string, bridge string, token_symbol string"
_SUMS_SCHEMA = "in_usd decimal(37,9), out_usd decimal(37,9), tx_count bigint"

SEEN_WALLETS = TableSpec(
    "live_flow_wallets",
    f"{_KEY_SCHEMA}, wallet string, batch bigint",
    keys=(*FLOW_KEY, "wallet"),
    partition_by=("day",),
    cluster_by=("wallet",),
)
RUNNING_SUMS = TableSpec(
    "live_flow_sums",
    f"{_KEY_SCHEMA}, {_SUMS_SCHEMA}, wallets bigint, batch bigint",
    keys=FLOW_KEY,
    partition_by=(DerivedPartition("week", "string(unix_date(day) div 7)"),),
)
LIVE_REJECTS = TableSpec(
    "live_rejected_legs",
    f"{REJECTED_LEGS.schema}, batch bigint",
    partition_by=("batch",),
)

ON_TIME_JOURNAL = TableSpec(
    "on_time_flow_journal",
    f"{SEEN_WALLETS.schema}, {_SUMS_SCHEMA}",
    keys=(*SEEN_WALLETS.keys, "batch"),
    partition_by=("day",),
    cluster_by=("batch",),
)
CLOSED_FLOWS = replace(FLOWS_DAILY, name="closed_day_flows")
EXCLUDED_LEGS = TableSpec(
    "set_aside_legs",
    """transaction_hash string, log_index bigint, block_timestamp timestamp, loaded_at timestamp, day date,
       chain string, bridge string, bridge_address string, token_symbol string, is_inflow boolean,
       is_outflow boolean, wallet string, amount_usd decimal(38,9), reason string, batch bigint""",
    partition_by=("batch",),
)

_EXCLUDED_DETAIL_COLUMNS = (
    *(name for name in LEG_COLUMNS if name not in FLOW_KEY),
    "loaded_at",
    "reason",
)
_INITIAL_BATCH_ID = -1


def start_live_flows(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a query that keeps the daily flows table up to date with all transfers, including late arrivals.

    Earlier legs are never re-aggregated. Each micro-batch checks its wallets against those already seen on
    the same days, updates the running sums, and upserts only the changed keys.
    """
    seen_table, sums_table, flows_table, quarantine_table = map(
        warehouse.table, (SEEN_WALLETS, RUNNING_SUMS, FLOWS_DAILY, LIVE_REJECTS)
    )
    wallet_key = list(SEEN_WALLETS.keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            partials_df, rejected_df = compute_flows_and_rejects(
                batch_df, scratch, wallet_flows
            )
            days, weeks = partials_df.agg(
                seen_table.partition_values(), sums_table.partition_values()
            ).first()
            known_df = prefilter_by_broadcast(
                filter_before_batch(seen_table.read(days), batch_id),
                partials_df.select(wallet_key),
                wallet_key,
            )
            is_new_wallet = isnotnull("wallet") & isnull("known")
            partials_df = partials_df.join(
                known_df.withColumn("known", lit(True)), wallet_key, "left"
            )
            partials_df = scratch.save(
                partials_df.withColumn("wallets", is_new_wallet.cast("bigint"))
            )

            def update_flows() -> None:
                totals_df = update_running_sums(
                    sums_table, partials_df, batch_id, weeks, scratch
                )
                flows_table.upsert(flows_from_sums(totals_df.filter("changed")))

            run_concurrently(
                warehouse.spark,
                update_flows,
                lambda: append_to_journal(
                    seen_table, partials_df.filter("wallets = 1"), batch_id, days
                ),
                lambda: quarantine_table.replace_partitions(
                    with_batch_id(rejected_df, batch_id)
                ),
            )

    legs_df = match_legs(transfers, tokens, book, scope).select(
        *FLOW_INPUTS, *REJECT_DETAILS
    )
    return start(legs_df, warehouse, "live_flows", write_batch, pace)


def start_closed_days(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    run_time: time = DAILY_RUN_TIME,
    scope: Scope = DEFAULT_SCOPE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Append each day's flows to ``CLOSED_FLOWS`` once, when ``loaded_at`` passes ``run_time`` the next morning.

    The input must be ordered by ``loaded_at``. Legs that miss their day's cutoff are written to
    ``EXCLUDED_LEGS`` with the reason "late", along with the rejected legs.
    """
    journal, excluded_table, _ = map(
        warehouse.table, (ON_TIME_JOURNAL, EXCLUDED_LEGS, CLOSED_FLOWS)
    )
    max_loaded_at = F.max("loaded_at")
    load_day = local_day(max_loaded_at, scope.time_zone)
    latest_closed_day = date_sub(
        load_day,
        when(
            max_loaded_at >= local_instant(load_day, run_time, scope.time_zone), 1
        ).otherwise(2),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consider only earlier batches so that a retried batch classifies its legs the same way.
        previous_closed_day = _get_last_closed_day(warehouse, before_batch=batch_id)
        is_late = is_late_arrival(run_time, scope.time_zone) | (
            col("day") <= lit(previous_closed_day)
        )
        legs_df = match_legs(batch_df, tokens, book, scope)
        legs_df = legs_df.withColumn(
            "reason", coalesce("reason", when(is_late, "late"))
        )
        with ScratchFolder(batch_df.sparkSession) as scratch:
            (partials_df, excluded_df), current_closed_day = run_concurrently(
                warehouse.spark,
                lambda: compute_flows_and_rejects(
                    legs_df, scratch, wallet_flows, _EXCLUDED_DETAIL_COLUMNS
                ),
                lambda: batch_df.agg(latest_closed_day).first()[0],
            )
            run_concurrently(
                warehouse.spark,
                lambda: append_to_journal(
                    journal, partials_df, batch_id, journal.partitions_of(partials_df)
                ),
                lambda: excluded_table.replace_partitions(
                    with_batch_id(excluded_df, batch_id)
                ),
            )
        if current_closed_day and current_closed_day > (
            previous_closed_day or date.min
        ):
            _close_days(warehouse, current_closed_day, batch_id)

    return start(transfers, warehouse, "closed_days", write_batch, pace)


def close_open_days(warehouse: Warehouse) -> None:
    """Finalize all remaining open days. Call only after the input to ``start_closed_days`` has permanently ended."""
    journal_days = warehouse.table(ON_TIME_JOURNAL).partitions()
    if journal_days:
        _close_days(warehouse, date.fromisoformat(max(journal_days)), _INITIAL_BATCH_ID)


def _get_closing_progress(warehouse: Warehouse) -> ProgressTracker:
    """Return the tracker that records a "<day> <batch>" step for each micro-batch that closed new days."""
    return ProgressTracker(warehouse, "closed_days", "closings")


def _get_last_closed_day(warehouse: Warehouse, before_batch: int) -> date | None:
    closings = (step.split() for step in _get_closing_progress(warehouse).finished())
    return max(
        (
            date.fromisoformat(day)
            for day, batch_id in closings
            if int(batch_id) < before_batch
        ),
        default=None,
    )


def _close_days(warehouse: Warehouse, through_day: date, batch_id: int) -> None:
    """Mark days up to and including ``through_day`` as closed, then write their flows.

    Marking comes first so that the days accept no more legs, which makes the write safe to retry.
    """
    _get_closing_progress(warehouse).mark(f"{through_day} {batch_id}")
    journal, closed_table = map(warehouse.table, (ON_TIME_JOURNAL, CLOSED_FLOWS))
    pending_days = {
        day for day in journal.partitions() if date.fromisoformat(day) <= through_day
    } - closed_table.partitions()
    if pending_days:
        closed_table.replace_partitions(
            combine_wallet_flows(journal.read(pending_days))
        )
