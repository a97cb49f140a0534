"""Queries that aggregate token transfers into daily bridge flows and check input data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegauge.concurrency import run_concurrently
from tidegauge.functions import money
from tidegauge.functions.days import yesterday
from tidegauge.jobs.flows import run_backfill, run_daily_flows, update_address_book
from tidegauge.operators import address_book, flow_quality, flows, legs
from tidegauge.operators.evidence import select_flows
from tidegauge.operators.transfers import get_date_range
from tidegauge.plans.shared import (
    load_valid_legs,
    create_sandbox_warehouse,
    read_table_with_actions,
)
from tidegauge.settings import CHAIN
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.scratch import materialize
from tidegauge.sources.warehouse import (
    ADDRESS_BOOK,
    FLOWS_DAILY,
    FLOWS_DATA,
    REJECTED_LEGS,
    Warehouse,
)


def bridge_transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stablecoin transfers to or from a bridge address, with direction, counterparty and amount.

    All flow and wallet metrics are derived from these legs. A transfer appears once per matching token row
    and address book entry; ``wallet`` is the counterparty. Legs whose amount cannot be computed are
    returned by ``rejected_transfers`` instead.
    """
    valid_legs = load_valid_legs(InputTables(spark, data_dir)).select(*legs.LEG_COLUMNS)
    return valid_legs.withColumn(
        "amount_usd", col("amount_usd").cast(money.STORAGE_TYPE)
    )


def daily_bridge_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflow, outflow, net flow, transfer count and wallet count per day, bridge and token.

    Days use Tokyo time and stablecoins are valued at one dollar. Amounts are exact, ``tx_count`` counts legs
    including duplicates, and ``unique_wallets`` counts distinct counterparties across both directions.
    """
    return flows.daily_flows(load_valid_legs(InputTables(spark, data_dir)))


def daily_flows_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flows without double counting from duplicates, unnormalized entries or intra-bridge transfers.

    The columns match ``daily_bridge_flows``, but ``tx_count`` counts distinct transactions. Comparing the
    two shows how much the stored metrics are inflated.
    """
    inputs = InputTables(spark, data_dir)
    return flows.compute_corrected_flows(
        inputs.transfers(), inputs.tokens(), inputs.address_book()
    )


def daily_flow_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the last complete day of transfers and return the flow table.

    The job first merges pending additions into the address book. It then upserts that day's rows into both
    flow tables and quarantines the day's rejected legs; all other stored rows are unchanged.
    """
    inputs = InputTables(spark, data_dir)
    stored_flows = inputs.flows()
    warehouse, date_range = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(
            spark,
            {
                ADDRESS_BOOK: inputs.address_book(),
                FLOWS_DAILY: stored_flows,
                FLOWS_DATA: stored_flows,
            },
        ),
        lambda: get_date_range(inputs.transfers()),
    )
    day = date_range[1] - timedelta(days=1) if date_range else None
    run_daily_flows(
        warehouse, inputs.transfers(), inputs.tokens(), inputs.book_additions(), day
    )
    return warehouse.read(FLOWS_DAILY)


def flow_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day with transfers and return the flow table with the action taken on each row.

    ``action`` is inserted or updated for recomputed keys, and kept for all others. The backfill checkpoints
    completed days, so an interrupted run can resume.
    """
    inputs = InputTables(spark, data_dir)
    warehouse, date_range = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(
            spark, {ADDRESS_BOOK: inputs.address_book(), FLOWS_DAILY: inputs.flows()}
        ),
        lambda: get_date_range(inputs.transfers()),
    )
    start_date, end_date = date_range or (yesterday(), yesterday())
    actions = run_backfill(
        warehouse,
        inputs.transfers(),
        inputs.tokens(),
        start_date,
        end_date,
        inputs.book_additions(),
    )
    return read_table_with_actions(warehouse, FLOWS_DAILY, actions)


def rejected_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs quarantined because their amount cannot be computed, with the rejection reason.

    ``reason`` is bad_value, bad_decimals or too_large (10^18 dollars or more). The raw ``value`` and
    ``decimals`` are retained for debugging.
    """
    inputs = InputTables(spark, data_dir)
    quarantine_table = Warehouse.sandbox(spark).table(REJECTED_LEGS)
    matched_legs = legs.match_legs(
        inputs.transfers(), inputs.tokens(), inputs.address_book()
    )
    quarantine_table.replace_partitions(
        materialize(legs.filter_rejected_legs(matched_legs))
    )
    return quarantine_table.read().drop("chain")


def late_transfer_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the flows affected by transfers that arrived after the morning run.

    Returns one row per day, bridge and token with a leg loaded at or after 07:55 the next morning, with the
    net flow and wallet count as of that run and as of now. These days need a backfill.
    """
    return flow_quality.restate_for_late_arrivals(
        load_valid_legs(InputTables(spark, data_dir))
    )


def run_time_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving data the daily job would miss at each candidate run hour.

    Returns one row per hour after midnight from 0 to 48, with the legs and volume that would not have
    arrived yet and the share of flow rows that would need restating.
    """
    return flow_quality.completeness_by_run_hour(
        load_valid_legs(InputTables(spark, data_dir))
    )


def book_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate historical flows with the pending additions merged into the address book.

    Returns one row per day, bridge and token that gains legs, with net flow, leg count and wallet count
    before and after. The previous values are null for rows that the additions create.
    """
    inputs = InputTables(spark, data_dir)
    return flow_quality.restate_for_book_additions(
        inputs.transfers(),
        inputs.tokens(),
        inputs.address_book(),
        inputs.book_additions(),
    )


def flow_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored flow table with recomputed flows over the date range of the transfers.

    Returns one row per day, bridge and token on either side. ``status`` is equal or differs, based on all
    five measures; missing if only recomputed; or leftover if only stored. No data is modified.
    """
    inputs = InputTables(spark, data_dir)
    date_range = get_date_range(inputs.transfers())
    stored_flows = (
        select_flows(inputs.flows(), CHAIN, *date_range)
        if date_range
        else inputs.flows().limit(0)
    )
    return flow_quality.reconcile(
        stored_flows, flows.daily_flows(load_valid_legs(inputs))
    )


def stablecoin_contract_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stablecoin symbol in the flows by token contract, including spoofed tokens.

    Returns one row per symbol and contract, with its leg count, wallet count, volume and share of the
    symbol's volume. ``rank`` orders a symbol's contracts by wallet count.
    """
    return flow_quality.compute_contract_shares(
        load_valid_legs(InputTables(spark, data_dir))
    )


def imitation_token_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate flows using only the trusted contracts for each symbol.

    Trusted contracts come from ``trusted_tokens``; unlisted symbols fall back to their most widely used
    contract. Returns one row per day, bridge and token with a leg in an untrusted contract, with net flow
    and wallet count both as reported and excluding those legs.
    """
    inputs = InputTables(spark, data_dir)
    valid_legs = load_valid_legs(inputs)
    trusted_contracts = materialize(
        flow_quality.resolve_trusted_contracts(inputs.trusted_tokens(), valid_legs)
    )
    return flow_quality.restate_without_untrusted_contracts(
        valid_legs, trusted_contracts
    )


def address_book_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending additions into the address book and return it with the inserted rows flagged.

    Each addition is lowercased, then inserted unless an entry matches its chain, bridge and address exactly.
    Existing entries keep their notes, formatting and duplicates.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, {ADDRESS_BOOK: inputs.address_book()})
    inserted_entries = update_address_book(warehouse, inputs.book_additions())
    inserted_keys = inserted_entries.select(
        *address_book.BOOK_KEY, lit(True).alias("inserted")
    ).distinct()
    return (
        warehouse.read(ADDRESS_BOOK)
        .join(inserted_keys, address_book.BOOK_KEY, "left")
        .fillna(False, "inserted")
    )


def address_book_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit address book formatting, duplicates and activity to find addresses that the flow job miscounts.

    An address that has ``transfers`` but is not ``matchable`` is missing from the flows; one with multiple
    ``book_rows`` is counted multiple times; one without transfers may be obsolete or mistyped.
    """
    inputs = InputTables(spark, data_dir)
    return address_book.audit_address_book(inputs.address_book(), inputs.transfers())


def unlisted_bridge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses that send and receive stablecoins but are not in the address book.

    Addresses are ranked by the minimum of their distinct sender and receiver counts, because a bridge has
    many of both.
    """
    inputs = InputTables(spark, data_dir)
    return address_book.find_unlisted_candidates(
        inputs.transfers(), inputs.tokens(), inputs.address_book()
    )
