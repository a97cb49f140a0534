"""Tests for legs, daily flows and the jobs that write them, using hand-computed expected values."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.rows import (
    B0,
    B1,
    B2,
    B3,
    ADDRESS_BOOK_ROWS,
    DAI,
    TOKENS,
    USDC,
    USDE,
    USDT,
    W1,
    W2,
    W3,
    WETH,
    address,
    august_date,
    make_flow,
    make_leg_inputs,
    get_physical_plan,
    uppercase_hex,
    make_transfer,
    utc,
    values,
)
from tidegauge import schemas
from tidegauge.functions.days import local_midnight, yesterday
from tidegauge.jobs import flows as flow_jobs
from tidegauge.jobs.ingest import ingest_transfers
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.operators import address_book, flow_quality
from tidegauge.operators.flows import (
    compute_corrected_flows,
    daily_flows,
    compute_flows_and_rejects,
)
from tidegauge.operators.legs import (
    extract_bridge_legs,
    match_legs,
    filter_rejected_legs,
)
from tidegauge.operators.transfers import filter_by_date_range
from tidegauge.settings import Scope
from tidegauge.sources import sizing
from tidegauge.sources.inputs import InputTables, literal_rows
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import Table
from tidegauge.sources.warehouse import (
    ADDRESS_BOOK,
    BAD_TRANSFERS,
    FLOWS_DAILY,
    FLOWS_DATA,
    REJECTED_LEGS,
    TRANSFERS,
)

ONE_DAY_TRANSFERS = [
    make_transfer(W1, B0, 100, at="08-28 15:00:00"),
    make_transfer(B0, W2, 40, at="08-29 14:59:59"),
    make_transfer(W1, B0, 999, at="08-29 15:00:00"),
    make_transfer(W1, B0, 999, at="08-28 14:59:59"),
    make_transfer(uppercase_hex(W1), uppercase_hex(B1), 10),
    make_transfer(B0, B1, 5),
    make_transfer(B0, B2, 7, DAI),
    make_transfer(B3, B3, 3, USDT),
    make_transfer(W1, B0, 1, WETH),
    make_transfer(W1, W2, 1),
    make_transfer(W1, B0, 1, address(0xDEAD)),
    make_transfer(W3, B2, 2.5, USDE),
    make_transfer(None, B2, None, USDE),
]
ONE_DAY_FLOWS = [
    make_flow(29, "across", "DAI", 7, 0),
    make_flow(29, "across", "USDE", 2.5, 0, 2, 1),
    make_flow(29, "cbridge", "USDT", 3, 3),
    make_flow(29, "stargate", "DAI", 0, 7),
    make_flow(29, "stargate", "USDC", 115, 45, 5, 4),
]


def test_daily_flows_handles_all_transfer_types(spark):
    transfers, tokens, book = make_leg_inputs(spark, ONE_DAY_TRANSFERS)
    assert (
        values(
            daily_flows(
                extract_bridge_legs(
                    filter_by_date_range(transfers, august_date(29), august_date(29)),
                    tokens,
                    book,
                )
            )
        )
        == ONE_DAY_FLOWS
    )


def test_amount_is_null_only_when_all_leg_contributions_are_null(spark):
    legs = extract_bridge_legs(
        *make_leg_inputs(
            spark,
            [
                make_transfer(W1, B2, None),
                make_transfer(W1, B3, None),
                make_transfer(B3, W1, None),
            ],
        )
    )
    assert values(daily_flows(legs)) == [
        make_flow(29, "across", "USDC", None, 0),
        make_flow(29, "cbridge", "USDC", 0, 0, 2, 1),
    ]


def test_scope_sets_chain_time_zone_and_tokens(spark):
    spoofed_token = address(0xBAD)
    transfers = [
        make_transfer(W1, B0, 1, at="08-28 16:00"),
        make_transfer(W1, B0, "5", spoofed_token),
        make_transfer(W1, B0, 2, DAI),
    ]
    inputs = make_leg_inputs(
        spark,
        transfers,
        [*TOKENS, (spoofed_token, "USDC", None, "0")],
        [("base", None, B0, None), *ADDRESS_BOOK_ROWS],
    )
    scope = Scope(
        "base", "UTC", symbols=("usdc",), trusted_tokens=(uppercase_hex(USDC), DAI)
    )
    assert values(daily_flows(extract_bridge_legs(*inputs, scope))) == [
        make_flow(28, "unknown", "USDC", 1, 0, chain="base")
    ]


def test_each_matched_leg_is_either_counted_or_rejected(spark):
    cases = [
        ("12\n", "6", "bad_value"),
        ("", "six", "bad_value"),
        ("１２", "6", "bad_value"),
        (None, "256", "bad_decimals"),
        ("1", "+6", "bad_decimals"),
        ("1", "9" * 30, "bad_decimals"),
        ("1" + "0" * 18, "0", "too_large"),
        ("9" * 27 + "5", "10", "too_large"),
        ("9" * 27 + "4", "10", None),
        ("0" * 99 + "1", "0" * 30, None),
        ("9" * 78, "255", None),
        ("9" * 78, None, None),
    ]
    tokens = [
        (address(n), "USDC", None, decimals) for n, (_, decimals, _) in enumerate(cases)
    ]
    transfers = [
        make_transfer(W1, B0, value, address(n))
        for n, (value, _, _) in enumerate(cases)
    ] * 2
    legs = match_legs(*make_leg_inputs(spark, transfers, tokens))
    flows, rejects = compute_flows_and_rejects(legs, ScratchFolder(spark))
    assert values(rejects) == values(filter_rejected_legs(legs))
    assert set(values(rejects, "value", "decimals", "reason")) == {
        case for case in cases if case[2]
    }
    assert values(flows, "in_amount_usd", "tx_count") == [
        (Decimal("2000000000000000001.999999998"), 8)
    ]


def test_corrected_flows_exclude_duplicates_and_internal_transfers(spark):
    deposit = make_transfer(W1, B0, 10, tx=1)
    transfers = [
        deposit,
        make_transfer(uppercase_hex(W1), B0, 10, tx=1, loaded="08-30 00:00"),
        make_transfer(W1, B0, 10, tx=1, log_index=1),
        make_transfer(B0, B1, 500),
        make_transfer(B0, B0, 500),
    ]
    book = [("Ethereum", "StarGate", uppercase_hex(B0), None), *ADDRESS_BOOK_ROWS]
    corrected = compute_corrected_flows(
        *make_leg_inputs(spark, transfers, TOKENS * 2, book)
    )
    assert values(corrected) == [make_flow(29, "stargate", "USDC", 20, 0)]


def test_leg_loaded_at_or_after_run_start_is_late(spark):
    transfers = [
        make_transfer(W1, B0, 10, loaded="08-29 22:54:59.999999"),
        make_transfer(B0, W2, 4, loaded="08-29 22:55"),
    ]
    restated = flow_quality.restate_for_late_arrivals(
        extract_bridge_legs(*make_leg_inputs(spark, transfers))
    )
    assert values(restated) == [
        (august_date(29), "stargate", "USDC", 1, 10, 6, 1, 2, utc("08-29 22:55"))
    ]


def test_reconciliation_uses_null_safe_equality(spark):
    stored = [
        make_flow(1, "a", "X", None, 0),
        make_flow(1, "b", "X", 1, 0),
        make_flow(1, "c", "X", 1, 0),
    ]
    computed = [
        make_flow(1, "a", "X", None, 0),
        make_flow(1, "b", "X", 1, 0, wallets=2),
        make_flow(1, "d", "X", 1, 0),
    ]
    reconciled = flow_quality.reconcile(
        *(literal_rows(spark, schemas.FLOWS, rows) for rows in (stored, computed))
    )
    assert dict(values(reconciled, "bridge", "status")) == {
        "a": "equal",
        "b": "differs",
        "c": "leftover",
        "d": "missing",
    }


def test_flow_plan_pushes_down_date_filter_and_shuffles_only_for_aggregation(
    spark, data_root
):
    inputs = InputTables(spark, data_root / "sf0.001")
    transfers = filter_by_date_range(inputs.transfers(), august_date(1), august_date(1))
    plan = get_physical_plan(
        daily_flows(
            extract_bridge_legs(transfers, inputs.tokens(), inputs.address_book())
        )
    )
    assert (
        "GreaterThanOrEqual(block_timestamp" in plan and "transaction_hash" not in plan
    )
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 2)
    assert "NestedLoop" not in plan and "Python" not in plan


def test_lookups_too_large_to_broadcast_use_shuffle_join_with_same_result(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "fits_broadcast", lambda rows, limit: False)
    flows = daily_flows(
        extract_bridge_legs(*make_leg_inputs(spark, ONE_DAY_TRANSFERS))
    ).filter(col("day") == august_date(29))
    assert (
        "Broadcast" not in get_physical_plan(flows) and values(flows) == ONE_DAY_FLOWS
    )


def test_address_book_seeding_is_idempotent_and_preserves_notes(spark, warehouse):
    book_table = warehouse.table(ADDRESS_BOOK)
    book_table.append(
        literal_rows(
            spark, schemas.ADDRESS_BOOK, [(*address_book.SEED_ENTRIES[0][:3], "manual")]
        )
    )
    inserted_counts = [
        flow_jobs.update_address_book(
            warehouse, address_book.create_seed_entries(spark)
        ).count()
        for _ in range(2)
    ]
    assert inserted_counts == [3, 0]
    assert values(book_table.read(), "notes") == [
        ("manual",),
        ("seed",),
        ("seed",),
        ("seed",),
    ]


def test_daily_job_rerun_completes_both_tables_after_failure(
    spark, warehouse, monkeypatch
):
    transfers, tokens, book = make_leg_inputs(
        spark, [*ONE_DAY_TRANSFERS, make_transfer(W1, B0, "oops")]
    )
    original_upsert = Table.upsert

    def fail_on_flows_data(table, rows):
        if table.spec == FLOWS_DATA:
            raise ConnectionError
        original_upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "upsert", fail_on_flows_data)
        flow_jobs.run_daily_flows(warehouse, transfers, tokens, book, august_date(29))
    flow_jobs.run_daily_flows(warehouse, transfers, tokens, book, august_date(29))

    assert (
        values(warehouse.read(FLOWS_DAILY))
        == values(warehouse.read(FLOWS_DATA))
        == ONE_DAY_FLOWS
    )
    assert values(warehouse.read(REJECTED_LEGS), "value", "reason") == [
        ("oops", "bad_value")
    ]
    assert warehouse.read(ADDRESS_BOOK).count() == len(ADDRESS_BOOK_ROWS)


def test_recomputing_day_with_corrected_decimals_clears_its_rejected_legs(
    spark, warehouse
):
    transfer_rows = [make_transfer(W1, B0, 5, at=f"08-{day}") for day in (28, 29)]
    transfers, tokens, book = make_leg_inputs(spark, transfer_rows)
    for day, decimals in ((28, "six"), (29, "six"), (29, "6")):
        flow_jobs.run_daily_flows(
            warehouse, transfers, tokens.replace("6", decimals), book, august_date(day)
        )
    assert values(warehouse.read(REJECTED_LEGS), "day", "reason") == [
        (august_date(28), "bad_decimals")
    ]
    assert values(warehouse.read(FLOWS_DAILY)) == [
        make_flow(29, "stargate", "USDC", 5, 0)
    ]

    flow_jobs.run_daily_flows(warehouse, transfers, tokens, book, august_date(28))
    assert warehouse.read(REJECTED_LEGS).isEmpty()


def test_spoofed_token_with_more_volume_but_fewer_wallets_is_untrusted(spark):
    spoofed_token = address(0xF)
    transfers = [
        make_transfer(W1, B0, 3),
        make_transfer(B0, W2, 1),
        make_transfer(W3, B0, 10**6, spoofed_token),
    ]
    legs = extract_bridge_legs(
        *make_leg_inputs(
            spark, transfers, [*TOKENS, (spoofed_token, "usdc", None, "0")]
        )
    )
    restated = flow_quality.restate_without_untrusted_contracts(
        legs, flow_quality.get_most_used_contracts(legs)
    )
    assert values(restated) == [
        (august_date(29), "stargate", "USDC", 1, 10**6 + 2, 2, 3, 2)
    ]


def test_daily_job_defaults_to_yesterday_in_tokyo(spark, warehouse):
    transfers, tokens, book = make_leg_inputs(spark, [make_transfer(W1, B0, 1)])
    noon_timestamps = [
        local_midnight(yesterday()) + timedelta(days=offset, hours=12)
        for offset in (-1, 0, 1)
    ]
    transfers = transfers.withColumn("block_timestamp", explode(lit(noon_timestamps)))
    yesterday_at_start = yesterday()
    flow_jobs.run_daily_flows(warehouse, transfers, tokens, book)
    assert values(warehouse.read(FLOWS_DAILY), "day") in (
        [(yesterday_at_start,)],
        [(yesterday(),)],
    )


def test_restarted_backfill_reprocesses_only_incomplete_days(
    spark, warehouse, monkeypatch
):
    stored = [
        make_flow(21, "stargate", "USDC", 9, 9),
        make_flow(22, "quiet", "USDC", 9, 9),
    ]
    warehouse.table(FLOWS_DAILY).append(literal_rows(spark, schemas.FLOWS, stored))
    original_mark = ProgressTracker.mark

    def backfill(amount):
        transfers, tokens, book = make_leg_inputs(
            spark,
            [make_transfer(W1, B0, amount, at=f"08-{day}") for day in (20, 21, 22)],
        )
        return flow_jobs.run_backfill(
            warehouse,
            transfers,
            tokens,
            august_date(20),
            august_date(22),
            book,
            days_per_step=2,
        )

    def fail_before_marking_last_day(tracker, *days):
        if august_date(22) in days:
            raise ConnectionError
        original_mark(tracker, *days)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProgressTracker, "mark", fail_before_marking_last_day)
        backfill(amount=1)
    actions = backfill(amount=2)

    assert values(actions, "day", "action") == [
        (august_date(20), "inserted"),
        (august_date(21), "updated"),
        (august_date(22), "inserted"),
    ]
    assert [row[4] for row in values(warehouse.read(FLOWS_DAILY))] == [1, 1, 9, 2]


def test_ingest_deduplicates_valid_rows_keeping_earliest_load_time(
    spark, warehouse, tmp_path
):
    def make_line(**overrides):
        row = dict(
            transaction_hash="0x1",
            log_index=0,
            block_number=1,
            token_address=USDC,
            from_address=W1,
        )
        row |= dict(
            to_address=B0,
            value=int("7" * 78),
            block_timestamp="2025-08-29T00:00:00.000001Z",
        )
        return json.dumps(row | {"loaded_at": "2025-08-29T02:00:00Z"} | overrides)

    def ingest(filename, *lines):
        (tmp_path / filename).write_text("\n".join(lines))
        return values(ingest_transfers(warehouse, str(tmp_path / filename)))

    # The last four lines are deliberately malformed.
    lines = [
        make_line(),
        make_line(loaded_at="2025-08-29T03:00:00Z"),
        make_line(value=None, from_address=None),
    ]
    lines += [
        make_line(value=""),
        make_line(to_address=B0 + "\n"),
        make_line(log_index=None),
        '{"transaction_hash": "0x',
    ]
    assert ingest("first", *lines) == [(august_date(29), 6, 3, 1, 2)]
    assert ingest("again", *lines) == [(august_date(29), 6, 3, 3, 0)]
    assert ingest(
        "overlap", make_line(loaded_at="2025-08-29T01:00:00Z"), make_line(value=8)
    ) == [(august_date(29), 2, 0, 1, 1)]

    stored = warehouse.read(TRANSFERS)
    expected = [
        (None, utc("08-29 02:00")),
        ("7" * 78, utc("08-29 01:00")),
        ("8", utc("08-29 02:00")),
    ]
    assert values(stored, "value", "loaded_at") == expected
    reasons = values(warehouse.read(BAD_TRANSFERS), "reason")
    assert reasons == [
        ("bad_address",),
        ("bad_value",),
        ("missing_field",),
        ("unreadable",),
    ]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        filter_by_date_range(stored, august_date(29), august_date(29))
    )
