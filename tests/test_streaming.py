"""Tests for the streaming jobs: late and duplicate rows, restarts, and replayed micro-batches."""

import random
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.plain_keccak import keccak256
from tests.rows import (
    B0,
    B2,
    W1,
    W2,
    address,
    august_date,
    make_briefing,
    digest,
    encode_event_data,
    make_flow,
    make_leg_inputs,
    make_log,
    get_physical_plan,
    make_receipt,
    make_reply,
    make_request,
    uppercase_hex,
    make_transfer,
    utc,
    values,
)
from tidegauge import schemas
from tidegauge.jobs.registry import rebuild_state
from tidegauge.sources import sizing, tables
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import materialize
from tidegauge.sources.warehouse import (
    FLOWS_DAILY,
    INVALID_REQUESTS,
    OUTBOX,
    REGISTRY_STATE,
    UNDECODABLE_EVENTS,
    Warehouse,
)
from tidegauge.streaming import (
    alerts,
    briefings,
    bursts,
    flows,
    landing,
    memory,
    registry,
    requests,
)
from tidegauge.streaming.runner import StreamConfig, read_file_stream

PACE = StreamConfig(partitions=2)


class Feed:
    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.schema = schema

    def deliver(self, *rows: tuple) -> None:
        literal_rows(self.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def stream(self) -> DataFrame:
        return read_file_stream(self.spark, self.path, self.schema)


def process_available_input(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    *inputs: DataFrame,
    twice=False,
) -> None:
    """Run a streaming job on all available input; ``twice`` replays the last batch to simulate a crash before its commit."""
    start_query(warehouse, *inputs, pace=PACE).awaitTermination()
    if twice:
        commits = Path(warehouse.folder.path).glob("checkpoints/*/commits/[0-9]*")
        last_commit = max(commits, key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        start_query(warehouse, *inputs, pace=PACE).awaitTermination()


@pytest.fixture(autouse=True)
def long_history(monkeypatch):
    """Treat stored data as much larger than a micro-batch, as it would be in a long-running stream."""
    monkeypatch.setattr(sizing, "_WORTH_NARROWING_RATIO", 0)
    monkeypatch.setattr(sizing, "_WORTH_NARROWING_BYTES", 0)


@pytest.fixture
def transfers(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "transfers", schemas.TRANSFERS)


@pytest.fixture
def leg_sources(spark, transfers) -> tuple[DataFrame, ...]:
    return transfers.stream(), *make_leg_inputs(spark, [])[1:]


@pytest.fixture
def receipts(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "receipts", schemas.RECEIPTS)


def test_live_flows_include_late_rows_and_count_distinct_wallets(
    warehouse, transfers, leg_sources
):
    transfers.deliver(
        make_transfer(W1, B0, 10, at="08-01"),
        make_transfer(W1, B2, 1, at="08-01"),
        make_transfer(W1, B0, 5),
    )
    process_available_input(warehouse, flows.start_live_flows, *leg_sources)
    transfers.deliver(
        make_transfer(B0, uppercase_hex(W1), 4, at="08-01", loaded="08-31"),
        *[make_transfer(W2, B0, "x")] * 2,
    )
    process_available_input(warehouse, flows.start_live_flows, *leg_sources, twice=True)

    assert values(warehouse.read(FLOWS_DAILY)) == [
        make_flow(1, "across", "USDC", 1, 0),
        make_flow(1, "stargate", "USDC", 10, 4, 2, 1),
        make_flow(29, "stargate", "USDC", 5, 0),
    ]
    assert values(warehouse.read(flows.LIVE_REJECTS), "reason") == [("bad_value",)] * 2


def test_day_is_emitted_on_close_and_never_updated(warehouse, transfers, leg_sources):
    closed_table = warehouse.table(flows.CLOSED_FLOWS)
    transfers.deliver(
        make_transfer(W1, B0, 1, at="08-28"),
        make_transfer(W1, B0, 2, at="08-28", loaded="08-28 22:54:59"),
    )
    process_available_input(warehouse, flows.start_closed_days, *leg_sources)
    assert closed_table.is_empty()

    # Non-bridge transfers also advance the watermark.
    transfers.deliver(
        make_transfer(W2, B0, 4, at="08-28", loaded="08-28 22:54:59.9"),
        make_transfer(W1, W2, 1, at="08-28 22:55"),
    )
    process_available_input(
        warehouse, flows.start_closed_days, *leg_sources, twice=True
    )
    first_day = make_flow(28, "stargate", "USDC", 7, 0, 3, 2)
    assert values(closed_table.read()) == [first_day]

    late = make_transfer(W1, B0, 8, at="08-28", loaded="08-28 22:55")
    out_of_order = make_transfer(W1, B2, 16, at="08-28")
    transfers.deliver(late, out_of_order, make_transfer(W1, B0, 32))
    process_available_input(warehouse, flows.start_closed_days, *leg_sources)
    for _ in range(2):
        flows.close_open_days(warehouse)
    assert values(closed_table.read()) == [
        first_day,
        make_flow(29, "stargate", "USDC", 32, 0),
    ]
    assert values(warehouse.read(flows.EXCLUDED_LEGS), "amount_usd", "reason") == [
        (8, "late"),
        (16, "late"),
    ]


def test_landing_deduplicates_transfers_within_and_across_batches(warehouse, transfers):
    transfers.deliver(*[make_transfer(None, B0, None, tx=1)] * 2)
    process_available_input(warehouse, landing.start_landing, transfers.stream())
    duplicate = make_transfer(None, uppercase_hex(B0), None, tx=1, loaded="12-31")
    transfers.deliver(duplicate, make_transfer(None, B0, None, tx=1, log_index=1))
    process_available_input(
        warehouse, landing.start_landing, transfers.stream(), twice=True
    )
    assert values(
        warehouse.read(landing.LANDED_TRANSFERS), "log_index", "to_address"
    ) == [(0, B0), (1, B0)]


def test_late_transfer_can_retract_alert(spark, warehouse, transfers, leg_sources):
    original_conf = spark.conf.getAll
    transfers.deliver(make_transfer(W1, B0, 1_000_000, at="08-29 01:00"))
    process_available_input(warehouse, alerts.start_flow_alerts, *leg_sources)
    assert alerts.read_active_alerts(warehouse).count() == 4

    transfers.deliver(
        make_transfer(B0, W2, 0.000001, at="08-29 00:44:59", loaded="12-31")
    )
    process_available_input(
        warehouse, alerts.start_flow_alerts, *leg_sources, twice=True
    )
    active_alerts = values(alerts.read_active_alerts(warehouse), "window_start", "legs")
    assert active_alerts == [(utc("08-29 00:45"), 1), (utc("08-29 01:00"), 1)]
    assert spark.conf.getAll == original_conf


def test_alert_window_spanning_midnight_includes_transfers_arriving_weeks_late(
    warehouse, transfers, leg_sources
):
    transfers.deliver(
        make_transfer(W1, B0, 600_000, at="08-02 00:20"),
        make_transfer(W1, B0, 1, at="08-29"),
    )
    process_available_input(warehouse, alerts.start_flow_alerts, *leg_sources)
    transfers.deliver(make_transfer(W1, B0, 400_000, at="08-01 23:40"))
    query = alerts.start_flow_alerts(warehouse, *leg_sources)
    query.awaitTermination()
    assert values(alerts.read_active_alerts(warehouse), "window_start", "legs") == [
        (utc("08-01 23:30"), 2)
    ]
    assert not query.lastProgress.stateOperators


def test_long_running_stream_compacts_files_and_expires_old_versions(
    spark, tmp_path, transfers, monkeypatch
):
    monkeypatch.setattr(tables, "_SPARE_FILES", 2)
    warehouse = Warehouse(spark, tmp_path / "long", keep_replaced=1)
    existing_flows = literal_rows(
        spark, schemas.FLOWS, [make_flow(29, "across", "DAI", 1, 0)]
    )
    Warehouse(spark, tmp_path / "long").table(FLOWS_DAILY).append(existing_flows)
    for i in range(6):
        transfers.deliver(make_transfer(W1, B0, 1), make_transfer(address(i), B0, 1))
    transfer_stream = read_file_stream(
        spark, transfers.path, schemas.TRANSFERS, files_per_batch=1
    )
    process_available_input(
        warehouse,
        flows.start_live_flows,
        transfer_stream,
        *make_leg_inputs(spark, [])[1:],
        twice=True,
    )

    assert values(warehouse.read(FLOWS_DAILY)) == [
        *values(existing_flows),
        make_flow(29, "stargate", "USDC", 12, 0, 12, 7),
    ]
    assert (
        warehouse.read(flows.SEEN_WALLETS).count(),
        warehouse.read(flows.RUNNING_SUMS).count(),
    ) == (7, 2)
    assert len(warehouse.read(flows.SEEN_WALLETS).inputFiles()) <= 2
    original_version, _ = sorted(
        (tmp_path / "long" / "flows_daily" / "_replaced").glob("*/*")
    )
    assert values(spark.read.parquet(str(original_version)), "bridge") == [("across",)]


@pytest.mark.parametrize("blocks", [[], [5, 17, 999, -1], list(range(0, 10_000, 77))])
def test_bucket_filter_covers_batch_and_is_pushed_down(spark, blocks):
    buckets = (
        literal_rows(spark, "id long", zip(blocks))
        .agg(memory.collect_buckets("id", 10))
        .first()[0]
    )
    filtered = materialize(spark.range(-50, 20_000)).filter(
        memory.build_bucket_filter("id", buckets, 10)
    )
    assert set(blocks) <= {
        block for (block,) in values(filtered)
    } and filtered.count() <= 77 * len(blocks)
    assert not blocks or "PushedFilters: [Or(" in get_physical_plan(filtered)


def test_bursts_are_independent_of_arrival_order(
    spark, warehouse, transfers, leg_sources
):
    rng, gap_hours = random.Random(6), 5
    wallet_hours = [(rng.choice([W1, W2]), rng.randrange(24 * 9)) for _ in range(110)]
    rows = [
        make_transfer(wallet, B0, 1, at=f"08-{10 + hour // 24} {hour % 24:02}:00")
        for wallet, hour in wallet_hours
    ]
    for batch_index in range(4):
        transfers.deliver(*rows[batch_index::4])
        process_available_input(
            warehouse,
            partial(bursts.start_bursts, max_gap_seconds=gap_hours * 3600),
            *leg_sources,
        )

    sessions = []
    for wallet, hour in sorted(wallet_hours):
        if (
            sessions
            and sessions[-1][0] == wallet
            and hour - sessions[-1][1][-1] <= gap_hours
        ):
            sessions[-1][1].append(hour)
        else:
            sessions.append((wallet, [hour]))
    expected = [
        (wallet, utc("08-10") + timedelta(hours=hours[0]), len(hours))
        for wallet, hours in sessions
        if len(hours) > 1
    ]
    assert (
        values(
            bursts.read_current_bursts(warehouse),
            "wallet",
            "started_at",
            "transactions",
        )
        == expected
    )


def test_late_leg_merges_bursts_across_midnight(warehouse, transfers, leg_sources):
    def make_transfers_at(*times):
        return [make_transfer(W1, B0, 1, at=f"08-28 {time}") for time in times]

    def collect_bursts():
        current = values(
            bursts.read_current_bursts(warehouse),
            "started_at",
            "ended_at",
            "transactions",
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", transactions)
            for start, end, transactions in current
        ]

    transfers.deliver(
        *make_transfers_at(
            "13:40", "14:10", "14:30", "15:30", "16:00", "17:00", "18:00:00.000001"
        )
    )
    process_available_input(warehouse, bursts.start_bursts, *leg_sources)
    assert collect_bursts() == [("13:40", "14:30", 3), ("15:30", "16:00", 2)]

    transfers.deliver(*make_transfers_at("15:00", "17:30"))
    process_available_input(warehouse, bursts.start_bursts, *leg_sources, twice=True)
    assert collect_bursts() == [("13:40", "16:00", 6), ("17:00", "17:30", 2)]


def test_out_of_order_request_does_not_overwrite_newer_briefing(
    spark, warehouse, tmp_path
):
    request_feed = Feed(spark, tmp_path / "requests", schemas.BRIEFING_REQUESTS)
    # Stub the model replies with synthetic text.
    replies = literal_rows(
        spark,
        schemas.MODEL_REPLIES,
        [make_reply(request_id, f"Text {request_id}") for request_id in range(1, 5)],
    )
    read_flows = partial(
        literal_rows, spark, schemas.FLOWS, [make_flow(29, "across", "DAI", 1, 0)]
    )
    start_query = partial(
        briefings.start_briefings, read_flows=read_flows, writer=replies
    )

    request_feed.deliver(make_request(2, "2025-08-28"), make_request(3, "2025-08-29"))
    process_available_input(warehouse, start_query, request_feed.stream())
    request_feed.deliver(
        make_request(1, "2025-08-28"),
        make_request(4, "2025-08-29"),
        make_request(5, "soon"),
    )
    process_available_input(warehouse, start_query, request_feed.stream(), twice=True)

    answered = values(
        briefings.read_answered_briefings(warehouse), "day", "summary_text", "row_count"
    )
    assert answered == [(august_date(28), "Text 2", 1), (august_date(29), "Text 4", 2)]
    assert values(warehouse.read(OUTBOX), "message") == [
        ("Text 2",),
        ("Text 3",),
        ("Text 4",),
    ]
    assert values(warehouse.read(INVALID_REQUESTS), "request_id") == [(5,)]


def test_requests_and_replies_are_joined_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    request_feed = Feed(spark, tmp_path / "requests", schemas.BRIEFING_REQUESTS)
    reply_feed = Feed(spark, tmp_path / "replies", schemas.MODEL_REPLIES)
    request_feed.deliver(make_request(1), make_request(2))
    reply_feed.deliver(
        make_reply(3, "\u3000", at="08-29 23:59:59.5"), make_reply(9, "nobody asked")
    )
    process_available_input(
        warehouse,
        requests.start_request_outcomes,
        request_feed.stream(),
        reply_feed.stream(),
    )
    assert (
        values(requests.request_outcomes(warehouse), "outcome") == [("no_reply",)] * 2
    )

    request_feed.deliver(make_request(3), make_request(4))
    reply_feed.deliver(
        *[make_reply(1, "text", at="09-30")] * 2, make_reply(4, "text", error="")
    )
    process_available_input(
        warehouse,
        requests.start_request_outcomes,
        request_feed.stream(),
        reply_feed.stream(),
        twice=True,
    )
    assert values(
        requests.request_outcomes(warehouse), "request_id", "outcome", "wait_seconds"
    ) == [
        (1, "ok", 31 * 86_400),
        (2, "no_reply", None),
        (3, "empty", -0.5),
        (4, "error", 5),
    ]


def test_out_of_order_event_does_not_overwrite_newer_digest(warehouse, receipts):
    newer_receipt = make_receipt(
        1, 9, [make_log(encode_event_data("d", "c", digest(9))), make_log(None)]
    )
    receipts.deliver(newer_receipt)
    process_available_input(warehouse, registry.start_registry_state, receipts.stream())
    receipts.deliver(
        newer_receipt,
        make_receipt(2, 3, [make_log(encode_event_data("d", "c", digest(3)))]),
    )
    process_available_input(
        warehouse, registry.start_registry_state, receipts.stream(), twice=True
    )
    assert values(warehouse.read(REGISTRY_STATE), "summary_hash", "publish_count") == [
        (digest(9), 2)
    ]
    assert values(warehouse.read(UNDECODABLE_EVENTS), "tx_hash", "position") == [
        (digest(1), 1)
    ]


def test_stream_updates_rebuilt_state_without_double_counting(
    spark, warehouse, receipts
):
    receipt_rows = [
        make_receipt(
            block,
            block,
            [make_log(encode_event_data("2025-08-01", "c", digest(block)))],
        )
        for block in range(1, 5)
    ]
    rebuild_state(warehouse, literal_rows(spark, schemas.RECEIPTS, receipt_rows[:2]))
    for batch in (receipt_rows[1::2], receipt_rows):
        receipts.deliver(*batch)
        process_available_input(
            warehouse, registry.start_registry_state, receipts.stream()
        )
    assert values(warehouse.read(REGISTRY_STATE), "summary_hash", "publish_count") == [
        (digest(4), 4)
    ]


def test_tampering_raises_one_alert_even_if_reverted(spark, warehouse, receipts):
    stored_briefings = literal_rows(
        spark, schemas.BRIEFINGS, [make_briefing(1, "text")]
    )
    forged_receipt = make_receipt(
        1,
        1,
        [
            make_log(encode_event_data("2025-08-02")),
            make_log(encode_event_data("2025-08-01")),
        ],
        sender=W1,
    )
    receipts.deliver(forged_receipt, forged_receipt)
    process_available_input(
        warehouse, registry.start_tamper_alerts, receipts.stream(), stored_briefings
    )
    receipts.deliver(
        forged_receipt,
        make_receipt(
            2,
            2,
            [make_log(encode_event_data("2025-08-01", summary_hash=keccak256("text")))],
        ),
    )
    process_available_input(
        warehouse,
        registry.start_tamper_alerts,
        receipts.stream(),
        stored_briefings,
        twice=True,
    )
    tamper_alerts = warehouse.read(registry.TAMPER_ALERTS)
    assert values(tamper_alerts, "tx_hash", "position", "by_stranger") == [
        (digest(1), 1, True)
    ]
