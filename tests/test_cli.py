"""End-to-end CLI tests covering the daily workflow on the smallest sample dataset."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.rows import make_briefing, values
from tidegauge import schemas
from tidegauge.cli import main
from tidegauge.jobs.proofs import read_proofs
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.warehouse import (
    BRIEFINGS,
    FLOWS_DAILY,
    FLOWS_DATA,
    OUTBOX,
    PUBLISH_CALLS,
    REGISTRY_STATE,
)
from tidegauge.streaming.alerts import read_active_alerts
from tidegauge.streaming.landing import LANDED_TRANSFERS

DAY = "2025-04-30"


@pytest.fixture
def run(spark, data_root, warehouse):
    path_args = [
        "--inputs",
        str(data_root / "sf0.001"),
        "--warehouse",
        warehouse.folder.path,
    ]
    return lambda *args: main([*map(str, args), *path_args], spark)


@pytest.fixture
def feed_of(data_root, tmp_path):
    def create_feed_dir(table: str) -> Path:
        (tmp_path / table).mkdir()
        return shutil.copyfile(
            data_root / "sf0.001" / f"{table}.parquet",
            tmp_path / table / "first.parquet",
        ).parent

    return create_feed_dir


def test_end_to_end_from_ingest_to_publish_call(
    spark, data_root, tmp_path, warehouse, run
):
    spark.read.parquet(
        str(data_root / "sf0.001" / "token_transfers.parquet")
    ).write.json(str(tmp_path / "export"))
    run("init", "--from-inputs")
    run("ingest", tmp_path / "export")
    run("daily-flows", "--day", DAY, "--ingested")
    run("backfill", "--first", "2025-04-28", "--last", "2025-04-29")
    run(
        "brief",
        "--day",
        DAY,
        "--own-scores",
        "--model",
        "tidegauge.operators.generation:HEADLINE_MODEL",
    )
    run("attest", "--day", DAY, "--first-nonce", 7)

    assert warehouse.read(FLOWS_DAILY).exceptAll(warehouse.read(FLOWS_DATA)).isEmpty()
    assert f"on ethereum for {DAY}" in warehouse.read(OUTBOX).first().message
    assert warehouse.read(PUBLISH_CALLS).filter("nonce = 7").first().day == DAY


def test_attest_dry_run_outputs_all_calls_for_selected_chain(
    spark, tmp_path, warehouse, run
):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(80)]
    briefing_rows = [
        (day, *make_briefing(1, "text", chain)[1:])
        for day in days
        for chain in ("base", "ethereum")
    ]
    warehouse.table(BRIEFINGS).append(
        literal_rows(spark, schemas.BRIEFINGS, briefing_rows)
    )
    attest_args = "attest", "--chain", "base", "--first", days[0], "--last", days[-1]
    run(*attest_args, "--dry-run", "--output", tmp_path / "calls")
    run(*attest_args)
    run("sql", "SELECT * FROM publish_calls", "--output", tmp_path / "queue")
    dry_run_calls, queued_calls = (
        spark.read.parquet(str(tmp_path / name)) for name in ("calls", "queue")
    )
    assert (
        values(dry_run_calls) == values(queued_calls)
        and values(dry_run_calls, "chain") == [("base",)] * 80
    )
    assert values(dry_run_calls, "nonce")[0] > (0,)


def test_decode_returns_exit_code_1_for_transaction_without_proof(
    warehouse, run, capsys
):
    run("mirror-registry")
    published_tx_hash = (
        warehouse.read(REGISTRY_STATE).filter("position = 0").first().tx_hash
    )
    assert (run("decode", published_tx_hash), run("decode", "abc")) == (0, 1)
    assert "no_receipt" in capsys.readouterr().out
    assert read_proofs(warehouse).count() == 1


def test_new_warehouse_is_seeded_and_supports_streaming_ingest(
    warehouse, run, feed_of, capsys
):
    run("init")
    run("stream", "landing", "--feed", feed_of("token_transfers"))
    run("compact", "landed_transfers", DAY)
    run("sql", "SELECT concat(count(*), ' seeds') FROM address_book")
    assert "4 seeds" in capsys.readouterr().out
    assert not warehouse.table(LANDED_TRANSFERS).is_empty()


def test_streaming_and_batch_requests_produce_same_briefings(warehouse, run, feed_of):
    run("init", "--from-inputs")
    options = (
        "--model",
        "tidegauge.operators.generation:HEADLINE_MODEL",
        "--send-on-fallback",
    )
    run("stream", "briefings", "--feed", feed_of("briefing_requests"), *options)
    streamed = values(warehouse.read(OUTBOX))
    run("brief", "--requested", *options)
    assert streamed and values(warehouse.read(OUTBOX)) == streamed


def test_catch_up_after_run_all_queues_one_publish_call_per_day(warehouse, run):
    run("daily-flows", "--day", DAY)
    run("run-all", "--run-id", "first/night")
    run("catch-up")
    assert (
        warehouse.read(PUBLISH_CALLS).count()
        == warehouse.read(FLOWS_DAILY).select("day").distinct().count()
        > 0
    )


def test_run_without_late_transfers_needs_no_repair_and_can_be_revised(
    spark, tmp_path, warehouse, run
):
    run("init", "--from-inputs")
    with pytest.raises(SystemExit, match="no run named"):
        run("repair", "--run-id", "night", "--repair-id", "noon")
    run("run-all", "--run-id", "night")
    run(
        "repair",
        "--run-id",
        "night",
        "--repair-id",
        "noon",
        "--output",
        tmp_path / "days",
    )
    assert {
        row.action for row in spark.read.parquet(str(tmp_path / "days")).collect()
    } == {"keep"}
    run("revise", "--output", tmp_path / "revisions")
    assert (
        not spark.read.parquet(str(tmp_path / "revisions"))
        .filter("message IS NOT NULL")
        .isEmpty()
    )


def test_flow_alerts_stream_raises_alerts(warehouse, run, feed_of):
    run("init", "--from-inputs")
    run(
        "stream",
        "flow-alerts",
        "--feed",
        feed_of("token_transfers"),
        "--keep-replaced",
        0,
    )
    assert not read_active_alerts(warehouse).isEmpty()


def test_query_command_lists_describes_and_exports_queries(
    spark, tmp_path, run, capsys
):
    run("query")
    assert "daily_bridge_flows: Inflow" in capsys.readouterr().out
    run("query", "rejected_transfers", "--describe")
    assert "bad_decimals" in capsys.readouterr().out
    run("query", "bridge_evidence", "--output", tmp_path / "evidence")
    assert "rank" in spark.read.parquet(str(tmp_path / "evidence")).columns


def test_brief_exits_without_writing_when_flow_table_is_missing(warehouse, run):
    with pytest.raises(SystemExit, match="has no table flows_daily"):
        run("brief", "--day", DAY)
    assert not warehouse.folder.exists()


def test_missing_warehouse_option_is_reported(spark):
    with pytest.raises(SystemExit, match="--warehouse is required"):
        main(["attest"], spark)
