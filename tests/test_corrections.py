"""Tests for revisions, repairs and the grounding audit. Briefings and model replies are synthetic."""

import json
from pathlib import Path

import pytest

from tests.rows import (
    B0,
    W1,
    WEEK_OF_FLOWS,
    august_date,
    make_briefing,
    make_flow,
    make_leg_inputs,
    make_reply,
    make_request,
    make_transfer,
    values,
)
from tidegauge import schemas
from tidegauge.jobs import repair, revisions
from tidegauge.jobs.sequence import run_sequence
from tidegauge.operators.grounding import audit_grounding
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.warehouse import BRIEFINGS, INVALID_REQUESTS, REJECTED_LEGS


def stop(*arguments):
    raise ConnectionError


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_revisions_increment_across_runs_resume_after_failure_and_are_immutable(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.table(BRIEFINGS).append(
        literal_rows(spark, schemas.BRIEFINGS, [make_briefing(29, "First")])
    )
    request_rows = [
        make_request(request_id, "2025-08-29") for request_id in (1, 2, 3, 4)
    ] + [make_request(5, "soon")]
    reply_rows = [
        make_reply(1, "First"),
        make_reply(2, None, error="quota"),
        make_reply(3, "Second"),
        make_reply(4, " Second "),
    ]

    def run(requests, replies):
        return revisions.run_revisions(
            warehouse,
            literal_rows(spark, schemas.BRIEFING_REQUESTS, requests),
            literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS),
            replies=literal_rows(spark, schemas.MODEL_REPLIES, replies),
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(revisions, "messages", stop)
        run(request_rows[:3], reply_rows)
    revisions_df = run(request_rows, reply_rows)
    expected = [
        (1, False, "First"),
        (2, True, None),
        (3, True, "Second"),
        (4, False, "Second"),
    ]
    assert values(revisions_df, "revision", "changed", "message") == expected
    ((text, snapshot),) = values(
        warehouse.read(BRIEFINGS), "summary_text", "source_rows_json"
    )
    assert text == "Second" and len(json.loads(snapshot)) == 4
    assert values(warehouse.read(INVALID_REQUESTS), "request_id") == [(5,)]

    files_before = list_parquet_files(tmp_path)
    assert (
        values(run(request_rows, [make_reply(2, "Too late")])) == values(revisions_df)
        and list_parquet_files(tmp_path) == files_before
    )


def test_repair_resumes_after_failure_and_republishes_affected_days_without_late_legs(
    spark, warehouse, tmp_path, monkeypatch
):
    on_time_transfers = [
        make_transfer(W1, B0, amount, at=f"08-{day}")
        for day, amount in enumerate([1, 2, 3, 4, 5, 6, 7, 900], 10)
    ]
    late_day_amounts = [("08-09", 1), ("08-11", "many"), ("08-12", 800)]
    late_transfers = [
        make_transfer(W1, B0, amount, at=day, loaded="08-25")
        for day, amount in late_day_amounts
    ]
    inputs = make_leg_inputs(spark, on_time_transfers + late_transfers)
    with pytest.raises(repair.NothingToRepairError):
        repair.repair_sequence(warehouse, *inputs, "night", "noon")
    run_sequence(warehouse, *make_leg_inputs(spark, on_time_transfers), "night")
    unaffected_files = list_parquet_files(
        tmp_path / "warehouse/flows_daily/day=2025-08-11"
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(repair, "attest", stop)
        repair.repair_sequence(warehouse, *inputs, "night", "noon")
    briefing_files = list_parquet_files(tmp_path / "warehouse/daily_briefings")
    repaired = repair.repair_sequence(warehouse, *inputs, "night", "noon")
    daily_actions = values(repaired, "day", "late_legs", "old_route", "action")
    assert len(daily_actions) == 9 and [
        row for row in daily_actions if row[-1] != "keep"
    ] == [
        (august_date(9), 1, None, "publish"),
        (august_date(12), 1, "contrast", "republish"),
        (august_date(17), 0, "anomaly", "republish"),
    ]
    assert values(warehouse.read(REJECTED_LEGS), "value") == [("many",)]
    assert (
        unaffected_files
        and unaffected_files <= list_parquet_files(tmp_path)
        and list_parquet_files(tmp_path / "warehouse/daily_briefings") == briefing_files
    )


def test_grounding_audit_matches_bridge_names_as_literal_whole_words(spark):
    bridge_names = ["Hop", "hop-2", "a.b", "桥", " x", "c\\", "", "absent"]
    flows = literal_rows(
        spark, schemas.FLOWS, [make_flow(1, name, "DAI", 1, 0) for name in bridge_names]
    )
    evidence = [
        {"bridge": "HOP", "token_symbol": "DAI"},
        {"bridge": "桥", "token_symbol": "DAI", "level": "_CHAIN"},
    ]
    briefing_rows = [
        make_briefing(
            1, "HOP-2,\u3000大桥 and hop  x c\\", rows_json=json.dumps(evidence)
        ),
        make_briefing(2, "shop hops aXb a桥 hop-22", rows_json="[{"),
        make_briefing(3, None),
    ]
    audit = audit_grounding(
        literal_rows(spark, schemas.BRIEFINGS, briefing_rows), flows, min_words=6
    )
    assert values(audit.drop("chain")) == [
        (august_date(1), 6, True, 5, True, [" x", "c\\", "hop-2", "桥"]),
        (august_date(2), 5, False, 1, False, ["hop"]),
        (august_date(3), 0, False, 0, True, []),
    ]
