"""Tests for briefing requests, text generation, snapshots and jobs. Request bodies and model replies are synthetic."""

import json
import time
from dataclasses import replace
from uuid import uuid4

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
from tidegauge.jobs import sequence
from tidegauge.jobs.briefings import (
    compose_briefings,
    run_briefings,
    run_one_briefing,
    store_briefings,
)
from tidegauge.operators import requests, snapshots
from tidegauge.operators.generation import Prompts, TextModel
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.tables import Table
from tidegauge.sources.warehouse import (
    BRIEFINGS,
    FLOWS_DAILY,
    INVALID_REQUESTS,
    OUTBOX,
    Warehouse,
)

ACTION_LINE = "Action: keep watching major bridges/tokens; set threshold alerts for large addresses."


@pytest.fixture
def flows(spark):
    return literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS)


def make_anomalies(spark, *bridge_days):
    return literal_rows(
        spark,
        schemas.ANOMALIES,
        [(august_date(d), "ethereum", b, 4.0, 1.0, True) for d, b in bridge_days],
    )


def make_requests(spark, *days):
    return literal_rows(
        spark,
        schemas.BRIEFING_REQUESTS,
        [make_request(day, f"2025-08-{day}") for day in days],
    )


def make_routes(spark, anomalies, *days):
    return requests.assign_routes(
        requests.get_latest_per_target(
            requests.resolve_requests(make_requests(spark, *days))
        ),
        anomalies,
    )


def test_request_precedence_is_query_string_then_body_then_defaults(spark):
    body = '{"day": "2025-08-02", "chain": "Base"}'
    cases = [
        (dict(), (29, "ethereum")),
        (dict(at="08-30 15:00"), (30, "ethereum")),
        (dict(day="2025-08-01", body=body), (1, "base")),
        (dict(day="", chain=" Op", body=body), (2, " op")),
        (dict(body=body, is_json=False), (29, "ethereum")),
        (dict(body=body + "}"), (29, "ethereum")),
        (dict(body=f"[{body}]"), (29, "ethereum")),
        (dict(body='{"day": 20250802, "chain": "x", "chain": null}'), (29, "ethereum")),
        (dict(body='{"day": "soon", "day": "2025-08-03"}'), (3, "ethereum")),
        (
            dict(body='{"day": "2025-08-02", "chain": {"a": 1, "a": 2}}'),
            (2, "ethereum"),
        ),
        (dict(day="2025-08", body=body), (None, "base")),
    ]
    requests_df = literal_rows(
        spark,
        schemas.BRIEFING_REQUESTS,
        [make_request(n, **kwargs) for n, (kwargs, _) in enumerate(cases)],
    )
    assert values(
        requests.resolve_requests(requests_df), "request_id", "day", "chain", "valid"
    ) == [
        (n, day and august_date(day), chain, day is not None)
        for n, (_, (day, chain)) in enumerate(cases)
    ]


def test_run_briefings_handles_model_success_and_fallback_on_both_routes(
    spark, warehouse, flows
):
    requests_df = make_requests(spark, 21, 22, 28, 29, 30, 32)
    anomalies = make_anomalies(spark, (29, "across"), (21, "stargate"))
    replies = [
        make_reply(21, "\u3000Odd day.\n"),
        make_reply(22, "🙂" * 5000),
        make_reply(28, " \n"),
        make_reply(29, "Text", "timed out"),
    ]
    replies_df = literal_rows(spark, schemas.MODEL_REPLIES, replies * 2)
    for _ in range(2):
        outcomes = run_briefings(warehouse, requests_df, flows, anomalies, replies_df)

    assert values(
        outcomes, "request_id", "fallback", "reason", "row_count", "model"
    ) == [
        (21, False, "", 1, "writer-1"),
        (22, False, "no_anomaly", 2, "writer-1"),
        (28, True, "no_anomaly_fallback", 4, "writer-1"),
        (29, True, "vertex_failed", 2, "writer-1"),
        (30, True, "no_anomaly_fallback", 1, None),
    ]
    summaries = dict(values(warehouse.read(BRIEFINGS), "day", "summary_text"))
    assert summaries == dict(values(outcomes, "day", "summary_text"))
    assert summaries[august_date(29)].split("\n") == [
        "[Cross-Chain Flow Briefing | 2025-08-29]",
        "Conclusion: Anomaly detected but model failed (fallback).",
        "Top flows:",
        "- ethereum/across USDT: net≈-20.00, tx=2, wallets=1",
        "- ethereum/across DAI: net≈-10.00, tx=1, wallets=1",
        ACTION_LINE,
    ]
    assert summaries[august_date(30)].split("\n")[1:] == [
        "Conclusion: No significant anomaly.",
        "Top flows: none.",
        ACTION_LINE,
    ]
    queued = values(warehouse.read(OUTBOX), "request_id", "message", "was_cut")
    assert queued == [(21, "Odd day.", False), (22, "🙂" * 3900, True)]
    assert values(warehouse.read(INVALID_REQUESTS), "query_day") == [("2025-08-32",)]


def test_model_receives_route_prompt_and_failures_are_isolated_per_row(spark, flows):
    def generate(prompt, payload, *, temperature, max_tokens):
        parsed_payload = json.loads(payload)
        if parsed_payload["date"].endswith("21"):
            raise TimeoutError("no answer")
        invalid_replies = {"22": None, "23": "  ", "24": "\ud800", "25": 17}
        return invalid_replies.get(
            parsed_payload["date"][-2:],
            f" {prompt} {temperature} {max_tokens} {' '.join(parsed_payload)} ",
        )

    model = TextModel("stub", generate, Prompts(anomaly="Explain", contrast="Reassure"))
    targets = requests.get_latest_per_target(
        requests.resolve_requests(make_requests(spark, 21, 22, 23, 24, 25, 28, 29))
    )
    briefings = compose_briefings(
        targets, flows, make_anomalies(spark, (29, "across")), model
    )
    assert values(briefings.filter("NOT fallback"), "request_id", "summary_text") == [
        (28, "Reassure 0.2 900 date chain contrast"),
        (29, "Explain 0.2 900 date chain anomaly_bridges evidence"),
    ]
    assert (
        briefings.filter(
            "fallback AND model = 'stub' AND summary_text LIKE '[Cross-Chain%'"
        ).count()
        == 5
    )


def test_stored_and_queued_texts_match_with_nondeterministic_model(warehouse, flows):
    model = TextModel("stub", lambda *args, **kwargs: uuid4().hex)
    for chain in ("ethereum", "Base", "ethereum"):
        run_one_briefing(warehouse, flows, august_date(29), chain, model=model)
    stored = values(warehouse.read(BRIEFINGS), "chain", "summary_text")
    assert [chain for chain, _ in stored] == ["base", "ethereum"]
    assert values(warehouse.read(OUTBOX), "chain", "message") == stored


def test_rerun_is_idempotent_and_new_request_queues_new_message(
    spark, warehouse, flows
):
    working_model = TextModel("stub", lambda *args, **kwargs: uuid4().hex)
    failing_model = TextModel("broken", lambda *args, **kwargs: 1 / 0)
    first_result = values(
        run_briefings(warehouse, make_requests(spark, 28), flows, writer=working_model)
    )
    for writer in (failing_model, None):
        assert (
            values(
                run_briefings(warehouse, make_requests(spark, 28), flows, writer=writer)
            )
            == first_result
        )
    assert values(warehouse.read(OUTBOX), "message") == values(
        warehouse.read(BRIEFINGS), "summary_text"
    )

    for model, regenerate in (
        (working_model, False),
        (working_model, True),
        (failing_model, False),
    ):
        run_one_briefing(
            warehouse, flows, august_date(28), model=model, again=regenerate
        )
    messages = dict(values(warehouse.read(OUTBOX), "request_id", "message"))
    assert messages.keys() == {28, -1, -2} and len(set(messages.values())) == 3
    assert values(warehouse.read(BRIEFINGS), "summary_text") == [(messages[-2],)]


def test_restarted_job_skips_model_calls_from_completed_batches(
    spark, warehouse, flows, tmp_path, monkeypatch
):
    def generate(prompt, payload, **kwargs):
        (tmp_path / f"call-{uuid4().hex}").touch()
        return "Text"

    def append_then_fail(table, rows):
        original_append(table, rows)
        if table.spec.name == "model_texts":
            raise ConnectionError

    num_targets = 3 * spark.sparkContext.defaultParallelism
    requests_df = literal_rows(
        spark,
        schemas.BRIEFING_REQUESTS,
        [make_request(n, chain=f"chain {n}") for n in range(num_targets)],
    )
    model = TextModel("stub", generate, targets_per_task=1, tasks_per_core=1)
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_then_fail)
        run_briefings(warehouse, requests_df, flows, writer=model)
    assert 0 < len(list(tmp_path.glob("call-*"))) < num_targets
    briefings = run_briefings(
        warehouse, requests_df, flows, writer=replace(model, targets_per_task=10)
    )
    assert (
        len(list(tmp_path.glob("call-*")))
        == briefings.filter("NOT fallback").count()
        == num_targets
    )


def test_timed_out_model_call_falls_back_without_blocking_others(spark, flows):
    def generate(prompt, payload, **kwargs):
        time.sleep(600 if json.loads(payload)["date"].endswith("28") else 0)
        return "Text"

    targets = requests.get_latest_per_target(
        requests.resolve_requests(make_requests(spark, 28, 29))
    )
    briefings = compose_briefings(
        targets, flows, writer=TextModel("stub", generate, timeout_seconds=1)
    )
    assert values(briefings, "request_id", "fallback") == [(28, True), (29, False)]


def test_upsert_keyed_by_day_keeps_last_written_chain(warehouse, flows):
    briefings = run_one_briefing(warehouse, flows, august_date(29), "ethereum")
    store_briefings(
        warehouse, briefings.replace("ethereum", "base", "chain"), keys=("day",)
    )
    assert values(warehouse.read(BRIEFINGS), "chain") == [("base",)]


def test_send_on_fallback_queues_template_text(warehouse, flows):
    (outcome,) = run_one_briefing(
        warehouse, flows, august_date(29), send_on_fallback=True
    ).collect()
    assert values(warehouse.read(OUTBOX), "message") == [(outcome.summary_text,)]


def test_truncated_snapshot_is_prefix_of_full_snapshot(spark):
    minimal_flows = literal_rows(
        spark, schemas.FLOWS, [make_flow(21, "", str(n), None, None) for n in range(9)]
    )
    routes = make_routes(
        spark, make_anomalies(spark, (20, "no flows"), (21, "")), 20, 21
    ).checkpoint()
    supporting_rows = snapshots.build_supporting_rows(
        routes, minimal_flows
    ).checkpoint()
    full_json = (
        "["
        + ",".join(
            row_json for _, row_json in values(supporting_rows, "rank", "row_json")
        )
        + "]"
    )
    first_comma = full_json.index("},") + 1
    for limit in (
        2,
        99,
        100,
        first_comma,
        first_comma + 1,
        first_comma + 2,
        699,
        len(full_json) - 1,
        len(full_json),
    ):
        snapshot_df = snapshots.with_snapshot(routes, supporting_rows, limit)
        assert values(snapshot_df, "row_count", "source_rows_json", "truncated") == [
            (0, "[]", False),
            (9, full_json[:limit], limit < len(full_json)),
        ]


def test_payload_limits_evidence_to_100_rows_but_includes_all_contrast_rows(spark):
    many_token_flows = literal_rows(
        spark,
        schemas.FLOWS,
        [make_flow(d, "桥", f"T{n}", n, None) for d in (20, 21) for n in range(250)],
    )
    routes = make_routes(spark, make_anomalies(spark, (20, "桥"), (20, None)), 20, 21)
    supporting_rows = snapshots.build_supporting_rows(routes, many_token_flows)
    anomaly, contrast = (
        snapshots.with_snapshot(
            snapshots.with_payload(routes, supporting_rows), supporting_rows
        )
        .orderBy("day")
        .collect()
    )

    assert (
        anomaly.payload_rows,
        anomaly.row_count,
        contrast.payload_rows,
        contrast.row_count,
    ) == (100, 200, 251, 251)
    payload = json.loads(anomaly.payload_json)
    assert (
        payload["anomaly_bridges"] == ["桥", None]
        and '"桥"' in anomaly.source_rows_json
    )
    assert payload["evidence"] == json.loads(anomaly.source_rows_json)[:100]
    assert (payload["evidence"][0]["in_usd"], payload["evidence"][0]["net_usd"]) == (
        "0.00",
        None,
    )


def test_drift_parses_both_snapshot_formats_and_skips_other_elements(spark, flows):
    key_fields = '"bridge": "across", "token_symbol": "DAI"'
    elements = [
        f'{{"level": "_CHAIN", {key_fields}, "net_usd_d": 1}}',
        f'{{{key_fields}, "net_usd": "-9.995"}}',
        "17",
        f'{{"level": null, {key_fields}, "net_usd": null, "net_usd_d": 2.675}}',
        f'{{{key_fields}, "net_usd": true, "net_usd_d": 1}}',
        '{"bridge": 5, "token_symbol": "DAI"}',
        '{"bridge": "gone", "token_symbol": "DAI", "net_usd": 1e2}',
        *(
            f'{{{key_fields}, "net_usd": "1e{exponent}"}}'
            for exponent in ("-00002", "-" + "9" * 12, "9" * 9)
        ),
    ]
    full_json = f"[{','.join(elements)}]"
    valid_and_truncated = [
        make_briefing(29, "", rows_json=full_json),
        make_briefing(28, "", rows_json=full_json[:-1]),
    ]
    stored = literal_rows(spark, schemas.BRIEFINGS, valid_and_truncated)
    drift_rows = values(
        snapshots.compute_snapshot_drift(stored, flows),
        "position",
        "snapshot_net_usd",
        "drift_usd",
    )
    assert [tuple(map(str, row)) for row in drift_rows] == [
        ("1", "-10.00", "0.00"),
        ("3", "2.68", "-12.68"),
        ("4", "None", "None"),
        ("6", "100.00", "None"),
        ("7", "0.01", "-10.01"),
        ("8", "0.00", "-10.00"),
        ("9", "None", "None"),
    ]


def test_run_sequence_resumes_after_last_completed_stage(spark, warehouse, monkeypatch):
    amounts = [1, 2, 3, 4, 5, 6, 7, 900]
    deposits = [
        make_transfer(W1, B0, amount, at=f"08-{day}")
        for day, amount in enumerate(amounts, 10)
    ]
    transfers, tokens, book = make_leg_inputs(spark, deposits)

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sequence, "attest", raise_connection_error)
        sequence.run_sequence(warehouse, transfers, tokens, book, "night")
    monkeypatch.setattr(sequence, "match_legs", raise_connection_error)
    monkeypatch.setattr(sequence, "compose_briefings", raise_connection_error)
    daily_results = sequence.run_sequence(warehouse, transfers, tokens, book, "night")
    attested = values(daily_results, "route", "has_anomaly", "evidence_rows")
    assert attested == [("anomaly", True, 1)] + [("contrast", False, 2)] * 7


def test_run_sequence_ignores_existing_flows_and_preserves_other_days(
    spark, warehouse, flows
):
    warehouse.table(FLOWS_DAILY).append(flows)
    warehouse.table(BRIEFINGS).append(
        literal_rows(spark, schemas.BRIEFINGS, [make_briefing(21, "Published text")])
    )
    inputs = make_leg_inputs(spark, [make_transfer(W1, B0, 5, at="08-29")])
    populated_result, sandbox_result = (
        sequence.run_sequence(w, *inputs, "night")
        for w in (warehouse, Warehouse.sandbox(spark))
    )
    assert values(populated_result) == values(sandbox_result) and values(
        populated_result, "day", "evidence_rows"
    ) == [(august_date(29), 2)]
    assert values(warehouse.read(BRIEFINGS).filter("day <> '2025-08-29'")) == [
        make_briefing(21, "Published text")
    ]
