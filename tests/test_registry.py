"""Tests for attestations, the registry and proofs, including round trips between briefings and event logs."""

import json
import random
from itertools import groupby

import pytest

from tests.plain_keccak import keccak256
from tests.rows import (
    W1,
    august_date,
    make_briefing,
    digest,
    encode_event_data,
    make_flow,
    make_log,
    make_receipt,
    uppercase_hex,
    utc,
    values,
)
from tidegauge import schemas
from tidegauge.functions import abi
from tidegauge.functions.days import yesterday
from tidegauge.jobs.attestations import NonceInUseError, run_attestations, run_catch_up
from tidegauge.jobs.proofs import (
    decode_transactions,
    merge_archive,
    open_proof_table,
    read_archive,
    read_proofs,
)
from tidegauge.jobs.registry import rebuild_state
from tidegauge.operators import attestations, audits, proofs, registry
from tidegauge.settings import PUBLISHER_ADDRESS, REGISTRY_ADDRESS
from tidegauge.sources.files import read_proof_folder, read_receipt_files
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.warehouse import (
    FAILED_LOOKUPS,
    INVALID_PROOF_FILES,
    PUBLISH_CALLS,
    UNDECODABLE_EVENTS,
    Warehouse,
)

STORED_BRIEFINGS = [
    make_briefing(2, "Abnormal outflow", "ethereum", "[1, 2]"),
    make_briefing(1, None, "é", None, model=None),
    make_briefing(2, "No anomaly", "", '[{"a": 1}, {"a'),
    make_briefing(1, "发现异常", "Zed", '{"a": 1}'),
    make_briefing(1, "", "base"),
    make_briefing(1, "", "b"),
]


def make_receipts(spark, *rows):
    return literal_rows(spark, schemas.RECEIPTS, rows)


def simulate_receipts(calls) -> list[tuple]:
    """Return the receipt rows that submitting the given publish calls would produce."""
    return [
        make_receipt(1000 + c.nonce, 100 + c.nonce, [make_log("0x" + c.call_data[10:])])
        for c in calls.collect()
    ]


def make_proof_json(tx_number: int, **overrides) -> str:
    record = dict(
        contract=REGISTRY_ADDRESS,
        txHash=uppercase_hex(digest(tx_number)),
        blockNumber=1,
        day="saved",
        chain="c",
    )
    record |= dict(
        summaryHash="0x1", hasAnomaly=False, evidenceRows=0, model="", uri=""
    )
    return json.dumps(record | overrides, indent=2)


def test_publish_calls_get_sequential_nonces_and_round_trip(spark, warehouse):
    briefings = literal_rows(spark, schemas.BRIEFINGS, STORED_BRIEFINGS)
    calls = run_attestations(
        warehouse, briefings, first=august_date(1), last=august_date(2), first_nonce=40
    )
    assert values(calls, "nonce", "chain", "has_anomaly", "evidence_rows", "model") == [
        (40, "Zed", True, 0, "writer-1"),
        (41, "b", False, 0, "writer-1"),
        (42, "base", False, 0, "writer-1"),
        (43, "é", False, 0, ""),
        (44, "", False, 0, "writer-1"),
        (45, "ethereum", True, 2, "writer-1"),
    ]
    assert values(warehouse.read(PUBLISH_CALLS)) == values(calls)

    receipts = make_receipts(spark, *simulate_receipts(calls))
    assert values(registry.get_distinct_valid_events(receipts), *abi.FIELDS) == values(
        attestations.attest(briefings)
    )
    assert values(rebuild_state(warehouse, receipts), "registry_key") == values(
        calls, "registry_key"
    )


def test_daily_runs_do_not_reuse_nonces_or_modify_queued_calls(spark, warehouse):
    def attest(day, rows=STORED_BRIEFINGS, **options):
        calls = run_attestations(
            warehouse,
            literal_rows(spark, schemas.BRIEFINGS, rows),
            august_date(day),
            **options,
        )
        return values(calls, "nonce", "chain")

    assert attest(1, chain="base", sent=5) == [(5, "base")]
    assert (
        attest(2, dry_run=True)
        == attest(2)
        == attest(2, sent=9)
        == [(6, ""), (7, "ethereum")]
    )
    with pytest.raises(NonceInUseError, match="nonce 5"):
        attest(1, first_nonce=3)
    assert attest(1, [make_briefing(1, "corrected", "base")], sent=9) == [(9, "base")]
    assert values(warehouse.read(PUBLISH_CALLS), "nonce") == [(5,), (6,), (7,), (9,)]


def test_rebuild_overwrites_previous_state(spark, warehouse):
    old_receipt = make_receipt(
        1,
        1,
        [
            make_log(encode_event_data("2025-07-01")),
            make_log(encode_event_data("2025-08-02")),
            make_log("0x"),
        ],
    )
    rebuild_state(warehouse, make_receipts(spark, old_receipt))
    new_receipts = make_receipts(
        spark,
        make_receipt(2, 1, [make_log(encode_event_data("2025-08-01"), contract=W1)]),
    )
    assert values(rebuild_state(warehouse, new_receipts, W1), "day") == [
        ("2025-08-01",)
    ]
    assert warehouse.read(UNDECODABLE_EVENTS).isEmpty()
    assert rebuild_state(warehouse, new_receipts).isEmpty()


def test_dry_run_or_empty_selection_writes_nothing(spark, warehouse):
    briefings = literal_rows(spark, schemas.BRIEFINGS, STORED_BRIEFINGS)
    assert (
        run_attestations(warehouse, briefings, august_date(2), dry_run=True).count()
        == 2
    )
    assert not warehouse.folder.exists()
    assert run_attestations(warehouse, briefings, august_date(9)).isEmpty()
    assert warehouse.table(PUBLISH_CALLS).is_empty()


def test_day_overrides_range_and_incomplete_range_defaults_to_yesterday(
    spark, monkeypatch
):
    previous_day = yesterday()
    monkeypatch.setattr(attestations, "yesterday", lambda time_zone: previous_day)
    briefings = literal_rows(
        spark,
        schemas.BRIEFINGS,
        [*STORED_BRIEFINGS, (previous_day, *STORED_BRIEFINGS[0][1:])],
    )
    assert (
        attestations.select_briefings(
            briefings, august_date(2), august_date(1), august_date(2)
        ).count()
        == 2
    )
    assert values(
        attestations.select_briefings(briefings, first=august_date(1)), "day"
    ) == [(previous_day,)]


def test_catch_up_queues_outdated_and_unpublished_briefings_until_published(
    spark, warehouse
):
    briefings = literal_rows(
        spark,
        schemas.BRIEFINGS,
        [make_briefing(day, f"text {day}") for day in (1, 2, 3)],
    )
    history = [
        make_receipt(
            1,
            1,
            [
                make_log(
                    encode_event_data("2025-08-01", summary_hash=keccak256("text 1"))
                )
            ],
        ),
        make_receipt(
            2,
            2,
            [
                make_log(
                    encode_event_data("2025-08-02", summary_hash=keccak256("text 2"))
                )
            ],
        ),
        make_receipt(3, 3, [make_log(encode_event_data("2025-08-02"))], sender=W1),
        make_receipt(4, 4, None, sender=uppercase_hex(PUBLISHER_ADDRESS), status=0),
    ] * 2
    queue = warehouse.table(PUBLISH_CALLS)
    for _ in range(2):
        calls = run_catch_up(warehouse, briefings, make_receipts(spark, *history))
        assert values(calls, "day", "reason", "nonce") == [
            ("2025-08-02", "outdated", 3),
            ("2025-08-03", "unpublished", 4),
        ]
        assert values(queue.read(), "nonce") == [(3,), (4,)]
    assert run_catch_up(
        warehouse, briefings, make_receipts(spark, *history, *simulate_receipts(calls))
    ).isEmpty()
    assert queue.read().filter("nonce IS NOT NULL").isEmpty()


def test_state_keeps_latest_event_in_chain_order(spark, warehouse):
    def make_publish_log(digest_number, log_index, day="d", chain="x|y", **options):
        return make_log(
            encode_event_data(day, chain, digest(digest_number)), log_index, **options
        )

    receipts = make_receipts(
        spark,
        *[
            make_receipt(
                1,
                7,
                [
                    make_publish_log(1, 5),
                    make_publish_log(
                        0, 6, "d|x", "y", contract=uppercase_hex(REGISTRY_ADDRESS)
                    ),
                ],
            )
        ]
        * 2,
        make_receipt(2, 7, [make_publish_log(3, None)]),
        make_receipt(3, 6, [make_publish_log(4, 99)]),
        make_receipt(
            4,
            8,
            [
                make_publish_log(5, 0, contract=W1),
                make_publish_log(6, 1, topics=[]),
                None,
                make_log("0x00", 2),
            ],
        ),
    )
    assert values(rebuild_state(warehouse, receipts)) == [
        (keccak256("d|x|y"), "d|x", "y", digest(0), digest(1), 7, 4)
    ]
    assert values(
        warehouse.read(UNDECODABLE_EVENTS), "tx_hash", "position", "data"
    ) == [(digest(4), 3, "0x00")]


def test_lookup_returns_zero_digest_for_unpublished_key(spark):
    receipts = make_receipts(
        spark,
        make_receipt(
            1, 1, [make_log(encode_event_data("2025-08-01", summary_hash=digest(0)))]
        ),
    )
    targets = literal_rows(
        spark,
        "day date, chain string",
        [(august_date(1), "ethereum"), (august_date(29), "ethereum")],
    )
    results = registry.look_up_digests(targets, registry.get_current_digests(receipts))
    assert values(results, "published", "summary_hash", "registry_key") == [
        (
            False,
            digest(0),
            "0xfe61ebf0b2c0ec12bb09dc16a4b2cf9b9223bc7edfb8a77659adbb7e896cd796",
        ),
        (True, digest(0), keccak256("2025-08-01|ethereum")),
    ]


@pytest.mark.parametrize("blocks_per_section", [1, 7, 1000])
def test_version_history_is_independent_of_bucket_size(spark, blocks_per_section):
    rng = random.Random(4)
    events = sorted(
        (rng.randrange(60), tx_number, digest(rng.choice([1, 1, 1, 2])))
        for tx_number in range(200)
    )
    receipts = make_receipts(
        spark,
        *(
            make_receipt(n, block, [make_log(encode_event_data("d", "c", h))])
            for block, n, h in events
        ),
    )
    runs = [list(run) for _, run in groupby(events, key=lambda event: event[2])]
    end_blocks = [run[0][0] for run in runs[1:]] + [None]
    history = registry.build_version_history(
        registry.get_distinct_valid_events(receipts), blocks_per_section
    )
    assert values(
        history, "version", "summary_hash", "from_block", "to_block", "publish_count"
    ) == [
        (n, run[0][2], run[0][0], end, len(run))
        for n, (run, end) in enumerate(zip(runs, end_blocks), 1)
    ]


def test_detects_matching_digest_republished_with_mismatched_fields(spark):
    records = attestations.attest(
        literal_rows(
            spark, schemas.BRIEFINGS, [make_briefing(day, "calm") for day in (1, 2, 3)]
        )
    )

    def make_publish_receipt(block, day, summary_hash=keccak256("calm"), **fields):
        return make_receipt(
            block,
            block,
            [
                make_log(
                    encode_event_data(
                        f"2025-08-0{day}", summary_hash=summary_hash, rows=0, **fields
                    )
                )
            ],
        )

    receipt_rows = (
        make_publish_receipt(1, 1),
        make_publish_receipt(2, 2),
        make_publish_receipt(3, 2, flag=1, uri="elsewhere"),
        make_publish_receipt(4, 3, digest(7)),
    )
    current = registry.get_current_fields(
        registry.decode_valid_events(make_receipts(spark, *receipt_rows))
    )
    results = audits.verify_fields(records, current)
    assert values(results, "day", "differing_fields") == [
        ("2025-08-01", ""),
        ("2025-08-02", "has_anomaly, uri"),
    ]


def test_publication_delay_is_measured_from_end_of_day_to_matching_digest(spark):
    briefings = literal_rows(
        spark, schemas.BRIEFINGS, [make_briefing(day, "calm") for day in (27, 28, 29)]
    )
    digests = {27: digest(7), 28: keccak256("calm"), 29: keccak256("calm")}
    logs = [
        make_log(encode_event_data(f"2025-08-{day}", summary_hash=summary_hash))
        for day, summary_hash in digests.items()
    ]
    events = registry.decode_valid_events(
        make_receipts(spark, *[make_receipt(1, 1, logs)] * 2)
    )
    assert values(
        audits.compute_publication_delays(attestations.attest(briefings), events)
    ) == [("ethereum", 3, 2, 1, 21, 33)]


def test_finds_leading_interior_and_trailing_gaps(spark):
    flows = literal_rows(
        spark,
        schemas.FLOWS,
        [make_flow(d, "b", "X", None, None, chain="a|b") for d in (3, 4, 8)],
    )
    briefings = literal_rows(
        spark, schemas.BRIEFINGS, [make_briefing(d, None, "a|b") for d in (1, 2, 5, 9)]
    )
    logs = [
        make_log(encode_event_data("2025-08-03|a", "b")),
        make_log(encode_event_data("2025-8-4", "a|b")),
    ]
    receipts = make_receipts(spark, make_receipt(1, 1, logs))
    gaps = audits.find_missing_days(
        flows, briefings, registry.get_current_digests(receipts)
    )
    assert [
        (stage, first.day, last.day, days)
        for _, stage, first, last, days in values(gaps)
    ] == [
        ("attestation", 4, 8, 5),
        ("briefing", 3, 4, 2),
        ("briefing", 6, 8, 3),
        ("flows", 5, 7, 3),
    ]


def test_decoding_reports_status_for_every_unmatched_transaction(
    spark, warehouse, tmp_path
):
    logs = [
        make_log(encode_event_data("foreign"), contract=W1),
        make_log(encode_event_data("first")),
        make_log(encode_event_data("second")),
    ]
    make_receipts(
        spark,
        *[make_receipt(0xA, 1, logs)] * 2,
        make_receipt(
            2, 1, [make_log("0x"), make_log(encode_event_data("no stand-in"))]
        ),
        make_receipt(
            3,
            1,
            [
                make_log(None, topics=["0xAB", "0xCD"]),
                make_log(None, topics=None),
                make_log(None, topics=["0xEF"]),
            ],
        ),
        make_receipt(4, 1, None),
    ).write.json(str(tmp_path / "receipts"))
    receipts = read_receipt_files(spark, str(tmp_path / "receipts"))

    tx_hashes = [digest(0xA)[2:].upper(), digest(0xA), *map(digest, (2, 3, 4, 5)), ""]
    decoded = decode_transactions(warehouse, tx_hashes, receipts, REGISTRY_ADDRESS)
    assert values(decoded.proofs, "tx_hash", "day") == [(digest(0xA), "first")]
    assert values(decoded.unmatched, "lookup_id", "status", "topics_seen") == [
        (2, "undecodable", None),
        (3, "no_matching_log", "0xAB, , 0xEF"),
        (4, "no_matching_log", ""),
        (5, "no_receipt", None),
        (6, "no_hash", None),
    ]

    decode_transactions(warehouse, tx_hashes, receipts, contract=None)
    (file,) = (tmp_path / "warehouse" / "proofs").glob("*/*.json")
    assert json.loads(file.read_text()).keys() == json.loads(make_proof_json(1)).keys()
    assert values(read_proofs(warehouse), "day") == [("foreign",)]
    assert values(warehouse.read(FAILED_LOOKUPS)) == values(
        decoded.unmatched.drop("lookup_id")
    )


def test_read_archive_quarantines_malformed_proof_files(spark, warehouse, tmp_path):
    # All but the first file are deliberately malformed.
    contents = {
        "proof a+b 100%.json": make_proof_json(0xA, extra={"day": 1}),
        "empty.json": "",
        "cut.json": make_proof_json(1)[:-2],
        "twice.json": make_proof_json(1) * 2,
        "quoted.json": make_proof_json(1, evidenceRows="1"),
        "fraction.json": make_proof_json(1, evidenceRows=1.0),
        "huge.json": make_proof_json(1, blockNumber=2**63),
        "null.json": make_proof_json(1, day=None),
        "number.json": make_proof_json(1, day=20250801),
    }
    folder = tmp_path / "proofs"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)

    parsed = read_archive(warehouse, read_proof_folder(spark, str(folder)))
    readable = parsed.filter("valid OR tx_hash IS NOT NULL")
    assert values(readable, "file_name", "tx_hash") == [
        ("proof a+b 100%.json", digest(0xA))
    ]
    assert values(
        warehouse.read(INVALID_PROOF_FILES), "file_name", "content"
    ) == sorted(list(contents.items())[1:])


def test_files_with_same_name_in_different_folders_are_read_separately(spark, tmp_path):
    for folder, content in {"a b": "one", "c+%41": "two", "d": ""}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "proof.json").write_text(content)
    files = read_proof_folder(spark, f"{tmp_path}/*")
    assert values(files, "file_name", "content") == [
        ("proof.json", text) for text in ("", "one", "two")
    ]


def test_proof_table_shard_count_is_fixed_at_creation(spark, warehouse):
    open_proof_table(warehouse, shards=3)
    receipts = make_receipts(
        spark,
        *(make_receipt(n, 5, [make_log(encode_event_data("day"))]) for n in range(30)),
    )
    for tx_numbers in (range(20), range(10, 30)):
        decode_transactions(warehouse, list(map(digest, tx_numbers)), receipts)
    assert (
        open_proof_table(warehouse).partitions() == {"0", "1", "2"}
        and read_proofs(warehouse).count() == 30
    )
    assert not (open_proof_table(warehouse).folder / "_replaced").exists()
    with pytest.raises(ValueError, match="3 shards"):
        open_proof_table(warehouse, shards=4)


def test_merge_prefers_decoded_proofs_over_archived_and_is_idempotent(spark, warehouse):
    archived_rows = [
        ("a", make_proof_json(1), utc("01-01")),
        ("b", make_proof_json(2, day="newer"), utc("01-02")),
        ("c", make_proof_json(2), utc("01-01")),
    ]
    files = literal_rows(spark, schemas.PROOF_FILES, archived_rows)
    receipts = make_receipts(
        spark,
        *(
            make_receipt(n, 5, [make_log(encode_event_data("decoded", rows=2**63))])
            for n in (1, 3)
        ),
    )
    decoded = decode_transactions(
        Warehouse.sandbox(spark), [digest(1), digest(3)], receipts
    ).proofs

    columns = "tx_hash", "day", "evidence_rows"
    merged = values(merge_archive(warehouse, files, decoded), *columns, "action")
    assert merged == [
        (digest(1), "decoded", None, "replaced"),
        (digest(2), "newer", 0, "kept"),
        (digest(3), "decoded", None, "inserted"),
    ]
    for rerun_proofs in (decoded, decoded.limit(0)):
        assert values(merge_archive(warehouse, files, rerun_proofs), *columns) == [
            row[:3] for row in merged
        ]


def test_edited_proof_fails_verification_against_receipt(spark, warehouse):
    receipts = make_receipts(
        spark,
        *(
            make_receipt(
                n, 5, [make_log(encode_event_data(f"day {n}", "c", digest(0xAB)))]
            )
            for n in (1, 2)
        ),
    )
    saved = decode_transactions(warehouse, [digest(1), digest(2)], receipts).proofs
    edited = saved.replace(
        {digest(0xAB): uppercase_hex(digest(0xAB)), "day 2": "day 3"}
    )
    results = values(
        proofs.verify_proofs(edited, receipts), "status", "differing_fields"
    )
    assert results == [("confirmed", ""), ("contradicted", "day")]
