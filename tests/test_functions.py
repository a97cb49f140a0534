"""Tests for column functions, using Python's arithmetic, parsers and hashes as reference implementations."""

import hashlib
import json
import random
from datetime import date, time
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, lit, transform

from tests import plain_keccak
from tests.rows import digest, encode_event_data, utc
from tidegauge.functions import abi, days, keccak, money, strict_json, text
from tidegauge.operators.registry import with_decoded_fields
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.warehouse import ATTESTATIONS


def evaluate(spark, column, inputs, schema="x string") -> list:
    df = literal_rows(
        spark, schema, (row if isinstance(row, tuple) else (row,) for row in inputs)
    )
    return df.select(column).toArrow().column(0).to_pylist()


def test_tokyo_day_starts_at_1500_utc(spark):
    timestamps = [
        utc("08-28 14:59:59.999999"),
        utc("08-28 15:00"),
        utc("08-28 15:00").replace(year=1969),
    ]
    actual = evaluate(spark, days.local_day("x"), timestamps, "x timestamp")
    assert actual == [date(2025, 8, 28), date(2025, 8, 29), date(1969, 8, 29)]


def test_local_instant_handles_daylight_saving_time(spark):
    column = days.local_instant("x", time(7, 55), "Europe/Berlin")
    actual = evaluate(spark, column, [date(2025, 3, 29), date(2025, 3, 30)], "x date")
    assert actual == [utc("03-29 06:55"), utc("03-30 05:55")]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid_dates = [
        "2025-03",
        "2025-02-30",
        "2025-3-01",
        " 2025-03-01",
        "2025-03-01\n",
        "２０２５-03-01",
        "0000-01-01",
        "",
    ]
    actual = evaluate(
        spark,
        days.parse_iso_date(col("x")),
        ["2024-02-29", "1582-10-10", *invalid_dates],
    )
    assert actual == [date(2024, 2, 29), date(1582, 10, 10)] + [None] * len(
        invalid_dates
    )


def test_scale_amount_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    decimal_context = Context(prec=400)
    cases = [
        ("5", 10),
        ("4" + "9" * 60, 70),
        ("9" * 27 + "5", 10),
        ("9" * 27 + "4", 10),
        ("0" * 90 + "7", 0),
    ]
    for _ in range(3000):
        length = rng.randint(1, 90)
        cases.append(
            (
                "".join(rng.choices("0459", k=length)),
                max(0, length + rng.randint(-22, 14)),
            )
        )

    def compute_expected(digits, decimals):
        amount = Decimal(f"{digits}E-{decimals}").quantize(
            Decimal("1E-9"), ROUND_HALF_UP, decimal_context
        )
        return amount if amount < 10**18 else None

    actual = evaluate(
        spark, money.scale_amount(col("x"), col("n")), cases, "x string, n int"
    )
    assert actual == [compute_expected(*case) for case in cases]


def test_round_to_cents_rounds_half_away_from_zero(spark):
    amounts = [Decimal(x) for x in ("2.675", "-2.675", "-0.004", "2.674999999")]
    actual = evaluate(
        spark, money.round_to_cents("x").cast("string"), amounts, "x decimal(38,9)"
    )
    assert actual == ["2.68", "-2.68", "0.00", "2.67"]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [
        "\u3000\n a \u00a0b\u2028\u0085\t",
        " \u2003 ",
        "\u200bkept",
        "a" + " " * 200_000 + "b ",
    ]
    assert evaluate(spark, text.strip_whitespace("x"), texts) == [
        t.strip() for t in texts
    ]


def test_negation_phrase_anywhere_in_text_clears_anomaly_flag(spark):
    cases = {
        None: False,
        "": False,
        "Routine settlement": False,
        "No significant anomaly": False,
        "未发现显著异常": False,
        "IRREGULAR outflow": True,
        "发现异常": True,
        "No anomalies found": True,
        "Abnormal inflow; no significant change elsewhere": False,
    }
    assert evaluate(spark, text.reports_anomaly("x"), cases) == list(cases.values())


def test_normalize_tx_hash_adds_prefix_without_trimming(spark):
    actual = evaluate(
        spark, text.normalize_tx_hash(col("x")), ["AB", "0xAB", "0XAB", " ab", "", None]
    )
    assert actual == ["0xab", "0xab", "0x0xab", "0x ab", None, None]


def strict_loads(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(document, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


FIELD_TYPES = (("day", "string"), ("n", "bigint"))


def typed_fields(parsed) -> list:
    record = parsed if isinstance(parsed, dict) else {}
    return [
        str(record[name]) if type(record.get(name)) is field_type else None
        for name, field_type in (("day", str), ("n", int))
    ]


def generate_malformed_json() -> list:
    """Generate synthetic JSON documents, most of them deliberately corrupted by random edits."""
    rng = random.Random(2)
    valid_documents = [
        '{"day": "2025-01-02", "n": 12, "more": {"day": [1, null]}}',
        '{\n "n": -3,\n "day": "first", "day": "é\\n\\u4e2d"\n}',
        '[{"day": "a", "n": 1.50}, null, {"n": true}]',
        '[1, "{\\"day\\": \\"inside\\"}", [{"day": "x"}], {"day": "b"}]',
    ]
    documents = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "{'day': 'a'}",
        '{"n": NaN}',
        *valid_documents,
    ]
    documents += ["[1] ]", "[],[1]", '{"day": "a"}] x', '{}],"parts":[{},{"day": "a"}']
    for _ in range(6000):
        document = rng.choice(valid_documents)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(document) + 1)
            inserted = rng.choice(["", *"{}[]\",:' \t\\0e."])
            document = (
                document[:position]
                + inserted
                + document[position + rng.randint(0, 2) :]
            )
        documents.append(document)
    return documents


def parse_as_object_and_array(spark, documents) -> list[tuple]:
    """Parse each document as both an object and an array, returning (object fields, array length, element fields)."""

    def to_string_array(record):
        return array(
            *(
                strict_json.get_typed_value(record[n], t).cast("string")
                for n, t in FIELD_TYPES
            )
        )

    parsed = (
        literal_rows(spark, "x string", zip(documents))
        .transform(strict_json.with_object_fields, "fields", col("x"), ["day", "n"])
        .transform(strict_json.with_array_length, "length", col("x"))
        .transform(strict_json.with_array_records, "records", col("x"), ["day", "n"])
    )
    return parsed.select(
        to_string_array(parsed.fields), "length", transform("records", to_string_array)
    ).collect()


def test_json_parser_has_no_size_or_depth_limits_and_validates_entire_document(spark):
    valid = [
        "9" * 1200,
        "[" * 1100 + "]" * 1100,
        '{"a":' * 200_000 + "0" + "}" * 200_000,
        '{"a": 1, "a": 2}',
    ]
    valid += [f'{{"{"k" * 60_000}": 1}}', f'["{"x" * 21_000_000}"]']
    malformed = [
        "[" * 1100 + fragment + "]" * 1100
        for fragment in ("1,", "NaN", "{]", "[", "1 2", '"\t"')
    ]
    objects = [
        f'{{"other": {value}, "day": "a", "n": {value}}}' for value in valid + malformed
    ]
    fields, null_fields = ["a", None], [None, None]
    rejected = [(null_fields, None, None)] * len(malformed)
    assert (
        parse_as_object_and_array(spark, objects)
        == [(fields, None, None)] * len(valid) + rejected
    )
    arrays = [f"[7, {object_json}]" for object_json in objects]
    assert (
        parse_as_object_and_array(spark, arrays)
        == [(null_fields, 2, [null_fields, fields])] * len(valid) + rejected
    )


def test_object_fields_match_strict_parser(spark):
    documents = generate_malformed_json()
    for document, (actual, _, _) in zip(
        documents, parse_as_object_and_array(spark, documents)
    ):
        assert actual == typed_fields(strict_loads(document)), document


def test_arrays_match_strict_parser(spark):
    documents = generate_malformed_json()
    for document, (_, length, records) in zip(
        documents, parse_as_object_and_array(spark, documents)
    ):
        parsed = strict_loads(document)
        expected = (
            (len(parsed), list(map(typed_fields, parsed)))
            if isinstance(parsed, list)
            else (None, None)
        )
        assert (length, records) == expected, document


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.binary(max_size=300) | st.sampled_from([bytes(135), bytes(136), bytes(137)]),
        max_size=20,
    )
)
def test_keccak_with_sha3_padding_matches_hashlib_sha3(messages):
    assert keccak.compute_digests(messages, padding=0x06) == [
        hashlib.sha3_256(m).digest() for m in messages
    ]


def test_known_keccak_digests(spark):
    abi_types = ",".join(abi.FIELDS.values())
    empty_hash, null_hash, abc_hash, function_hash, event_hash = evaluate(
        spark,
        keccak.keccak256("x"),
        ["", None, "abc", f"publish({abi_types})", f"BriefingPublished({abi_types})"],
    )
    assert (
        empty_hash
        == null_hash
        == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    )
    assert (
        abc_hash == "0x4e03657aea45a94fc7d47ba826c8d667c0d1e6e33a64a036ec44f58fa12d6c45"
    )
    assert (function_hash[:10], event_hash) == (abi.PUBLISH_SELECTOR, abi.PUBLISH_TOPIC)


def test_keccak256_matches_reference_for_mixed_length_inputs(spark):
    texts = ["异常🙂" * 3000, *("é" * (n % 90) + str(n) for n in range(1200))]
    assert evaluate(spark, keccak.keccak256("x"), texts) == list(
        map(plain_keccak.keccak256, texts)
    )


def test_abi_encoding_matches_reference_and_round_trips(spark):
    records = [
        ("2025-08-29", "ethereum", digest(2**255 + 7), True, 8, "m" * 32, ""),
        ("", "链|🙂" * 9, digest(0), False, 2**63 - 1, "m" * 33, "\x00"),
    ]
    encoded = evaluate(
        spark, concat(lit("0x"), abi.encode_fields()), records, ATTESTATIONS.schema
    )
    assert encoded == [encode_event_data(*record) for record in records]
    logs = literal_rows(
        spark, "data string", [(data[:2] + data[2:].upper(),) for data in encoded]
    )
    assert (
        with_decoded_fields(logs, col("data")).select(*abi.FIELDS).collect() == records
    )


def replace_abi_word(data: str, index: int, value: int) -> str:
    return data[: 2 + 64 * index] + f"{value:064x}" + data[2 + 64 * (index + 1) :]


VALID_EVENT_DATA = encode_event_data("2025-08-29", uri="u")


@pytest.mark.parametrize(
    ("data", "valid"),
    [
        pytest.param(
            VALID_EVENT_DATA[:-62], True, id="last string without its padding"
        ),
        pytest.param(
            replace_abi_word(VALID_EVENT_DATA, 4, 2**63),
            True,
            id="count beyond 63 bits",
        ),
        pytest.param(VALID_EVENT_DATA[:-64], False, id="last string cut"),
        pytest.param(None, False, id="null"),
        pytest.param("0x", False, id="empty"),
        pytest.param(VALID_EVENT_DATA + "0", False, id="half a byte"),
        pytest.param(VALID_EVENT_DATA[:-2] + "zz", False, id="not hex"),
        pytest.param(VALID_EVENT_DATA[:-2] + "é", False, id="not ASCII"),
        pytest.param("0X" + VALID_EVENT_DATA[2:], False, id="capital prefix"),
        pytest.param(encode_event_data(b"\xff\xfe"), False, id="not UTF-8"),
        pytest.param(encode_event_data(b"\xed\xa0\x80"), False, id="surrogate"),
        *(
            pytest.param(
                replace_abi_word(VALID_EVENT_DATA, word_index, value),
                False,
                id=f"word {word_index} is {value}",
            )
            for word_index in (0, 7)
            for value in (2**31 - 1, 2**31, 2**63, 2**64 + 224, 2**256 - 1)
        ),
    ],
)
def test_decoding_flags_malformed_events_without_raising(spark, data, valid):
    (row,) = with_decoded_fields(
        literal_rows(spark, "data string", [(data,)]), col("data")
    ).collect()
    assert (row.valid, row.uri, row.has_anomaly) == (
        (True, "u", False) if valid else (False, None, None)
    )
