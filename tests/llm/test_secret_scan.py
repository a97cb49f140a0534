"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tidegauge.llm import queries
from tidegauge.llm.secret_scan import OwnershipConfig, redact, scan_secrets

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_fake_key(seed):
    return hashlib.md5(str(seed).encode()).hexdigest()


def plain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_query_matches_reference_regexes(spark, data_root, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "😀",
        "é",
        "\n",
        "abc12",
    ]
    parts += ["AKIA", "AKIA" + "Q7" * 8, "0f" * 6, make_fake_key(0), "aB3" * 8]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + EDGE_CASE_TEXTS
    texts += [
        row["text"] for row in read_parquet_rows(data_root / "sf0.01", "documents")
    ]
    texts.append(" é ".join(f"token={make_fake_key(n)}" for n in range(5000)))
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    result = collect_by_id(queries.secret_spans(spark, tmp_path))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS]
        assert result[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in result[doc_id].spans.split(",")
            if span and not span.startswith("live")
        ] == spans


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    expected = {
        "token=abcdef": "assign:0:12",
        "password = abcde": "",
        '😀 {"API_Key" : "abcdef"}': "assign:4:22",
        "secret=AKIA" + "Q7" * 8: "assign:0:27,access:7:27",
        "0" * 24 + "apikey=abcdef": "hex:0:25,assign:24:37",
        f"token={make_fake_key(6)}": "assign:0:38,hex:6:38,live:6:38",
    }
    make_documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))

    result = collect_by_id(queries.secret_spans(spark, tmp_path))
    for doc_id, spans in enumerate(expected.values()):
        assert result[doc_id].spans == spans
        assert (
            result[doc_id].base_sha256
            == hashlib.sha256(spans.partition(",live")[0].encode()).hexdigest()
        )


def test_ownership_distinguishes_example_keys_from_live_keys(spark):
    tutorial_key = make_fake_key(1)
    leaked_key = make_fake_key(2)
    service_key = "sk_Zq8" + make_fake_key(3)[:20] + "Xy"
    texts = (
        [f"see {tutorial_key}"] * 12
        + [f"key {leaked_key}"] * 12
        + ["password: changeme1234567", f"use {service_key}"]
    )
    texts += [f"copied A{service_key}"] * 12
    owners = (
        [f"owner{n}" for n in range(12)]
        + ["alone"] * 14
        + [f"owner{n}" for n in range(12)]
    )
    result = collect_by_id(scan_secrets(make_documents(spark, texts, owners)))

    def summarize_findings(doc_id):
        return [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in result[doc_id].findings
        ]

    assert summarize_findings(0) == [("hex", 12, 12, "example")]
    assert summarize_findings(12) == [("hex", 12, 1, "live")]
    assert summarize_findings(24) == [("assign", 1, 1, "weak")]
    assert summarize_findings(25) == [("opaque", 1, 1, "live")]
    assert summarize_findings(26) == []


def test_null_and_duplicate_repositories_and_owners_count_once(spark):
    docs = make_documents(
        spark,
        [make_fake_key(4)] * 5,
        [None, None, None, "a", "a"],
        [None, None, 1, 2, 2],
    )
    rows = scan_secrets(
        with_conflicting_columns(docs),
        OwnershipConfig(example_repositories=3, example_owners=2),
    ).collect()
    assert [
        [
            (finding.repositories, finding.owners, finding.verdict)
            for finding in row.findings
        ]
        for row in rows
    ] == [[(3, 2, "example")]] * 5
    assert scan_secrets(docs.limit(0)).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    key = make_fake_key(5)
    expected = {
        f'😀 token="x{key}.{key}" and {key}': '😀 token="[SECRET]" and [SECRET]',
        f"{key}!": "[SECRET]!",
    }
    expected |= {text: text for text in EDGE_CASE_TEXTS}
    docs = make_documents(spark, expected)
    redacted_df = docs.join(scan_secrets(docs), "doc_id").select(
        "text", redact("text", col("findings"))
    )
    assert dict(redacted_df.collect()) == expected
