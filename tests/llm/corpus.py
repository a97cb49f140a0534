"""Helpers for building small test tables. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tidegauge.llm.queries import SCHEMAS
from tidegauge.sources.inputs import literal_rows

SYLLABLES = (
    "an ble ea ed en er ha he in ing ly nd on or ou re sh st th ti tion wh".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a\u00a0b\u2003c \x1c d",
    "ÀÉ İ ß 😀 中文\r\n\r\nÀÉ İ ß 😀 中文\r\n",
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "id key row size kept score copies findings spans rule text_ stratum x0 bucket weight document a.b".split()


def generate_text(seed, n_words=120, syllables=SYLLABLES):
    """Generate lines of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark, texts, sources=None, ids=None):
    texts = list(texts)
    rows = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return literal_rows(spark, SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def read_parquet_rows(data_dir, table):
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that its values are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_components(ids, edges):
    """Map each id to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in ids}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
