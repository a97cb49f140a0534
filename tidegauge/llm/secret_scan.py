"""Detect credentials in text and distinguish real secrets from examples by how widely they occur.

A key from a tutorial appears under many unrelated owners, while a leaked key appears under one or a few.
Candidates are extracted per row, and only their digests are stored, shuffled and counted, never their raw
values. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidegauge.llm.expressions import bind_once, null_to_empty, prefix_scan
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prepare_skewed_join


@dataclass(frozen=True)
class Detector:
    """Regex rule for one kind of secret.

    Capture group ``group`` of each leftmost, non-overlapping match is a candidate if it has at least
    ``min_length`` characters. The group must end where the match ends. Candidates from a ``tentative``
    detector are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    # Long tokens that mix digits, lowercase and uppercase letters, as most API keys do.
    Detector(
        "opaque",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
        tentative=True,
    ),
)
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|123456789|(.)\1{7}"
MASK = "[SECRET]"

LIVE, EXAMPLE, WEAK = "live", "example", "weak"


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the minimum counts of both for a candidate to be classified as an example."""

    repository_column: str = "doc_id"
    owner_column: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each input row's id and ``findings``, with findings sorted by start offset and then by detector.

    A finding has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), the ``digest``
    of its value, the counts of ``repositories`` and ``owners`` that contain the value across the corpus, and a
    ``verdict``: ``example`` if it is widely copied, otherwise ``live`` if it looks generated, otherwise ``weak``.
    ``start`` is the offset of the value; ``match_start`` is that of the full match, such as an assignment's name.

    Null and empty texts have no findings. All null owners count as one owner, and an owner's null
    repositories as one repository, so duplicate rows inflate neither count. Other columns are ignored.
    """
    scanned_df = ScratchFolder(documents.sparkSession).save(
        documents.select(
            col(id_column).alias("id"),
            monotonically_increasing_id().alias("row"),
            col(ownership.repository_column).alias("repository"),
            col(ownership.owner_column).alias("owner"),
            concat(
                *(
                    _find_candidates(null_to_empty("text"), *entry)
                    for entry in enumerate(detectors)
                )
            ).alias("candidates"),
        )
    )
    candidates = scanned_df.select("row", "repository", "owner", inline("candidates"))
    repo_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = repo_counts.groupBy("digest").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )

    is_example = (col("repositories") >= ownership.example_repositories) & (
        col("owners") >= ownership.example_owners
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_generated"), LIVE).otherwise(WEAK)
    )
    finding = struct(
        "start",
        "detector",
        "kind",
        "end",
        "digest",
        "repositories",
        "owners",
        verdict.alias("verdict"),
        "match_start",
    )
    findings = (
        candidates.join(prepare_skewed_join(digest_counts), "digest")
        .filter(~col("tentative") | (verdict == LIVE))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned_df.join(findings, "row", "left").select(
        col("id").alias(id_column), coalesce("findings", array()).alias("findings")
    )


def redact(text: Column | str, findings: Column | str, mask: str = MASK) -> Column:
    """Replace each finding in the text with ``mask``, merging overlapping findings into a single mask.

    ``findings`` must be sorted by ``start``. If it is null or empty, the text is unchanged.
    """

    def mask_spans(characters: Column, spans: Column) -> Column:
        def join_segments(running_max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
                gap = array_join(
                    F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
                )
                return when(span["start"] >= prev_end, concat(gap, lit(mask)))

            suffix = F.slice(
                characters, array_max(running_max_ends) + 1, size(characters)
            )
            return concat_ws("", transform(spans, build_segment), suffix)

        return bind_once(prefix_scan(spans["end"], greatest), join_segments)

    masked = zip_with(array(split(text, "")), array(findings), mask_spans)[0]
    return when(size(findings) > 0, masked).otherwise(coalesce(text))


def _find_candidates(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return the detector's candidates in ``text`` with their offsets.

    Spark's regex extraction returns no offsets, so they are computed as a prefix sum of gap and match lengths.
    """
    pattern = lit(detector.pattern)

    def to_span(match: Column, end: Column) -> Column:
        return struct((end - length(match)).alias("start"), end.alias("end"))

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, prefix_scan(segment_lengths, lambda acc, x: acc + x), to_span
        )

    def build_candidate(value: Column, match_span: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.tentative).alias("tentative"),
            match_span["start"].alias("match_start"),
            (match_span["end"] - length(value)).alias("start"),
            match_span["end"].alias("end"),
            sha2(value, 256).alias("digest"),
            _looks_generated(value).alias("looks_generated"),
        )

    match_spans = bind_once(regexp_extract_all(text, pattern, 0), compute_spans)
    candidates = zip_with(
        regexp_extract_all(text, pattern, detector.group), match_spans, build_candidate
    )
    valid_candidates = F.filter(
        candidates, lambda span: span["end"] - span["start"] >= detector.min_length
    )
    return when(text.rlike(detector.pattern), valid_candidates).otherwise(array())


def _looks_generated(value: Column) -> Column:
    """Check that a value has at least 12 characters (at least 8 distinct), a letter, a digit and no placeholder."""
    is_complex = (length(value) >= 12) & (size(array_distinct(split(value, ""))) >= 8)
    return (
        is_complex
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
