"""Build attestations: each briefing's digest and the unsigned contract call that publishes it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    lit,
    lower,
    nvl2,
    zeroifnull,
)

from tidegauge.functions import abi, strict_json
from tidegauge.functions.days import yesterday
from tidegauge.functions.keccak import keccak256
from tidegauge.functions.text import reports_anomaly
from tidegauge.operators.registry import entry_key
from tidegauge.operators.rows import range_bucket, with_running_totals
from tidegauge.settings import PUBLISHER_ADDRESS, TIME_ZONE


def select_briefings(
    briefings: DataFrame,
    day: date | None = None,
    first: date | None = None,
    last: date | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Filter briefings to ``day`` if given, else to ``first`` through ``last`` if both are given, else to yesterday."""
    if day or not (first and last):
        first = last = day or yesterday(time_zone)
    return briefings.filter(col("day").between(first.isoformat(), last.isoformat()))


def attest(briefings: DataFrame) -> DataFrame:
    """Build the seven-field attestation record for each briefing.

    The digest covers only the text, and the anomaly flag is derived from the text rather than the
    metrics. A snapshot that is not a complete JSON array counts as zero evidence rows.
    """
    return strict_json.with_array_length(
        briefings, "evidence_rows", col("source_rows_json")
    ).select(
        col("day").cast("string"),
        "chain",
        keccak256("summary_text").alias("summary_hash"),
        reports_anomaly("summary_text").alias("has_anomaly"),
        zeroifnull("evidence_rows").cast("bigint").alias("evidence_rows"),
        coalesce("model", lit("")).alias("model"),
        lit("").alias("uri"),
    )


def with_nonce(rows: DataFrame, first_nonce: int = 0) -> DataFrame:
    """Add a consecutive ``nonce`` ordered by day and chain, as an account's transactions require.

    To avoid shuffling all rows into one partition, only the counts per day and chain-name bucket are combined.
    """
    numbered = with_running_totals(
        rows.withColumn("calls", lit(1).cast("bigint")),
        keys=[],
        section=[col("day"), range_bucket(rows, col("chain"))],
        order=["chain"],
        measures=["calls"],
    )
    return numbered.select(
        *rows.columns, (col("calls_before") + first_nonce).alias("nonce")
    )


def publish_calls(records: DataFrame, first_nonce: int = 0) -> DataFrame:
    """Add the columns a signer needs to the output of ``attest``: ``nonce``, ``registry_key`` and ``call_data``."""
    return with_nonce(records, first_nonce).withColumns(
        {
            "registry_key": keccak256(entry_key()),
            "call_data": concat(lit(abi.PUBLISH_SELECTOR), abi.encode_fields()),
        }
    )


def find_pending_records(records: DataFrame, digests: DataFrame) -> DataFrame:
    """Return records whose digest is not current in the registry, with a ``reason``: unpublished or outdated."""
    return (
        records.select("*", entry_key())
        .join(digests, "entry", "left")
        .filter(~equal_null("summary_hash", "registry_hash"))
        .select(
            *records.columns,
            nvl2("registry_hash", lit("outdated"), lit("unpublished")).alias("reason")
        )
    )


def get_next_nonce(receipts: DataFrame, publisher: str = PUBLISHER_ADDRESS) -> int:
    """Return the number of transactions the account has sent. Failed transactions also consume a nonce."""
    return (
        receipts.filter(lower("from_address") == publisher.lower())
        .select("tx_hash")
        .distinct()
        .count()
    )
