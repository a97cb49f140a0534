"""Reconstruct the on-chain registry of briefing digests from the events in transaction receipts.

The registry stores each digest under the hash of an *entry* key, formatted as ``day|chain``. Any
account can publish, and the latest event takes precedence. Aggregations and joins use the unhashed
entry key, so only output rows need to be hashed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tidegauge.functions import abi
from tidegauge.functions.keccak import keccak256
from tidegauge.operators.rows import evaluate_once
from tidegauge.settings import REGISTRY_ADDRESS
from tidegauge.sources.scratch import materialize

ENTRY_SEPARATOR = "|"
UNSET_DIGEST = "0x" + "0" * 64

EVENT_KEY = ["tx_hash", "position"]
_CHAIN_ORDER = ("block_number", "log_index", "tx_hash", "position")


def entry_key() -> Column:
    """Build the registry entry key from the ``day`` and ``chain`` columns."""
    return concat(col("day").cast("string"), lit(ENTRY_SEPARATOR), "chain").alias(
        "entry"
    )


def is_publish_log(log: Column, contract: str | None) -> Column:
    """Check whether a log is a publish event, emitted by ``contract`` if given. Matching is case-insensitive."""
    topic_matches = lower(get(log["topics"], 0)) == abi.PUBLISH_TOPIC
    return (
        topic_matches & (lower(log["address"]) == contract.lower())
        if contract
        else topic_matches
    )


def with_decoded_fields(logs: DataFrame, data: Column) -> DataFrame:
    """Add the seven attestation fields decoded from ``data``. All are null when ``valid`` is false."""
    *prep_steps, fields = abi.build_decoding_steps(data)
    decoded = evaluate_once(
        reduce(lambda df, step: df.withColumns(step), prep_steps, logs), fields
    )
    valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in abi.TEXT_FIELDS))
    return decoded.select(
        *logs.columns,
        valid.alias("valid"),
        *(when(valid, col(n)).alias(n) for n in fields),
    )


def decode_events(receipts: DataFrame, contract: str | None = None) -> DataFrame:
    """Decode each publish log into one row, without deduplicating. ``receipts`` may be a stream.

    The raw ``data`` is retained only for events where ``valid`` is false.
    """
    logs = (
        receipts.select("*", posexplode("logs").alias("position", "log"))
        .filter(is_publish_log(col("log"), contract))
        .select(
            *EVENT_KEY,
            "log.log_index",
            "block_number",
            "block_timestamp",
            lower("log.address").alias("contract"),
            lower("from_address").alias("sender"),
            "log.data",
        )
    )
    data = col("data")
    return with_decoded_fields(logs, data).withColumn("data", when(~col("valid"), data))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove the duplicates that redelivered receipts leave in the output of ``decode_events``."""
    return events.dropDuplicates(EVENT_KEY)


def decode_valid_events(
    receipts: DataFrame, contract: str = REGISTRY_ADDRESS
) -> DataFrame:
    """Return the registry's valid events, which may include duplicates. ``receipts`` may be a stream."""
    return decode_events(receipts, contract).filter("valid").drop("data")


def get_distinct_valid_events(
    receipts: DataFrame, contract: str = REGISTRY_ADDRESS
) -> DataFrame:
    """Return the registry's valid events, deduplicated."""
    return deduplicate_events(decode_valid_events(receipts, contract))


def get_latest_entries(
    events: DataFrame, counted: Column | str | None = None
) -> DataFrame:
    """Return the latest event in chain order and the event count for each entry.

    Each row counts as one event, or as ``counted`` events if given. Duplicates affect only the count,
    so callers that do not need it can skip ``deduplicate_events``.
    """
    latest = F.max(struct(*_CHAIN_ORDER, "day", "chain", "summary_hash"))
    return (
        events.groupBy(entry_key())
        .agg(
            latest.alias("latest"),
            F.sum(lit(1) if counted is None else counted).alias("publish_count"),
        )
        .select(
            "entry",
            *(
                f"latest.{name}"
                for name in ("day", "chain", "summary_hash", "tx_hash", "block_number")
            ),
            "publish_count",
            "latest.log_index",
            "latest.position",
        )
    )


def get_current_digests(
    receipts: DataFrame, contract: str = REGISTRY_ADDRESS
) -> DataFrame:
    """Return each entry's current digest and the block that set it as ``entry, registry_hash, block_number``."""
    latest = get_latest_entries(decode_valid_events(receipts, contract))
    return latest.select(
        "entry", col("summary_hash").alias("registry_hash"), "block_number"
    )


def get_current_fields(events: DataFrame) -> DataFrame:
    """Return the transaction hash and all published fields of each entry's latest event."""
    latest = max_by(struct("tx_hash", *abi.FIELDS), struct(*_CHAIN_ORDER))
    return (
        events.groupBy(entry_key())
        .agg(latest.alias("latest"))
        .select("entry", "latest.*")
    )


def build_keyed_state(entries: DataFrame) -> DataFrame:
    """Replace ``entry`` in the output of ``get_latest_entries`` with the hashed key used on chain."""
    return entries.select(keccak256("entry").alias("registry_key"), "*").drop("entry")


def look_up_digests(targets: DataFrame, digests: DataFrame) -> DataFrame:
    """Look up each day and chain in the output of ``get_current_digests``, defaulting to 32 zero bytes."""
    return (
        targets.select("day", "chain", entry_key())
        .join(digests, "entry", "left")
        .select(
            "day",
            "chain",
            keccak256("entry").alias("registry_key"),
            isnotnull("registry_hash").alias("published"),
            coalesce("registry_hash", lit(UNSET_DIGEST)).alias("summary_hash"),
        )
    )


def summarize_publishers(events: DataFrame) -> DataFrame:
    """Summarize each sender's publishing activity and count the entries for which it is the latest publisher."""
    per_entry = materialize(
        events.groupBy(entry_key(), "sender").agg(
            count("*").alias("events"),
            F.min("block_number").alias("first_block"),
            F.max(struct(*_CHAIN_ORDER)).alias("latest"),
        )
    )
    current_entry_counts = (
        per_entry.groupBy("entry")
        .agg(max_by("sender", "latest").alias("sender"))
        .groupBy("sender")
        .agg(count("*").alias("entries_held"))
    )
    return (
        per_entry.groupBy("sender")
        .agg(
            F.min("first_block").alias("first_block"),
            F.max("latest.block_number").alias("last_block"),
            F.sum("events").alias("events"),
            count("*").alias("entries"),
        )
        .join(current_entry_counts, "sender", "left")
        .fillna(0, "entries_held")
    )


def build_version_history(
    events: DataFrame, blocks_per_bucket: int = 10_000
) -> DataFrame:
    """Build each entry's version history, treating consecutive events with the same digest as one version.

    An entry can have an unbounded number of events, so they are not sorted in a single task. Runs of
    equal digests are found within each block-range bucket (``section``), then merged across buckets.
    """
    runs = materialize(_find_runs_per_section(events, blocks_per_bucket))
    versioned_runs = runs.join(
        _compute_section_offsets(runs), ["entry", "section"]
    ).select("entry", (col("offset") + col("run")).alias("version"), "first", "events")
    # Also emit each run under the previous version, whose end block is this run's start block.
    version_refs = array(
        struct("version", lit(True).alias("own")),
        struct((col("version") - 1).alias("version"), lit(False).alias("own")),
    )
    is_own_version = col("own")
    return (
        versioned_runs.select("entry", "first", "events", inline(version_refs))
        .filter("version > 0")
        .groupBy("entry", "version")
        .agg(
            F.min(when(is_own_version, col("first"))).alias("first"),
            F.min(when(~is_own_version, col("first.block_number"))).alias("to_block"),
            F.sum(when(is_own_version, col("events"))).alias("publish_count"),
        )
        .select(
            "entry",
            col("version").cast("int"),
            "first.summary_hash",
            "first.sender",
            col("first.block_number").alias("from_block"),
            "to_block",
            "publish_count",
        )
    )


def _find_runs_per_section(events: DataFrame, blocks_per_bucket: int) -> DataFrame:
    """Return one row per run of equal digests in each entry and bucket, numbered from 1 in ``run``."""
    window = Window.partitionBy("entry", "section").orderBy(*_CHAIN_ORDER)
    starts_run = ~col("summary_hash").eqNullSafe(lag("summary_hash").over(window))
    return (
        events.select(
            "*",
            entry_key(),
            floor(col("block_number") / blocks_per_bucket).alias("section"),
        )
        .withColumn("starts_run", starts_run)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy("entry", "section", "run")
        .agg(
            F.min(struct(*_CHAIN_ORDER, "summary_hash", "sender")).alias("first"),
            count("*").alias("events"),
        )
    )


def _compute_section_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset that converts each bucket's run numbers to version numbers."""
    window = Window.partitionBy("entry").orderBy("section")
    continues_previous_run = (
        col("opening").eqNullSafe(lag("closing").over(window)).cast("int")
    )
    return (
        runs.groupBy("entry", "section")
        .agg(
            count("*").alias("runs"),
            min_by("first.summary_hash", "run").alias("opening"),
            max_by("first.summary_hash", "run").alias("closing"),
        )
        .withColumn("new_versions", col("runs") - continues_previous_run)
        .select(
            "entry",
            "section",
            (F.sum("new_versions").over(window) - col("runs")).alias("offset"),
        )
    )
