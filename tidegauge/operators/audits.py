"""Cross-stage consistency checks for the flows, briefings, anomaly monitor and registry."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    split,
    when,
)

from tidegauge.functions.days import local_instant, parse_iso_date, seconds_between
from tidegauge.functions.text import reports_anomaly
from tidegauge.operators.registry import ENTRY_SEPARATOR, EVENT_KEY, entry_key
from tidegauge.settings import PUBLISHER_ADDRESS, TIME_ZONE

_STAGES = ("flows", "briefing", "attestation")
_UNPROTECTED_FIELDS = ("has_anomaly", "evidence_rows", "model", "uri")


def verify_digests(records: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare attestation records with the registry's digests: match, mismatch, unpublished or orphan."""
    status = (
        when(isnull("registry_hash"), "unpublished")
        .when(isnull("briefing_hash"), "orphan")
        .when(col("briefing_hash") == col("registry_hash"), "match")
        .otherwise("mismatch")
    )
    return (
        records.select(entry_key(), col("summary_hash").alias("briefing_hash"))
        .join(digests, "entry", "full")
        .select(
            "entry",
            status.alias("status"),
            "briefing_hash",
            "registry_hash",
            "block_number",
        )
    )


def verify_fields(records: DataFrame, published_fields: DataFrame) -> DataFrame:
    """List the mismatched fields for each registry entry from ``get_current_fields`` whose digest matches.

    The digest covers only the text, so it does not protect the flag, evidence count, model or URI.
    """
    mismatched_fields = (
        when(expr(f"NOT record.{name} <=> event.{name}"), name)
        for name in _UNPROTECTED_FIELDS
    )
    return (
        records.select("*", entry_key())
        .alias("record")
        .join(published_fields.alias("event"), ["entry", "summary_hash"])
        .select(
            "record.day",
            "record.chain",
            "tx_hash",
            concat_ws(", ", *mismatched_fields).alias("differing_fields"),
        )
    )


def compute_publication_delays(
    records: DataFrame, events: DataFrame, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute, per chain, how many briefing digests were ever published and the delay from the end of their day.

    A digest proves only that the text existed by its first publication, so a long delay weakens it.
    """
    first_published = events.groupBy(entry_key(), "summary_hash").agg(
        F.min("block_timestamp").alias("published_at")
    )
    day_end = local_instant(date_add(col("day").cast("date"), 1), time.min, time_zone)
    delay_hours = seconds_between(day_end, "published_at") / 3600
    return (
        records.select("*", entry_key())
        .join(first_published, ["entry", "summary_hash"], "left")
        .groupBy("chain")
        .agg(
            count("*").alias("briefings"),
            count("published_at").alias("published"),
            count_if(delay_hours <= 24).alias("within_a_day"),
            avg(delay_hours).alias("mean_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def find_conflicting_events(
    events: DataFrame, records: DataFrame, publisher: str = PUBLISHER_ADDRESS
) -> DataFrame:
    """Return the events whose published digest differs from the stored briefing's."""
    expected_hashes = records.select(
        "day", "chain", col("summary_hash").alias("briefing_hash")
    )
    return (
        events.join(expected_hashes, ["day", "chain"])
        .filter("summary_hash <> briefing_hash")
        .select(
            *EVENT_KEY,
            *("block_number", "day", "chain", "sender"),
            (col("sender") != publisher.lower()).alias("by_stranger"),
            col("summary_hash").alias("published_hash"),
            "briefing_hash",
        )
    )


def compute_flag_agreement(briefings: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute, per chain, the confusion matrix and agreement rate of briefing-text and monitor anomaly flags."""
    flagged_days = (
        anomalies.filter("is_anom_bridge")
        .select("day", "chain", "is_anom_bridge")
        .distinct()
    )
    text_flag = col("in_text")
    monitor_flag = isnotnull("is_anom_bridge")
    return (
        briefings.select(
            "day", "chain", reports_anomaly("summary_text").alias("in_text")
        )
        .join(flagged_days, ["day", "chain"], "left")
        .groupBy("chain")
        .agg(
            count("*").alias("briefings"),
            count_if(text_flag & monitor_flag).alias("both_flags"),
            count_if(text_flag & ~monitor_flag).alias("text_only"),
            count_if(~text_flag & monitor_flag).alias("monitor_only"),
            count_if(~text_flag & ~monitor_flag).alias("neither"),
        )
        .withColumn("agreement", expr("(both_flags + neither) / briefings"))
    )


def find_missing_days(
    flows: DataFrame, briefings: DataFrame, digests: DataFrame
) -> DataFrame:
    """Find date ranges with no data per chain and stage, starting from the chain's first day with flows.

    Gaps are derived from each stored day and the next, so no date spine is needed.
    """
    flow_days = flows.select("chain", "day").distinct()
    key_parts = split("entry", f"[{ENTRY_SEPARATOR}]", 2)
    attested_days = digests.select(
        get(key_parts, 1).alias("chain"), parse_iso_date(get(key_parts, 0)).alias("day")
    )
    date_ranges = (
        flow_days.groupBy("chain")
        .agg(date_sub(F.min("day"), 1).alias("eve"))
        .withColumn("end", flow_days.agg(F.max("day")).scalar())
    )

    # Add a sentinel row for the day before each chain's first day, so that leading gaps are detected too.
    present_days = date_ranges.select(
        "chain", col("eve").alias("day"), explode(lit(list(_STAGES))).alias("stage")
    )
    for stage, stage_df in zip(_STAGES, (flow_days, briefings, attested_days)):
        present_days = present_days.unionByName(
            stage_df.select("chain", "day", lit(stage).alias("stage"))
        )

    next_present_day = lead("day").over(
        Window.partitionBy("chain", "stage").orderBy("day")
    )
    return (
        present_days.join(date_ranges, "chain")
        .filter("day BETWEEN eve AND end")
        .select(
            "chain",
            "stage",
            date_add("day", 1).alias("first_day"),
            coalesce(date_sub(next_present_day, 1), "end").alias("last_day"),
        )
        .withColumn("days", date_diff("last_day", "first_day") + 1)
        .filter("days > 0")
    )
