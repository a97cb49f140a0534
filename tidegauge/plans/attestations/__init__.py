"""Queries that build digests and publish calls from stored briefings and audit them against the registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegauge.jobs.attestations import run_attestations, run_catch_up
from tidegauge.jobs.sequence import run_sequence
from tidegauge.operators import audits
from tidegauge.operators.attestations import attest, get_next_nonce
from tidegauge.operators.registry import (
    get_current_digests,
    get_current_fields,
    decode_valid_events,
)
from tidegauge.settings import CHAIN
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.sizing import spread
from tidegauge.sources.warehouse import PUBLISH_CALLS, Warehouse


def attestation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest, anomaly flag and evidence count of each stored briefing.

    ``summary_hash`` is the Keccak-256 hash of the text only, and ``has_anomaly`` is derived from the text.
    ``evidence_rows`` is the number of rows in the snapshot, or 0 if it is not a complete JSON array.
    """
    return attest(spread(InputTables(spark, data_dir).briefings()))


def attestation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an encoded publish call with a nonce for every stored briefing.

    Each row of ``attestation_records`` gets a ``nonce`` ordered by day and chain, a ``registry_key`` and
    ABI-encoded ``call_data``. The calls are queued for an external signer; nothing is signed or sent.
    """
    briefings = spread(InputTables(spark, data_dir).briefings())
    return run_attestations(
        Warehouse.sandbox(spark), briefings, first=date.min, last=date.max
    ).drop("queued_in_run")


def attestation_queue_run(
    spark: SparkSession, data_dir: str, chain: str = CHAIN
) -> DataFrame:
    """Attest a chain's latest day, then all of its days, and return the signer's queue.

    Nonces start at the publisher's transaction count. The second run leaves the first run's call unchanged
    and continues the sequence, so no nonce is duplicated or skipped.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    briefings = inputs.briefings()
    next_nonce = get_next_nonce(inputs.receipts())
    latest_day = briefings.filter(col("chain") == chain).agg(F.max("day")).first()[0]
    run_attestations(warehouse, briefings, day=latest_day, chain=chain, sent=next_nonce)
    run_attestations(
        warehouse,
        briefings,
        first=date.min,
        last=date.max,
        chain=chain,
        sent=next_nonce,
    )
    return warehouse.read(PUBLISH_CALLS).select(
        "day", "chain", "queued_in_run", "nonce", "summary_hash", "call_data"
    )


def attestation_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return briefings whose digest is missing from the registry, with the publisher's next nonces.

    ``reason`` is unpublished, or outdated if the registry has a different digest. Calls are queued as in
    ``attestation_run``; once they are mined, a rerun returns no rows.
    """
    inputs = InputTables(spark, data_dir)
    calls = run_catch_up(
        Warehouse.sandbox(spark), spread(inputs.briefings()), inputs.receipts()
    )
    return calls.select("day", "chain", "summary_hash", "reason", "nonce")


def transfers_to_attestations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's template briefing and attestation end to end from raw transfers.

    Flows, briefings and attestation records are persisted at each stage, and anomalies are scored from the
    newly computed flows. Returns one row per day with flows.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    return run_sequence(
        warehouse,
        inputs.transfers(),
        inputs.tokens(),
        inputs.address_book(),
        run_id="all days",
    )


def briefing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored briefings with the registry as matching, altered, unpublished or orphaned.

    Returns one row per entry (``day|chain``) on either side. A mismatch means that the text was modified
    after publication, or that a different digest has been published since.
    """
    inputs = InputTables(spark, data_dir)
    return audits.verify_digests(
        attest(spread(inputs.briefings())), get_current_digests(inputs.receipts())
    )


def published_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the published fields of briefings whose digest matches the registry.

    The digest covers only the text, so anyone can republish it with an incorrect flag, evidence count, model
    or URI. ``differing_fields`` lists the mismatched fields and is empty if all match.
    """
    inputs = InputTables(spark, data_dir)
    return audits.verify_fields(
        attest(spread(inputs.briefings())),
        get_current_fields(decode_valid_events(inputs.receipts())),
    )


def attestation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per chain, the delay from the end of a briefing's day to its digest's first publication.

    A digest only proves that the text existed at publication time, so a late one is weak evidence.
    Briefings whose current text was never published are counted in ``briefings`` only.
    """
    inputs = InputTables(spark, data_dir)
    return audits.compute_publication_delays(
        attest(spread(inputs.briefings())), decode_valid_events(inputs.receipts())
    )


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a chain's flows, briefings or attestations are missing.

    Returns one row per chain, ``stage`` and range of consecutive missing days, from the chain's first flows
    to the last day in the flow table. Use it to plan backfills and catch-up runs.
    """
    inputs = InputTables(spark, data_dir)
    return audits.find_missing_days(
        inputs.flows(), inputs.briefings(), get_current_digests(inputs.receipts())
    )
