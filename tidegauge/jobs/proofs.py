"""Jobs that maintain the JSON proof dataset, which holds one record per transaction."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tidegauge import schemas
from tidegauge.concurrency import run_concurrently
from tidegauge.functions.text import normalize_tx_hash
from tidegauge.operators import proofs
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import prefilter_by_broadcast
from tidegauge.sources.tables import Table, partition_by_shard
from tidegauge.sources.warehouse import (
    DEFAULT_PROOF_SHARDS,
    FAILED_LOOKUPS,
    INVALID_PROOF_FILES,
    PROOFS,
    Warehouse,
)

_MAX_FILTER_HASHES = 100


class DecodeResult(NamedTuple):
    """The decoded proofs, and the unmatched requests with their failure reasons."""

    proofs: DataFrame
    unmatched: DataFrame


def decode_transactions(
    warehouse: Warehouse,
    hashes: DataFrame | list[str],
    receipts: DataFrame,
    contract: str | None = None,
) -> DecodeResult:
    """Decode and store the proof for each transaction in a list of hashes or a DataFrame of proof requests.

    Hashes without a proof are written to the failed lookups table with the reason.
    """
    if isinstance(hashes, list):
        if len(hashes) <= _MAX_FILTER_HASHES:
            # Filter on literals so that predicate pushdown lets the scan skip row groups.
            receipts = receipts.filter(
                col("tx_hash").isin(
                    [normalize_tx_hash(lit(raw_hash)) for raw_hash in hashes]
                )
            )
        hashes = literal_rows(
            warehouse.spark, schemas.PROOF_REQUESTS, enumerate(hashes)
        )
    evaluated = materialize(proofs.evaluate_proof_requests(hashes, receipts, contract))
    result = DecodeResult(
        proofs.select_proofs(evaluated),
        proofs.find_unproven_requests(hashes, evaluated),
    )
    run_concurrently(
        warehouse.spark,
        lambda: store_proofs(warehouse, result.proofs),
        lambda: warehouse.table(FAILED_LOOKUPS).insert_new(
            result.unmatched.drop("lookup_id").distinct()
        ),
    )
    return result


def read_archive(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse archived proof files and quarantine the invalid ones with their raw content."""
    invalid_content = when(~col("valid"), col("content"))
    parsed = materialize(
        proofs.parse_files(files).withColumn("content", invalid_content)
    )
    warehouse.table(INVALID_PROOF_FILES).insert_new(parsed.filter("NOT valid"))
    return parsed.drop("content")


def merge_archive(
    warehouse: Warehouse, files: DataFrame, decoded: DataFrame
) -> DataFrame:
    """Merge archived proof files and newly ``decoded`` proofs into the dataset.

    Decoded proofs are upserted; archived proofs are inserted only for transactions missing from the
    dataset. Returns the updated dataset with each record's ``action``: inserted, replaced or kept.
    """
    dataset = open_proof_table(warehouse)
    with ScratchFolder(warehouse.spark) as scratch:
        stored, decoded = scratch.save(
            proofs.from_records(dataset.read())
        ), scratch.save(decoded)
        new_file_proofs = proofs.get_latest_saved_proofs(
            read_archive(warehouse, files)
        ).join(stored, "tx_hash", "left_anti")
        matched = prefilter_by_broadcast(
            stored, decoded.select("tx_hash"), "tx_hash"
        ).join(decoded, "tx_hash", "left_semi")
        before = matched.select(
            "tx_hash", struct(*proofs.PROOF_COLUMNS).alias("before")
        )
        merged = materialize(
            proofs.merge_proofs(new_file_proofs, decoded).join(
                before, "tx_hash", "left"
            )
        )
    is_new = isnull("before")
    is_unchanged = struct(*proofs.PROOF_COLUMNS) == col("before")
    dataset.apply_changes(
        proofs.to_records(merged.filter(is_new)),
        proofs.to_records(merged.filter(~is_unchanged)),
    )
    actions = merged.select(
        "tx_hash", when(is_new, col("action")).otherwise("replaced").alias("action")
    )
    result = (
        read_proofs(warehouse).join(actions, "tx_hash", "left").fillna("kept", "action")
    )
    return result.select(*proofs.PROOF_COLUMNS, "action")


def store_proofs(warehouse: Warehouse, new_proofs: DataFrame) -> None:
    """Upsert proofs by transaction, replacing an existing record only if it differs."""
    with ScratchFolder(warehouse.spark) as scratch:
        open_proof_table(warehouse).insert_or_correct(
            proofs.to_records(new_proofs), lambda new, old: new != old, scratch
        )


def open_proof_table(warehouse: Warehouse, shards: int | None = None) -> Table:
    """Open the proof dataset for writing. The number of ``shards`` is persisted on creation and cannot change."""
    dataset = warehouse.table(PROOFS)
    shard_config_dir = dataset.folder / "_shards"
    if not shard_config_dir.names():
        (
            shard_config_dir
            / str(shards if shards and dataset.is_empty() else DEFAULT_PROOF_SHARDS)
        ).create()
    (stored_shards,) = map(int, shard_config_dir.names())
    if shards not in (None, stored_shards):
        raise ValueError(f"The proof dataset already has {stored_shards} shards")
    return warehouse.table(
        replace(PROOFS, partition_by=(partition_by_shard("txHash", stored_shards),))
    )


def read_proofs(warehouse: Warehouse) -> DataFrame:
    """Read the proof dataset, mapping JSON field names to column names."""
    return proofs.from_records(warehouse.read(PROOFS))
