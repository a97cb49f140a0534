"""Queries for publication proofs, decoded from receipts on request or read from the file archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tidegauge.jobs.proofs import decode_transactions, merge_archive, read_archive
from tidegauge.operators import proofs
from tidegauge.settings import REGISTRY_ADDRESS
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.scratch import materialize
from tidegauge.sources.sizing import spread
from tidegauge.sources.warehouse import Warehouse


def proof_decode_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job and return the saved proof for each requested transaction.

    A proof is decoded from the registry's first publish log in the transaction. Hashes are case-insensitive
    and the 0x prefix is optional. Requests without a proof are logged; see ``unmatched_transactions``.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    return decode_transactions(
        warehouse, inputs.proof_requests(), inputs.receipts(), REGISTRY_ADDRESS
    ).proofs


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proof requests that produced no proof, with the failure reason.

    ``status`` is no_hash, no_receipt, no_matching_log or undecodable. If no log matches,
    ``topics_seen`` lists the events that the transaction did emit.
    """
    inputs = InputTables(spark, data_dir)
    return proofs.find_unproven_requests(
        inputs.proof_requests(), _load_evaluated_requests(inputs)
    )


def proof_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved proof files into a typed table and flag the malformed ones.

    A file is ``valid`` if it is a single JSON object with all ten fields correctly typed. Invalid files
    have null fields in the result and are quarantined with their raw text.
    """
    return read_archive(
        Warehouse.sandbox(spark), spread(InputTables(spark, data_dir).proof_files())
    ).drop("modified_at")


def proof_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge saved and newly decoded proofs into one dataset, deduplicated by transaction.

    Decoded proofs take precedence over saved ones, and newer files over older ones. The rows are read back
    from the JSON dataset, with ``action`` set to inserted, replaced or kept.
    """
    inputs = InputTables(spark, data_dir)
    return merge_archive(
        Warehouse.sandbox(spark),
        spread(inputs.proof_files()),
        proofs.select_proofs(_load_evaluated_requests(inputs)),
    )


def registry_from_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the latest digest per day and chain from saved proofs only, with conflict counts.

    This covers periods with no available receipts. The proof with the highest block number is used;
    ``digests`` greater than 1 means that the entry was overwritten.
    """
    return proofs.build_registry_view(
        proofs.get_latest_saved_proofs(
            proofs.parse_files(spread(InputTables(spark, data_dir).proof_files()))
        )
    )


def saved_proof_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each saved proof against the receipts and report mismatched fields.

    Files can be edited, but receipts are immutable. Covers archived and reader-submitted proofs, using the
    latest file per transaction. If a proof cannot be compared, ``status`` gives the reason.
    """
    inputs = InputTables(spark, data_dir)
    submitted_files = inputs.recent_proof_files().withColumn(
        "file_name", concat(lit("recent/"), "file_name")
    )
    saved_proofs = materialize(
        proofs.get_latest_saved_proofs(
            proofs.parse_files(spread(inputs.proof_files().union(submitted_files)))
        )
    )
    return proofs.verify_proofs(saved_proofs, inputs.receipts(), REGISTRY_ADDRESS)


def _load_evaluated_requests(inputs: InputTables) -> DataFrame:
    return proofs.evaluate_proof_requests(
        inputs.proof_requests(), inputs.receipts(), REGISTRY_ADDRESS
    )
