"""Proofs: human-readable records of publish transactions, decoded from receipts or parsed from saved files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from tidegauge import schemas
from tidegauge.functions import abi, strict_json
from tidegauge.functions.text import normalize_tx_hash
from tidegauge.operators.registry import is_publish_log, with_decoded_fields
from tidegauge.operators.rows import evaluate_once
from tidegauge.settings import REGISTRY_ADDRESS
from tidegauge.sources.sizing import prepare_skewed_join, prefilter_by_broadcast

# Must match the field order of schemas.PROOF_RECORD.
PROOF_COLUMNS = ("contract", "tx_hash", "block_number", *abi.FIELDS)

_PROVEN = "proven"


def evaluate_proof_requests(
    requests: DataFrame, receipts: DataFrame, contract: str | None = None
) -> DataFrame:
    """Return one row per requested transaction that has a receipt, with its proof or a failure ``status``.

    Only the first publish log of each receipt is used, restricted to ``contract`` if given.
    """
    first_log = get(F.filter("logs", lambda log: is_publish_log(log, contract)), 0)
    first_topics = transform(
        "logs", lambda log: coalesce(get(log["topics"], 0), lit(""))
    )
    no_log = isnull("log")
    # Deduplicate both sides before the join so that a frequent hash does not cause skew.
    hashes = requests.select(
        normalize_tx_hash(col("tx_hash")).alias("tx_hash")
    ).distinct()
    matched_receipts = (
        prefilter_by_broadcast(receipts, hashes, "tx_hash")
        .withColumn("log", first_log)
        .select(
            "tx_hash",
            "block_number",
            "log",
            when(no_log, concat_ws(", ", first_topics)).alias("topics_seen"),
        )
        .dropDuplicates(["tx_hash"])
        .join(hashes, "tx_hash", "left_semi")
    )
    status = (
        when(no_log, "no_matching_log")
        .when(col("valid"), _PROVEN)
        .otherwise("undecodable")
    )
    return (
        with_decoded_fields(matched_receipts, col("log.data"))
        .withColumn("contract", col("log.address"))
        .select(*PROOF_COLUMNS, status.alias("status"), "topics_seen")
    )


def select_proofs(evaluated: DataFrame) -> DataFrame:
    """Select the successfully decoded proofs from the output of ``evaluate_proof_requests``."""
    return evaluated.filter(col("status") == _PROVEN).select(*PROOF_COLUMNS)


def find_unproven_requests(requests: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the requests that produced no proof, with the reason in ``status``."""
    status = when(isnull("tx_hash"), "no_hash").otherwise(
        coalesce("status", lit("no_receipt"))
    )
    return (
        requests.withColumn("tx_hash", normalize_tx_hash(col("tx_hash")))
        .join(prepare_skewed_join(evaluated), "tx_hash", "left")
        .select("lookup_id", "tx_hash", status.alias("status"), "topics_seen")
        .filter(col("status") != _PROVEN)
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into ``PROOF_COLUMNS``, which are all null unless the file is ``valid``.

    A valid file is a single JSON object with all ten fields, each of the expected JSON type.
    """
    record_schema = schemas.struct_type(schemas.PROOF_RECORD)
    parsed = evaluate_once(
        strict_json.with_object_fields(
            files, "fields", col("content"), record_schema.names
        ),
        {
            name: strict_json.get_typed_value(
                col(f"fields.{field.name}"), field.dataType.simpleString()
            )
            for name, field in zip(PROOF_COLUMNS, record_schema)
        },
    )
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in PROOF_COLUMNS))
    return parsed.withColumn("tx_hash", lower("tx_hash")).select(
        *files.columns,
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in PROOF_COLUMNS),
    )


def get_latest_saved_proofs(parsed_files: DataFrame) -> DataFrame:
    """Return one proof per transaction, from the most recently modified valid file."""
    latest_proof = max_by(struct(*PROOF_COLUMNS), struct("modified_at", "file_name"))
    return (
        parsed_files.filter("valid")
        .groupBy("tx_hash")
        .agg(latest_proof.alias("proof"))
        .select("proof.*")
    )


def merge_proofs(saved: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert decoded proofs into saved proofs by transaction hash, recording the ``action`` taken."""

    def nest_as_struct(proofs: DataFrame, name: str) -> DataFrame:
        return proofs.select("tx_hash", struct(*PROOF_COLUMNS).alias(name))

    action = (
        when(isnull("decoded"), "kept")
        .when(isnull("saved"), "inserted")
        .otherwise("replaced")
    )
    return (
        nest_as_struct(saved, "saved")
        .join(nest_as_struct(decoded, "decoded"), "tx_hash", "full")
        .select(coalesce("decoded", "saved").alias("proof"), action.alias("action"))
        .select("proof.*", "action")
    )


def verify_proofs(
    saved: DataFrame, receipts: DataFrame, contract: str | None = None
) -> DataFrame:
    """Verify saved proofs against on-chain receipts, since files can be edited but receipts are immutable.

    ``status`` is confirmed, contradicted (see ``differing_fields``), or the reason no comparison was
    possible. Hex values are compared case-insensitively.
    """

    def name_if_mismatched(name: str) -> Column:
        normalize = lower if name in ("contract", "summary_hash") else col
        return when(
            ~normalize(f"saved.{name}").eqNullSafe(normalize(f"decoded.{name}")), name
        )

    is_proven = col("status") == _PROVEN
    differing_fields = concat_ws(
        ", ", *(name_if_mismatched(name) for name in PROOF_COLUMNS if name != "tx_hash")
    )
    match_status = when(differing_fields == "", "confirmed").otherwise("contradicted")
    return (
        saved.alias("saved")
        .join(
            evaluate_proof_requests(saved, receipts, contract).alias("decoded"),
            "tx_hash",
            "left",
        )
        .select(
            "tx_hash",
            "saved.day",
            "saved.chain",
            coalesce(when(is_proven, match_status), "status", lit("no_receipt")).alias(
                "status"
            ),
            when(is_proven, differing_fields).alias("differing_fields"),
        )
    )


def to_records(proofs: DataFrame) -> DataFrame:
    """Rename the proof columns to their JSON field names."""
    return proofs.select(*PROOF_COLUMNS).toDF(
        *schemas.struct_type(schemas.PROOF_RECORD).names
    )


def from_records(records: DataFrame) -> DataFrame:
    """Rename the JSON fields to ``PROOF_COLUMNS``; the inverse of ``to_records``."""
    return records.select(*schemas.struct_type(schemas.PROOF_RECORD).names).toDF(
        *PROOF_COLUMNS
    )


def build_registry_view(
    proofs: DataFrame, contract: str = REGISTRY_ADDRESS
) -> DataFrame:
    """Return the latest digest per day and chain from proofs alone. ``digests`` above 1 indicates a conflict.

    Proofs do not record their position within a block, so ties are broken by the highest transaction hash.
    """
    return (
        proofs.filter(lower("contract") == contract.lower())
        .withColumn("summary_hash", lower("summary_hash"))
        .groupBy("day", "chain")
        .agg(
            F.max(struct("block_number", "tx_hash", "summary_hash")).alias("latest"),
            count("*").alias("proofs"),
            count_distinct("summary_hash").alias("digests"),
        )
        .select(
            "day",
            "chain",
            "latest.summary_hash",
            "latest.tx_hash",
            "latest.block_number",
            "proofs",
            "digests",
        )
    )
