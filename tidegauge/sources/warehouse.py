"""Table definitions and access for the warehouse directory that the batch jobs maintain."""

from collections import defaultdict
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tidegauge import schemas
from tidegauge.sources.folders import Folder
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import (
    DerivedPartition,
    Retention,
    Table,
    TableSpec,
    partition_by_month,
    partition_by_period,
    partition_by_shard,
)

# Deduplication key for transfers: every input column except the ingestion timestamp.
TRANSFER_KEY = (
    "transaction_hash",
    "log_index",
    "block_number",
    "block_timestamp",
    "token_address",
    "from_address",
    "to_address",
    "value",
)

TRANSFERS = TableSpec(
    "token_transfers",
    f"{schemas.TRANSFERS}, day date",
    keys=TRANSFER_KEY,
    partition_by=("day",),
    cluster_by=("block_timestamp",),
)

BAD_TRANSFERS = TableSpec(
    "bad_transfers",
    f"{schemas.TRANSFERS}, unreadable_line string, reason string, copies bigint",
    keys=(*TRANSFER_KEY, "unreadable_line"),
    partition_by=(partition_by_period("block_timestamp", days=30),),
)

ADDRESS_BOOK = TableSpec("address_book", schemas.ADDRESS_BOOK)

FLOWS_DAILY = TableSpec(
    "flows_daily",
    schemas.FLOWS,
    keys=("day", "chain", "bridge", "token_symbol"),
    partition_by=("day",),
    cluster_by=("chain", "bridge", "token_symbol"),
)

FLOWS_DATA = replace(FLOWS_DAILY, name="flows_data")

# Flows computed by each end-to-end pipeline run, partitioned by the SHA-256 of the run name.
SEQUENCE_FLOWS = TableSpec(
    "sequence_flows",
    f"{schemas.FLOWS}, run string",
    partition_by=("run",),
    cluster_by=("day",),
)

# Snapshot of each day's state before a pipeline repair, partitioned by the SHA-256 of the repair name.
BEFORE_REPAIR = TableSpec(
    "days_before_repair",
    "day date, chain string, old_route string, old_summary_hash string, old_evidence_rows bigint, run string",
    partition_by=("run",),
)

REJECTED_LEGS = TableSpec(
    "rejected_legs",
    """transaction_hash string, log_index bigint, day date, chain string, bridge string,
       token_symbol string, value string, decimals string, reason string""",
    partition_by=("day", "chain"),
)

BACKFILL_CHANGES = TableSpec(
    "backfill_changes",
    "run_id string, day date, chain string, bridge string, token_symbol string, action string",
    keys=("run_id", *FLOWS_DAILY.keys),
    partition_by=(partition_by_month("day"),),
)

WALLET_SKETCHES = TableSpec(
    "wallet_sketches",
    "day date, bridge string, token_symbol string, legs bigint, wallets binary",
    partition_by=("day",),
    cluster_by=("bridge", "token_symbol"),
)

BRIEFINGS = TableSpec(
    "daily_briefings",
    schemas.BRIEFINGS,
    keys=("day", "chain"),
    partition_by=("day",),
    cluster_by=("chain",),
)

# All revisions that a run adds for a (day, chain) share the same evidence, so only the last stores the snapshot.
BRIEFING_REVISIONS = TableSpec(
    "briefing_revisions",
    f"{schemas.BRIEFINGS}, request_id bigint, revision int, fallback boolean, summary_hash string, changed boolean",
    keys=("day", "chain", "request_id"),
    partition_by=("day",),
    cluster_by=("chain", "revision"),
)

INVALID_REQUESTS = TableSpec(
    "invalid_requests",
    schemas.BRIEFING_REQUESTS,
    keys=("request_id", "received_at"),
    partition_by=(partition_by_period("received_at", days=30),),
)

MODEL_TEXTS = TableSpec(
    "model_texts",
    "day date, chain string, request_id bigint, model string, reply_text string",
    keys=("day", "chain", "request_id"),
    partition_by=(partition_by_month("day"),),
    cluster_by=("day", "chain"),
)

OUTBOX = TableSpec(
    "outbox",
    "day date, chain string, request_id bigint, message string, was_cut boolean",
    keys=("day", "chain", "request_id"),
    partition_by=(partition_by_month("day"),),
    cluster_by=("day", "chain"),
)

ATTESTATIONS = TableSpec(
    "attestations",
    """day string, chain string, summary_hash string, has_anomaly boolean, evidence_rows bigint,
       model string, uri string""",
    keys=("day", "chain"),
    partition_by=(partition_by_month("day"),),
    cluster_by=("day", "chain"),
)

PUBLISH_CALLS = TableSpec(
    "publish_calls",
    f"{ATTESTATIONS.schema}, nonce bigint, registry_key string, call_data string, queued_in_run int",
    keys=("day", "chain", "summary_hash"),
    partition_by=(partition_by_month("day"),),
    cluster_by=("nonce",),
)

# Partition entries by their ``day`` value. Anyone can publish an arbitrary string, so malformed values share a partition.
_DAY_PATTERN = "^20[0-9]{2}-(0[1-9]|1[0-2])-([0-2][0-9]|3[01])"
_NAMED_DAY_PARTITION = DerivedPartition(
    "named_day", f"if(day RLIKE '{_DAY_PATTERN}', left(day, 10), 'other')"
)

# The last four columns support incremental streaming updates: the event's remaining on-chain ordering keys, the
# last block included in a rebuild, and the ID of the micro-batch that last updated the row.
REGISTRY_STATE = TableSpec(
    "registry_state",
    """registry_key string, day string, chain string, summary_hash string, tx_hash string,
       block_number bigint, publish_count bigint, log_index int, position int, rebuilt_through bigint, batch bigint""",
    keys=("registry_key",),
    partition_by=(_NAMED_DAY_PARTITION,),
    cluster_by=("registry_key",),
)

BLOCK_RANGE_PARTITION = DerivedPartition("blocks", "string(block_number div 1000000)")

UNDECODABLE_EVENTS = TableSpec(
    "undecodable_events",
    "tx_hash string, position int, block_number bigint, sender string, data string",
    keys=("tx_hash", "position"),
    partition_by=(BLOCK_RANGE_PARTITION,),
)

# The shard count is stored with each dataset; see ``jobs.proofs.open_proof_table``.
DEFAULT_PROOF_SHARDS = 16
PROOFS = TableSpec(
    "proofs",
    schemas.PROOF_RECORD,
    keys=("txHash",),
    partition_by=(partition_by_shard("txHash", DEFAULT_PROOF_SHARDS),),
    file_format="json",
)

FAILED_LOOKUPS = TableSpec(
    "failed_proof_lookups",
    "tx_hash string, status string, topics_seen string",
    keys=("tx_hash", "status"),
    partition_by=(partition_by_shard("tx_hash", 16),),
)

INVALID_PROOF_FILES = TableSpec(
    "invalid_proof_files",
    schemas.PROOF_FILES,
    keys=("file_name", "content"),
    partition_by=(partition_by_shard("file_name", 16),),
)


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist. Treating it as empty would hide a mistyped path."""


class Warehouse:
    """A root directory with one subdirectory per table.

    Streaming jobs replace partitions continuously. If ``keep_replaced`` is set, backups of partitions written
    through this instance are retained only for that many subsequent writes to their table.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_replaced: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._retentions = defaultdict(
            lambda: None if keep_replaced is None else Retention(keep_replaced)
        )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse for trial runs. It is deleted on application exit."""
        return cls(spark, ScratchFolder(spark).folder.path)

    def table(self, spec: TableSpec) -> Table:
        """Open a table as its sole writer, creating it if it is missing and recovering any interrupted write."""
        table = Table(spec, self.folder / spec.name, self._retentions[spec.name])
        table.ensure()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without creating it or recovering interrupted writes, for jobs that do not write to it."""
        table = Table(spec, self.folder / spec.name)
        if not table.folder.exists():
            raise MissingTableError(
                f"{self.folder.path} has no table {spec.name}; run the job that writes it first"
            )
        if table.unpublished():
            raise RuntimeError(
                f"{spec.name} is being rewritten; wait for its job, or run it again if it was stopped"
            )
        return table.read()
