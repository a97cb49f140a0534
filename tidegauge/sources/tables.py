"""Idempotent writes to plain, partitioned file-based tables.

Spark has no MERGE for Parquet or JSON, so an upsert writes new versions of the affected partitions
and renames them into place. Replaced partitions are backed up under ``_replaced`` in the table
directory, from where they can be restored. A ``Retention`` limits how many of its own versions a run keeps there;
files from earlier runs are never deleted.

The tables remain ordinary datasets that any engine can read. Each supports only one writer at a time.
Writes are not atomic across partitions, so a reader may see a partially published write.
"""

import logging
from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, isnull, lit, struct

from tidegauge.concurrency import run_concurrently
from tidegauge.schemas import struct_type
from tidegauge.sources.folders import Folder
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import estimate_size_bytes, prefilter_by_broadcast

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_WRITE_BYTES = 16 * 2**20
_SMALL_WRITE_TASKS = 32
_SPARE_FILES = 16
_TARGET_FILE_BYTES = 8 * 2**20

# Spark's readers skip names that begin with an underscore.
_STAGING_DIR = "_staged"
_COMPLETE_MARKER = "_complete"
_REPLACED_DIR = "_replaced"


class DerivedPartition(NamedTuple):
    """A partition column that is not in the table schema: it is computed on write and dropped on read."""

    name: str
    sql: str


def partition_by_month(day_sql: str) -> DerivedPartition:
    """Partition by month, for tables where daily partitions would produce tiny files."""
    return DerivedPartition("month", f"left(string({day_sql}), 7)")


def partition_by_period(timestamp_sql: str, days: int) -> DerivedPartition:
    """Partition by timestamp into periods of ``days`` days, independent of the session time zone."""
    return DerivedPartition(
        "period", f"string(unix_seconds({timestamp_sql}) div {days * 24 * 3600})"
    )


def partition_by_shard(key_sql: str, shards: int) -> DerivedPartition:
    """Hash-partition into a fixed number of shards, for tables without a reliable date column."""
    return DerivedPartition("shard", f"string(pmod(xxhash64({key_sql}), {shards}))")


def differs(new: Column, old: Column) -> Column:
    """Return a null-safe inequality predicate, so ``Table.insert_or_correct`` updates a row on any change."""
    return ~new.eqNullSafe(old)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout. Rows with equal ``keys`` must always map to the same partition."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str | DerivedPartition, ...] = ()
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"


@dataclass
class Retention:
    """Retention policy for partitions written by the current run: keeps backups from a table's last ``writes`` writes."""

    writes: int
    own_partitions: set[str] = field(default_factory=set)
    kept: deque[Folder] = field(default_factory=deque)

    def add(self, superseded: Folder) -> None:
        self.kept.append(superseded)
        while len(self.kept) > self.writes:
            expired = self.kept.popleft()
            expired.file_system.delete(expired.hadoop_path, True)


class Table:
    """A file-based table in a directory. Keys are compared as stored, using null-safe equality.

    Key-based writes evaluate their input more than once, so materialize expensive inputs first.
    """

    def __init__(
        self, spec: TableSpec, folder: Folder, retention: Retention | None = None
    ):
        self.spec = spec
        self.retention = retention
        self.folder = folder
        self.spark = folder.spark
        self._derived = [
            column
            for column in spec.partition_by
            if isinstance(column, DerivedPartition)
        ]
        self._levels = [
            column.name if isinstance(column, DerivedPartition) else column
            for column in spec.partition_by
        ]

    def ensure(self) -> None:
        """Create the table if it is missing, and recover any write that was interrupted while publishing."""
        self.folder.create()
        for staging_dir in self.unpublished():
            log.warning("%s: finishing a write that was stopped", self.spec.name)
            self._publish(staging_dir)

    def unpublished(self) -> list[Folder]:
        """Return the fully written staging directories that still contain unpublished partitions."""
        staging_dirs = (
            self.folder / _STAGING_DIR / name
            for name in (self.folder / _STAGING_DIR).names()
        )
        return [
            path
            for path in staging_dirs
            if (path / _COMPLETE_MARKER).exists()
            and _has_partitions(path, self._levels)
        ]

    def partitions(self) -> set[str]:
        """Return the existing values of the first partition column, as strings."""
        return set(_list_partition_folders(self.folder, self._levels[0]))

    def partition_values(self) -> Column:
        """Return an aggregate that collects the top-level partition values, bounded by the number of days or shards."""
        partition_col = self.spec.partition_by[0]
        value_sql = (
            partition_col.sql
            if isinstance(partition_col, DerivedPartition)
            else f"string({partition_col})"
        )
        return expr(f"collect_set(coalesce({value_sql}, '{_NULL_PARTITION}'))")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the ``partition_values`` of ``rows``. Triggers a Spark job."""
        return rows.agg(self.partition_values()).first()[0]

    def is_empty(self) -> bool:
        return all(name.startswith(("_", ".")) for name in self.folder.names())

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current table contents, optionally pruned to the given values of the first partition column.

        Files in pruned partitions are not listed.
        """
        if partitions is None:
            paths = [] if self.is_empty() else [self.folder.path]
        else:
            partition_dirs = _list_partition_folders(self.folder, self._levels[0])
            paths = [
                (self.folder / partition_dirs[value]).path
                for value in partition_dirs.keys() & map(str, partitions)
            ]
        if not paths:
            return literal_rows(self.spark, self.spec.schema)
        schema = ", ".join(
            [self.spec.schema, *(f"{column.name} string" for column in self._derived)]
        )
        reader = (
            self.spark.read.format(self.spec.file_format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        return reader.load(sorted(paths)).selectExpr(
            *struct_type(self.spec.schema).names
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        # A unique attempt ID keeps the commit from picking up files left behind by a killed run.
        attempt_id = uuid4().int % 2**31
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        existing_names = set(self.folder.names()) if self.retention else set()
        writer.mode("append").save(self.folder.path)
        if self.retention:
            self.retention.own_partitions |= set(self.folder.names()) - existing_names

    def replace_partitions(
        self, rows: DataFrame, covering: Collection[Sequence[object]] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may be read from this same table.

        ``covering`` lists partitions, each as a full sequence of partition values, to truncate if
        ``rows`` has no data for them.
        """
        with self._staging() as staging_dir:
            self._writer(rows).save(staging_dir.path)
            for path in _get_existing_partition_paths(
                self.folder, self._levels, covering
            ):
                (staging_dir / path).create()

    def insert_new(self, rows: DataFrame, among: DataFrame | None = None) -> None:
        """Append the rows whose key is not already in the table. Existing files are not rewritten.

        To avoid scanning whole partitions, pass as ``among`` a subset of existing rows that contains every possible match.
        """
        if not self.is_empty():
            rows = self._without_keys_of(
                rows, self._stored_near(rows) if among is None else among
            )
        self.append(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Update rows with matching keys and insert the rest. Keys are never deleted.

        Raises ``ValueError`` and leaves the table unchanged if ``rows`` contains duplicate keys.
        """
        with self._staging() as staging_dir:
            merged_df = updates_df = self._conform(rows)
            if not self.is_empty():
                merged_df = self._without_keys_of(
                    self.read(self.partitions_of(updates_df)), updates_df
                ).unionByName(updates_df)
            run_concurrently(
                self.spark,
                lambda: self._writer(merged_df).save(staging_dir.path),
                lambda: self._require_unique_keys(updates_df),
            )

    def insert_or_correct(
        self,
        rows: DataFrame,
        supersedes: Callable[[Column, Column], Column],
        scratch: ScratchFolder | None = None,
    ) -> DataFrame:
        """Upsert into a large table whose existing rows rarely change, and return the inserted rows.

        A single join finds the new keys and the rows to update: those where ``supersedes(new, old)``,
        which receives both rows as structs, is true. The changes are materialized in ``scratch`` if provided.
        """
        rows = self._conform(rows)
        if self.is_empty():
            self.append(rows)
            return rows
        existing_df = (
            self._stored_near(rows).withColumn("is_stored", lit(True)).alias("old")
        )
        new_row, old_row = (
            struct(*(f"{side}.{name}" for name in rows.columns))
            for side in ("new", "old")
        )
        joined_df = rows.alias("new").join(existing_df, self._same_key(), "left")
        changes_df = joined_df.filter(
            isnull("is_stored") | supersedes(new_row, old_row)
        ).select("new.*", "is_stored")
        changes_df = (scratch or ScratchFolder(self.spark)).save(changes_df)
        inserts_df = changes_df.filter("is_stored IS NULL").drop("is_stored")
        self.apply_changes(inserts_df, changes_df.filter("is_stored"))
        return inserts_df

    def apply_changes(self, inserts_df: DataFrame, updates_df: DataFrame) -> None:
        """Append materialized rows whose keys are known to be new, and rewrite only the partitions in ``updates_df``."""
        if not updates_df.isEmpty():
            self.upsert(updates_df)
        self.append(inserts_df)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace_partitions(
            rows, covering=[(value,) for value in self.partitions()]
        )

    def compact(self, partitions: Collection[object] | None = None) -> None:
        """Compact the small files left by frequent appends into a few sorted files. Defaults to all partitions."""
        with self._staging() as staging_dir:
            self._writer(self.read(partitions)).save(staging_dir.path)

    def tidy(self, partitions: Collection[object]) -> None:
        """Compact any of the given partitions that have too many files for their size.

        The file count threshold grows with partition size, which keeps write amplification bounded.
        """
        partition_dirs = _list_partition_folders(self.folder, self._levels[0])
        stats = {
            value: (self.folder / partition_dirs[value]).size()
            for value in partition_dirs.keys() & map(str, partitions)
        }
        if to_compact := [
            value
            for value, (num_files, size) in stats.items()
            if num_files > _SPARE_FILES + size // _TARGET_FILE_BYTES
        ]:
            self.compact(to_compact)

    @contextmanager
    def _staging(self) -> Iterator[Folder]:
        """Yield a new staging directory whose partitions replace the table's if the block exits without error.

        All partitions are staged before any is swapped in, so an interruption never loses data: ``ensure``
        publishes the rest.
        """
        if not self._levels:
            raise ValueError(
                f"{self.spec.name} is not partitioned, so it can only be appended to"
            )
        self.ensure()
        staging_dir = self.folder / _STAGING_DIR / uuid4().hex
        yield staging_dir
        (staging_dir / _COMPLETE_MARKER).create()
        published_names = self._publish(staging_dir)
        if self.retention and len(self._levels) == 1:
            self.retention.own_partitions |= published_names
        # Safe to delete: this call created the staging directory, and all of its data has been published.
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)

    def _publish(self, staging_dir: Folder) -> set[str]:
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        staged_names = set(
            _list_partition_folders(staging_dir, self._levels[0]).values()
        )
        owned_names = (
            staged_names & self.retention.own_partitions if self.retention else set()
        )
        _swap_partitions(
            staging_dir,
            self.folder,
            self.folder / _REPLACED_DIR / timestamp,
            self._levels,
            staged_names - owned_names,
        )
        if owned_names:
            expiring_backup_dir = (
                self.folder / _REPLACED_DIR / f"{timestamp}-{uuid4().hex[:8]}"
            )
            _swap_partitions(
                staging_dir, self.folder, expiring_backup_dir, self._levels, owned_names
            )
            self.retention.add(expiring_backup_dir)
        log.info(
            "%s: wrote %d %s partition(s)",
            self.spec.name,
            len(staged_names),
            self._levels[0],
        )
        return staged_names

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = struct_type(self.spec.schema)
        return rows.selectExpr(
            *(
                f"cast({column.name} AS {column.dataType.simpleString()})"
                for column in schema
            )
        )

    def _same_key(self) -> Column:
        return expr(" AND ".join(f"new.{key} <=> old.{key}" for key in self.spec.keys))

    def _without_keys_of(self, rows: DataFrame, exclude_df: DataFrame) -> DataFrame:
        return (
            self._conform(rows)
            .alias("new")
            .join(exclude_df.alias("old"), self._same_key(), "left_anti")
        )

    def _stored_near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the existing rows that share a key with ``rows``, pruned where that is cheap."""
        rows = self._conform(rows)
        existing_df = self.read(self.partitions_of(rows) if self._levels else None)
        return prefilter_by_broadcast(
            existing_df.alias("old"),
            rows.selectExpr(*self.spec.keys).alias("new"),
            self._same_key(),
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = self._conform(rows).selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self._derived)
        )
        if self._levels and estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
            # File open overhead dominates small writes, so parallelize them instead of coalescing.
            rows = rows.repartition(
                min(self.spark.sparkContext.defaultParallelism, _SMALL_WRITE_TASKS),
                *self._levels,
            )
        else:
            # Rebalance to produce evenly sized files and split partitions that are too large for one task.
            rows = rows.hint("rebalance", *self._levels)
        if self.spec.cluster_by:
            rows = rows.sortWithinPartitions(*self._levels, *self.spec.cluster_by)
        return (
            rows.write.format(self.spec.file_format)
            .partitionBy(*self._levels)
            .option("ignoreNullFields", "false")
        )

    def _require_unique_keys(self, rows: DataFrame) -> None:
        duplicate = rows.groupBy(*self.spec.keys).count().filter("count > 1").first()
        if duplicate:
            raise ValueError(f"Updates to {self.spec.name} repeat a key: {duplicate}")


def _list_partition_folders(folder: Folder, partition_col: str) -> dict[str, str]:
    """Map each existing value of a partition column to its subdirectory name."""
    prefix = f"{partition_col}="
    return {
        unquote(name.removeprefix(prefix)): name
        for name in folder.names()
        if name.startswith(prefix)
    }


def _has_partitions(folder: Folder, partition_cols: Sequence[str]) -> bool:
    if not partition_cols:
        return True
    return any(
        _has_partitions(folder / name, partition_cols[1:])
        for name in _list_partition_folders(folder, partition_cols[0]).values()
    )


def _get_existing_partition_paths(
    folder: Folder,
    partition_cols: Sequence[str],
    partitions: Collection[Sequence[object]],
) -> list[str]:
    """Return the paths, relative to ``folder``, of the given ``partitions`` that exist."""
    if not partition_cols or not partitions:
        return [""] if partitions else []
    return [
        f"{name}/{subpath}"
        for value, name in _list_partition_folders(folder, partition_cols[0]).items()
        for subpath in _get_existing_partition_paths(
            folder / name,
            partition_cols[1:],
            [p[1:] for p in partitions if str(p[0]) == value],
        )
    ]


def _swap_partitions(
    staging_dir: Folder,
    target_dir: Folder,
    backup_dir: Folder,
    partition_cols: Sequence[str],
    names: Collection[str],
) -> None:
    """Move the named partitions from ``staging_dir`` to ``target_dir``, and those they replace to ``backup_dir``."""
    existing_names = set(target_dir.names()) if names else set()
    for name in sorted(names):
        if name in existing_names and partition_cols[1:]:
            subpartition_names = _list_partition_folders(
                staging_dir / name, partition_cols[1]
            ).values()
            _swap_partitions(
                staging_dir / name,
                target_dir / name,
                backup_dir / name,
                partition_cols[1:],
                subpartition_names,
            )
            continue
        if name in existing_names:
            backup_dir.create()
            (target_dir / name).move_to(backup_dir / name)
        (staging_dir / name).move_to(target_dir / name)
