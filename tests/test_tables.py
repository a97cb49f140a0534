"""Tests for tables: idempotent writes and crash recovery."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2

from tests.rows import WEEK_OF_FLOWS, august_date, make_flow, get_physical_plan, values
from tidegauge import schemas
from tidegauge.sources import tables
from tidegauge.sources.folders import Folder
from tidegauge.sources.inputs import InputTables, literal_rows
from tidegauge.sources.scratch import ScratchFolder, get_checkpoint_folder
from tidegauge.sources.sizing import (
    BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
    fits_broadcast,
    prepare_skewed_join,
    prefilter_by_broadcast,
    spread,
)
from tidegauge.sources.tables import Table, TableSpec, partition_by_month
from tidegauge.sources.warehouse import ADDRESS_BOOK, FLOWS_DAILY

NOTES = TableSpec(
    "notes",
    "part string, name string, size int",
    keys=("part", "name"),
    partition_by=("part",),
)
UPDATES = [
    make_flow(29, "stargate", "USDC", None, 1),
    make_flow(29, "cbridge", "USDT", 5, 0),
]
MERGED = sorted([row for row in WEEK_OF_FLOWS if row[:4] != UPDATES[0][:4]] + UPDATES)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.folder.path).glob("*=*/*.parquet"))


@pytest.fixture
def flows(spark, warehouse) -> Table:
    table = warehouse.table(FLOWS_DAILY)
    table.append(literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS))
    return table


def test_new_table_is_empty_with_declared_schema(spark, warehouse):
    df = warehouse.table(FLOWS_DAILY).read()
    assert df.isEmpty() and df.dtypes == literal_rows(spark, schemas.FLOWS).dtypes


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, flows):
    files_before = list_data_files(flows)
    for _ in range(2):
        flows.upsert(literal_rows(spark, schemas.FLOWS, UPDATES))
        assert values(flows.read()) == MERGED
    assert {file.parent.name for file in files_before ^ list_data_files(flows)} == {
        "day=2025-08-29"
    }
    assert not list(Path(flows.folder.path).glob("_staged/*"))


@pytest.mark.parametrize("small_write_bytes", [0, 2**30])
def test_files_are_sorted_and_readable_as_plain_parquet(
    spark, warehouse, monkeypatch, small_write_bytes
):
    monkeypatch.setattr(tables, "_SMALL_WRITE_BYTES", small_write_bytes)
    table = warehouse.table(FLOWS_DAILY)
    table.upsert(literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS))
    assert spark.read.parquet(table.folder.path).count() == len(WEEK_OF_FLOWS)
    (file,) = (
        file for file in list_data_files(table) if file.parent.name == "day=2025-08-29"
    )
    assert pq.ParquetFile(file).read()["token_symbol"].to_pylist() == [
        "DAI",
        "USDT",
        "USDC",
    ]


def test_upsert_rejects_duplicate_keys(spark, flows):
    with pytest.raises(ValueError, match="repeat a key"):
        flows.upsert(literal_rows(spark, schemas.FLOWS, UPDATES * 2))
    flows.ensure()
    assert values(flows.read()) == sorted(WEEK_OF_FLOWS)


def test_replaced_partitions_are_retained(spark, flows):
    flows.upsert(literal_rows(spark, schemas.FLOWS, UPDATES))
    (version_dir,) = Path(flows.folder.path, "_replaced").iterdir()
    retained_df = spark.read.parquet(str(version_dir)).select(*flows.read().columns)
    assert values(retained_df) == sorted(
        row for row in WEEK_OF_FLOWS if row[0] == august_date(29)
    )


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_crash_during_partition_swap_loses_no_data(
    spark, warehouse, flows, monkeypatch, moves_before_stop
):
    other_day_row = make_flow(21, "across", "DAI", 1, 0)
    move_counter = count()
    original_move_to = Folder.move_to

    def move_or_crash(folder, target):
        if next(move_counter) == moves_before_stop:
            raise SimulatedCrash
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    with pytest.raises(SimulatedCrash):
        flows.upsert(literal_rows(spark, schemas.FLOWS, [*UPDATES, other_day_row]))

    with pytest.raises(RuntimeError, match="being rewritten"):
        warehouse.read(FLOWS_DAILY)
    warehouse.table(FLOWS_DAILY)
    assert values(warehouse.read(FLOWS_DAILY)) == sorted([*MERGED, other_day_row])


def test_incomplete_staged_write_is_ignored(spark, warehouse, flows):
    staging_dir = Path(flows.folder.path, "_staged", "unfinished")
    literal_rows(spark, schemas.FLOWS, UPDATES).write.partitionBy("day").parquet(
        str(staging_dir)
    )
    assert values(warehouse.table(FLOWS_DAILY).read()) == sorted(WEEK_OF_FLOWS)


def test_append_ignores_temporary_files_from_crashed_append(spark, warehouse):
    address_book = warehouse.table(ADDRESS_BOOK)
    entry_df = literal_rows(spark, schemas.ADDRESS_BOOK, [("a", "b", "c", None)])
    entry_df.write.parquet(
        f"{address_book.folder.path}/_temporary/0/task_1_0001_m_000000"
    )
    address_book.append(entry_df)
    assert address_book.read().count() == 1


def test_key_and_partition_matching_is_null_safe(spark, warehouse):
    table = warehouse.table(NOTES)
    table.insert_new(
        literal_rows(spark, NOTES.schema, [(None, None, 1), (None, "kept", 1)])
    )
    table.insert_new(
        literal_rows(spark, NOTES.schema, [(None, None, 2), ("a", None, 2)])
    )
    assert values(table.read()) == [(None, None, 1), (None, "kept", 1), ("a", None, 2)]
    table.upsert(literal_rows(spark, NOTES.schema, [(None, None, 3)]))
    assert values(table.read()) == [(None, None, 3), (None, "kept", 1), ("a", None, 2)]


def test_upsert_preserves_existing_rows_when_partition_value_needs_escaping(
    spark, warehouse
):
    table = warehouse.table(NOTES)
    partition_value = "a/b: 100% [é]*"
    table.upsert(literal_rows(spark, NOTES.schema, [(partition_value, "first", 1)]))
    table.upsert(literal_rows(spark, NOTES.schema, [(partition_value, "second", 2)]))
    assert values(table.read()) == [
        (partition_value, "first", 1),
        (partition_value, "second", 2),
    ]


def test_only_partitions_with_corrected_rows_are_rewritten(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(literal_rows(spark, NOTES.schema, [("a", "x", 5), ("b", "x", 5)]))
    files_before = list_data_files(table)
    incoming_df = literal_rows(
        spark, NOTES.schema, [("a", "x", 4), ("b", "x", 6), ("b", "y", 9)]
    )
    table.insert_or_correct(
        incoming_df, supersedes=lambda new, old: new["size"] < old["size"]
    )
    assert values(table.read()) == [("a", "x", 4), ("b", "x", 5), ("b", "y", 9)]
    assert {file.parent.name for file in files_before - list_data_files(table)} == {
        "part=a"
    }


def test_derived_partition_column_is_hidden_and_upsert_preserves_other_rows(
    spark, warehouse
):
    spec = TableSpec(
        "monthly",
        "day date, size int",
        keys=("day",),
        partition_by=(partition_by_month("day"),),
    )
    table = warehouse.table(spec)
    july = august_date(1).replace(month=7)
    table.upsert(
        literal_rows(
            spark, spec.schema, [(july, 1), (august_date(1), 1), (august_date(2), 1)]
        )
    )
    files_before = list_data_files(table)
    table.upsert(literal_rows(spark, spec.schema, [(august_date(2), 2)]))
    assert values(table.read()) == [(july, 1), (august_date(1), 1), (august_date(2), 2)]
    assert {file.parent.name for file in files_before ^ list_data_files(table)} == {
        "month=2025-08"
    }


def test_compaction_merges_files_and_preserves_all_rows(spark, flows):
    flows.append(literal_rows(spark, schemas.FLOWS, WEEK_OF_FLOWS))
    flows.compact([august_date(29)])
    assert sorted(file.parent.name[-2:] for file in list_data_files(flows)) == [
        "21",
        "21",
        "22",
        "22",
        "28",
        "28",
        "29",
    ]
    assert values(flows.read()) == sorted(WEEK_OF_FLOWS * 2)


def test_replace_partitions_rejects_unpartitioned_table(spark, warehouse):
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.table(ADDRESS_BOOK).replace_partitions(
            literal_rows(spark, schemas.ADDRESS_BOOK)
        )


def test_scratch_folder_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        saved_df, total = scratch.save_and_measure(spark.range(5), F.sum("id"))
        assert (saved_df.count(), total) == (5, 10)
        assert scratch.folder.path.startswith(get_checkpoint_folder(spark).path)
    assert not scratch.folder.exists() and other_scratch.folder.exists()


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    flaky_df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    saved_df, observed_count = ScratchFolder(spark).save_and_measure(
        flaky_df, F.count("*")
    )
    assert saved_df.count() == observed_count == 50_000


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_anomalies_input_is_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    assert InputTables(spark, tmp_path).anomalies().isEmpty()
    (tmp_path / "bridge_flows_anoms.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        InputTables(spark, tmp_path).anomalies().collect()


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    fact_df = spark.range(10**9)
    lookup_df = spark.range(3 * 10**6)
    assert "BroadcastHashJoin" in get_physical_plan(
        fact_df.join(broadcast_if_small(lookup_df.filter("id < 10")), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        fact_df.join(broadcast_if_small(lookup_df), "id")
    )


def test_highly_compressed_table_is_not_considered_broadcastable(spark):
    compressible_df = ScratchFolder(spark).save(
        spark.range(200_000).select("id", lit("x" * 200).alias("text"))
    )
    assert estimate_size_bytes(
        compressible_df
    ) < BROADCAST_BYTES and not fits_broadcast(compressible_df)


def test_skewed_key_is_split_when_joined_with_its_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    fact_df = session.range(200_000).selectExpr("if(id % 100 = 0, id, -1) AS key", "id")
    joined_df = fact_df.join(prepare_skewed_join(fact_df.groupBy("key").count()), "key")
    assert joined_df.toArrow().num_rows == 200_000 and "skew=true" in get_physical_plan(
        joined_df
    )


@pytest.mark.parametrize(("row_groups", "dealt_out"), [(1, True), (16, False)])
def test_table_is_repartitioned_only_if_read_parallelism_is_low(
    spark, tmp_path, row_groups, dealt_out
):
    texts = (
        spark.range(320_000)
        .select(sha2(col("id").cast("string"), 512).alias("text"))
        .toArrow()
    )
    pq.write_table(
        texts, tmp_path / "texts.parquet", row_group_size=len(texts) // row_groups
    )
    stored_df = spark.read.parquet(str(tmp_path / "texts.parquet"))
    assert (spread(stored_df) is not stored_df) == (
        dealt_out and spark.sparkContext.defaultParallelism > 2
    )


def test_large_table_is_prefiltered_only_if_probe_is_broadcastable(spark):
    large_df = spark.range(10**6).toDF("known")
    join_condition = expr("known = id")
    assert prefilter_by_broadcast(large_df, spark.range(3), join_condition).count() == 3
    assert (
        prefilter_by_broadcast(large_df, spark.range(10**9), join_condition) is large_df
    )
