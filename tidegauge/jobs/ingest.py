"""Job that ingests exported transfer files into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidegauge.concurrency import run_concurrently
from tidegauge.functions.days import local_day
from tidegauge.operators.transfers import validation_error
from tidegauge.settings import TIME_ZONE
from tidegauge.sources.files import read_transfer_files
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.warehouse import (
    BAD_TRANSFERS,
    TRANSFER_KEY,
    TRANSFERS,
    Warehouse,
)


def ingest_transfers(
    warehouse: Warehouse, path: str, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Deduplicate and store valid transfers from the JSON Lines files at ``path``, keeping the earliest ``loaded_at``.

    Invalid rows and malformed lines are quarantined. Returns row counts per local day: read, invalid,
    duplicate (within the input or of a stored row) and inserted.
    """
    with ScratchFolder(warehouse.spark) as scratch:
        deduplicated = scratch.save(
            read_transfer_files(warehouse.spark, path)
            .groupBy(*TRANSFER_KEY, "unreadable_line")
            .agg(F.min("loaded_at").alias("loaded_at"), count("*").alias("copies"))
            .withColumns(
                {
                    "day": local_day("block_timestamp", time_zone),
                    "reason": validation_error(),
                }
            )
        )
        inserted, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(TRANSFERS).insert_or_correct(
                deduplicated.filter("reason IS NULL"),
                lambda new, old: new["loaded_at"] < old["loaded_at"],
                scratch,
            ),
            lambda: warehouse.table(BAD_TRANSFERS).insert_new(
                deduplicated.filter("reason IS NOT NULL")
            ),
        )
        return materialize(_daily_counts(deduplicated, inserted))


def _daily_counts(deduplicated: DataFrame, inserted: DataFrame) -> DataFrame:
    input_counts = deduplicated.selectExpr(
        "day",
        "copies AS rows_read",
        "nvl2(reason, copies, 0) AS rows_bad",
        "0 AS rows_stored",
    )
    return (
        input_counts.union(inserted.selectExpr("day", "0", "0", "1"))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in input_counts.columns[1:]))
        .selectExpr(
            "day",
            "rows_read",
            "rows_bad",
            "rows_read - rows_bad - rows_stored rows_repeated",
            "rows_stored",
        )
    )
