"""Helpers for reading file streams and starting queries that write each micro-batch to a warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.sources.warehouse import Warehouse

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and shuffle settings for a streaming query.

    With an ``interval`` such as "1 minute", the query runs until stopped; otherwise it processes the
    available data and terminates. ``partitions`` overrides the session's number of shuffle partitions,
    which Spark fixes when a query first starts.
    """

    interval: str | None = None
    partitions: int | None = None


CATCH_UP = StreamConfig()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = 1_000,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files in a directory as a stream with an explicit schema, oldest first."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, mode="FAILFAST").load(
        str(path)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a checkpointed query that calls ``write_batch`` with each micro-batch and its batch ID."""
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", (warehouse.folder / "checkpoints" / name).path)
        .trigger(**trigger)
    )
    overrides = (
        {"spark.sql.shuffle.partitions": str(pace.partitions)}
        if pace.partitions
        else {}
    )
    # A query copies the session config when it starts, so the overrides are only needed during start().
    with _START_LOCK, _override_spark_conf(spark, overrides):
        return writer.start()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
