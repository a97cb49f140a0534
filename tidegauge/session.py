"""Spark session setup for the CLI, tests and notebooks.

The library works in any session: results do not depend on the session time zone or partition count.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more than the default 100 classes, so repeated steps would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Listing local files on the driver is faster than launching a parallel listing job.
_LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tidegauge").config(map=_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
