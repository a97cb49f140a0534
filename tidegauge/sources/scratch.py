"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and tells the
optimizer its true size, so the joins that follow get the right strategy.
"""

import tempfile
from collections.abc import Sequence
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidegauge.sources.folders import Folder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = Folder(spark, f"file://{tempfile.mkdtemp(prefix='tidegauge-')}")
        temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
        sc.setCheckpointDir(temp_dir.path)
        path = sc.getCheckpointDir()
    return Folder(spark, path)


class ScratchFolder:
    """A uniquely named temporary directory for intermediate tables.

    It is deleted on leaving the ``with`` block if used as a context manager, otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[DataFrame, str] = {}
        self.folder = get_checkpoint_folder(spark) / f"tidegauge-{uuid4().hex}"
        self.folder.create()
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the scratch directory and all tables saved in it."""
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)
        self.folder.file_system.delete(self.folder.hadoop_path, True)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the written files."""
        path = (self.folder / uuid4().hex).path
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        saved_df = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[saved_df] = path
        return saved_df

    def save_and_measure(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize ``rows`` as in ``save`` and evaluate an aggregate expression in the same pass."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, agg_expr.alias("value")))
        return saved_df, observation.get["value"]

    def together(self, saved_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union DataFrames saved in this directory using a single scan, which is faster to plan than many."""
        return self.spark.read.schema(saved_dfs[0].schema).parquet(
            *(self._paths[df] for df in saved_dfs)
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse by multiple consumers. The result is valid until the application exits."""
    return ScratchFolder(rows.sparkSession).save(rows)
