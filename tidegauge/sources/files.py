"""Readers for files exported by upstream systems: transfers, receipts and saved proofs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from tidegauge import schemas


def read_transfer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read transfers from JSON Lines files, keeping corrupt records in ``unreadable_line``.

    ``value`` is read as a string whether or not it is quoted, which preserves all 78 digits.
    """
    reader = spark.read.schema(f"{schemas.TRANSFERS}, unreadable_line string")
    return reader.json(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord="unreadable_line"
    )


def read_receipt_files(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read transaction receipts with nested logs. Corrupt files fail the read instead of dropping receipts."""
    return (
        spark.read.format(file_format)
        .schema(schemas.RECEIPTS)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_proof_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``*.json`` file in a directory, with its name, content and modification time."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    )
    contents_df = files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string"),
        col("modificationTime").alias("modified_at"),
    )
    # Spark lists empty files but returns no rows for them. Add them back so they can be reported as corrupt.
    normalized_uri = regexp_replace("uri", ":/+", ":/").alias("uri")
    non_empty_df = files_df.select(col("_metadata.file_path").alias("uri")).select(
        normalized_uri
    )
    empty_files_df = (
        _list_input_files(files_df)
        .select(normalized_uri)
        .join(non_empty_df, "uri", "left_anti")
    )
    escaped_name = replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    return contents_df.union(
        empty_files_df.select(url_decode(escaped_name), lit(""), lit(None))
    )


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without transferring the listing out of the JVM."""
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")
