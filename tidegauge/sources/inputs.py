"""Readers that load the input tables with explicit schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidegauge import schemas
from tidegauge.sources.folders import Folder


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from Python rows, as a relation of known size that needs no Python worker."""
    spark_schema = schemas.struct_type(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        null_columns = ", ".join(
            f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in spark_schema
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class InputTables:
    """Reads input tables from a directory of Parquet files or datasets named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def transfers(self) -> DataFrame:
        return self._read("token_transfers", schemas.TRANSFERS)

    def tokens(self) -> DataFrame:
        return self._read("tokens", schemas.TOKENS)

    def trusted_tokens(self) -> DataFrame:
        return self._read("trusted_tokens", schemas.TRUSTED_TOKENS, optional=True)

    def address_book(self) -> DataFrame:
        return self._read("address_book", schemas.ADDRESS_BOOK)

    def book_additions(self) -> DataFrame:
        return self._read("book_additions", schemas.ADDRESS_BOOK, optional=True)

    def flows(self) -> DataFrame:
        return self._read("flows_daily", schemas.FLOWS)

    def anomalies(self) -> DataFrame:
        """Read the anomaly detection results. A missing table is treated as empty; an unreadable one is an error."""
        return self._read("bridge_flows_anoms", schemas.ANOMALIES, optional=True)

    def briefing_requests(self) -> DataFrame:
        return self._read("briefing_requests", schemas.BRIEFING_REQUESTS)

    def model_replies(self) -> DataFrame:
        return self._read("model_replies", schemas.MODEL_REPLIES, optional=True)

    def briefings(self) -> DataFrame:
        return self._read("daily_briefings", schemas.BRIEFINGS)

    def receipts(self) -> DataFrame:
        return self._read("tx_receipts", schemas.RECEIPTS)

    def proof_requests(self) -> DataFrame:
        return self._read("proof_requests", schemas.PROOF_REQUESTS)

    def proof_files(self) -> DataFrame:
        return self._read("proof_files", schemas.PROOF_FILES)

    def recent_proof_files(self) -> DataFrame:
        """Read user-submitted proof files."""
        return self._read("recent_proof_files", schemas.PROOF_FILES, optional=True)

    def _read(self, table_name: str, schema: str, optional: bool = False) -> DataFrame:
        location = Folder(self.spark, self.path) / f"{table_name}.parquet"
        if optional and not location.exists():
            return literal_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(location.path)
