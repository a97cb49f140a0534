"""Helpers for comparing a Spark result with a DuckDB reference query over the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.plain_keccak import keccak256


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function(
            "keccak256", lambda text: keccak256(text), ["VARCHAR"], "VARCHAR"
        )
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that schemas and rows match, ignoring row order, small float differences and JSON formatting."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _approx_equal(got, wanted), f"\ngot    {got}\nwanted {wanted}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    inexact_columns = [
        f.name
        for f in table.schema
        if pa.types.is_floating(f.type) or f.name.endswith("_json")
    ]
    rows = [
        {name: _parse_json_column(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            str(value) for name, value in row.items() if name not in inexact_columns
        ],
    )


def _parse_json_column(name: str, value):
    try:
        return json.loads(value) if name.endswith("_json") and value else value
    except ValueError:
        return value


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _approx_equal(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    return got == wanted
