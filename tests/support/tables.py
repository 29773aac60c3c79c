"""Helpers for converting rows between Python, Parquet, Spark and DuckDB, and for comparing them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    CHANGE_FEED,
    FRACTION_TYPE,
    IMPORT_LINES,
    LINE_FEED,
    PRICE_TYPE,
    TABLES,
    Table,
)
from tillhouse.sources.extract import get_table_path

Rows = list[dict]

EXTRACT_TABLES = TABLES | {
    table.name: table for table in (LINE_FEED, CHANGE_FEED, IMPORT_LINES)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(12, 2),
    FRACTION_TYPE: pa.decimal128(5, 4),
}


def create_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the source schema of `table`. Columns missing from a row are null."""
    fields = [
        (field.name, _ARROW_TYPES[field.source_type]) for field in table.source_fields
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.source_ddl)


def write_extract(extract_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    extract_dir.mkdir(exist_ok=True)
    for name, table in EXTRACT_TABLES.items():
        pq.write_table(
            create_arrow_table(table, tables.get(name, [])),
            get_table_path(extract_dir, table),
        )
    return str(extract_dir)


def read_extract(extract_dir: str) -> dict[str, Rows]:
    return {
        name: pq.read_table(get_table_path(extract_dir, table)).to_pylist()
        for name, table in EXTRACT_TABLES.items()
    }


def run_duckdb_query(extract_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB with the extract's tables registered as views."""
    connection = duckdb.connect()
    for table in EXTRACT_TABLES.values():
        path = Path(get_table_path(extract_dir, table))
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the order Spark returns them in."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_tuples(rows: Iterable[dict], columns: Sequence[str]) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small relative tolerance."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, extract_dir: str, sql: str) -> None:
    expected = run_duckdb_query(extract_dir, sql)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    def round_if_float(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return tuple((0,) if value is None else (1, round_if_float(value)) for value in row)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-14)
    return got == wanted
