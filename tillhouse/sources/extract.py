"""Parquet extracts: a folder with one `<name>.parquet` file or directory per table and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.database import Database
from tillhouse.functions.dates import parse_date
from tillhouse.schema import ORDER_DATE_COLUMNS, ORDERS, TABLES, Table
from tillhouse.sources.filesystem import escape_glob

# Tables whose file name in an extract differs from the table name.
FILE_NAMES = {ORDERS.name: "store_orders"}


def get_table_path(folder: str, table: Table) -> str:
    """Return the path of a table or feed within an extract."""
    return f"{str(folder).rstrip('/')}/{FILE_NAMES.get(table.name, table.name)}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table or feed with its source schema, leaving dates as strings."""
    return spark.read.schema(table.source_ddl).parquet(
        escape_glob(get_table_path(folder, table))
    )


def normalize_dates(orders: DataFrame) -> DataFrame:
    """Parse the order, required and ship dates from strings. Non-string columns are unchanged."""
    dtypes = dict(orders.dtypes)
    return orders.withColumns(
        {
            name: parse_date(col(name))
            for name in ORDER_DATE_COLUMNS
            if dtypes[name] == "string"
        }
    )


def open_extract(spark: SparkSession, folder: str) -> Database:
    """Open an extract's nine tables, with parsed dates but no order totals or loyalty points."""

    def load_table(name: str) -> DataFrame:
        df = read_table(spark, folder, TABLES[name])
        return normalize_dates(df) if name == ORDERS.name else df

    return Database(load_table)
