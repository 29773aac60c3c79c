"""Read CSV files as numbered lines: `file_id`, `line_no`, `table_name` and `line_text`.

`file_id` is the file path, so a file whose path sorts later is treated as more recent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import TABLES, Table
from tillhouse.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Folder, escape_glob

# Split on line feeds only, to preserve carriage returns inside fields.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_csv_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read numbered lines from a table's CSV file, or from all files in a folder."""
    return add_line_numbers(_read_text(spark, path, table))


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered lines from an export with a `<table>.csv` file or `<table>` folder per table."""
    export_folder = Folder(spark, folder)
    table_dfs = [
        _read_text(
            spark, f"{export_folder.path}/{name}", TABLES[name.removesuffix(".csv")]
        )
        for name in export_folder.names("*")
        if name.removesuffix(".csv") in TABLES
    ]
    if not table_dfs:
        raise FileNotFoundError(f"No CSV files of any table in {folder}")
    return add_line_numbers(union_all(table_dfs))


def stream_csv_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream lines from new files in a folder. Pass each micro-batch through `add_line_numbers`.

    Spark's file source tracks files by path, so each file needs a unique name.
    """
    reader = spark.readStream.options(**_TEXT_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS)
    return _with_source_metadata(reader.text(folder), table)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each file, even when Spark splits a large file into multiple blocks.

    A line's number is its position in its block plus the line count of the file's earlier blocks.
    """
    indexed_lines = materialize(
        lines.withColumn("place", monotonically_increasing_id())
    )
    block_stats = indexed_lines.groupBy("file_id", "block").agg(
        F.min("place").alias("first_place"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offset = cumulative_lines - col("lines") - col("first_place") + 1
    block_offsets = block_stats.select("file_id", "block", offset.alias("shift"))
    return lookup(indexed_lines, block_offsets, ["file_id", "block"], "inner").select(
        "file_id",
        (col("place") + col("shift")).alias("line_no"),
        "table_name",
        "line_text",
    )


def _read_text(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return _with_source_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(escape_glob(str(path))), table
    )


def _with_source_metadata(lines: DataFrame, table: Table) -> DataFrame:
    return lines.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        lit(table.name).alias("table_name"),
        col("value").alias("line_text"),
    )
