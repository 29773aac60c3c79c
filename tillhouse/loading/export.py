"""Export the nine tables as CSV files that the import jobs can load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    translate,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.conditions import any_of, is_true
from tillhouse.functions.csv_fields import NULL_VALUES, format_csv_field
from tillhouse.plans.joins import semi_join, union_all, anti_join
from tillhouse.plans.scratch import run_concurrently
from tillhouse.schema import TABLES, Table
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.versioned import StoredTable, VersionedFolder

CSV_FILES = "csv"
LOSSY_RECORDS = "lossy_records"

_RECORD_COLUMNS = ("table_name", "line_text")


def to_csv_records(df: DataFrame, table: Table) -> DataFrame:
    """Serialize each row to a CSV `line_text`, flagged as `lossy` if it would not round-trip.

    Line breaks inside a string become spaces, and `NULL` and empty strings are imported as null.
    """
    values = [col(name).cast("string") for name in table.source_columns]
    fields = (format_csv_field(translate(value, "\r\n", "  ")) for value in values)
    is_lossy = any_of(
        value.isin(*NULL_VALUES) | value.rlike("[\r\n]") for value in values
    )
    return df.select(
        lit(table.name).alias("table_name"),
        concat_ws(",", *fields).alias("line_text"),
        is_true(is_lossy).alias("lossy"),
    )


def export_database(db: Database, output: VersionedFolder) -> str:
    """Export all rows without validation, replacing any previous export, and return the folder path.

    The `lossy_records` table in `output` lists the rows that do not round-trip through CSV.
    """
    base_version = output.latest()
    directory = output.new_directory(base_version)
    records = {name: to_csv_records(db[name], table) for name, table in TABLES.items()}

    def write_table(table: Table) -> None:
        path = f"{output.path}/{directory}/{CSV_FILES}/{table.name}"
        _write_with_headers(
            records[table.name].select("line_text"), _build_header(table), path
        )

    run_concurrently(output.spark, write_table, TABLES.values())
    lossy = union_all(records.values()).where("lossy")
    tables = {
        CSV_FILES: StoredTable("line_text string", rows=[f"{directory}/{CSV_FILES}"]),
        LOSSY_RECORDS: output.write(lossy, f"{directory}/{LOSSY_RECORDS}"),
    }
    output.publish(base_version, tables)
    return get_latest_export_folder(output)


def get_latest_export_folder(output: VersionedFolder) -> str:
    """Return the path of the latest complete export, which has one subfolder per table."""
    return f"{output.path}/{output.latest().tables[CSV_FILES].rows[0]}"


def read_export(output: VersionedFolder) -> DataFrame:
    """Read the records of the latest export as table_name, line_text and lossy."""
    folder = get_latest_export_folder(output)
    lossy = output.table(LOSSY_RECORDS)
    exported = union_all(
        output.spark.read.text(escape_glob(f"{folder}/{name}"), lineSep="\n")
        .where(col("value") != _build_header(table))
        .select(lit(name), "value")
        .toDF(*_RECORD_COLUMNS)
        for name, table in TABLES.items()
    )
    # A lossy record can have the same text as a lossless one, so separate them by multiset difference.
    lossless_duplicates = semi_join(exported, lossy, _RECORD_COLUMNS).exceptAll(
        lossy.select(*_RECORD_COLUMNS)
    )
    lossless = anti_join(exported, lossy, _RECORD_COLUMNS).union(lossless_duplicates)
    return lossless.withColumn("lossy", lit(False)).union(lossy)


def _build_header(table: Table) -> str:
    return ",".join(table.source_columns)


def _write_with_headers(lines: DataFrame, header: str, path: str) -> None:
    """Write one file per partition, each starting with the header.

    A null placeholder row ensures that even an empty table produces a header-only file.
    """
    placeholder_row = lines.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string")
    )
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    text = concat_ws("\n", when(is_first_in_partition, header), "line_text")
    lines_with_headers = placeholder_row.union(lines).toDF("line_text").select(text)
    lines_with_headers.write.options(maxRecordsPerFile=0, lineSep="\n").text(path)
