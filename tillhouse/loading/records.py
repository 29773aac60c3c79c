"""Parse the lines of CSV files into typed records.

Line 1 of a file is its header, and every other non-empty line is a record. Fields are mapped to
columns by name, using their own file's header. A record is malformed if it has invalid quoting or
the wrong number of fields, or if its file has no header listing exactly the table's columns.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    create_map,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.conditions import any_of
from tillhouse.functions.csv_fields import (
    get_cast_failure_reason,
    split_fields,
    text_or_null,
    cast_field,
    strip_carriage_return,
)
from tillhouse.operators.constraints import OUTCOME, reject_missing_values
from tillhouse.plans.joins import lookup
from tillhouse.plans.scratch import materialize
from tillhouse.schema import TABLES, Table

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
LOADED = "loaded"

LINEAGE_COLUMNS = ("table_name", "file_id", "line_no")


def arrival_order() -> Column:
    """Return a sort key that orders the records of an import by file and line number."""
    return struct("file_id", "line_no")


def split_records(
    lines: DataFrame, table_names: Collection[str] = tuple(TABLES)
) -> DataFrame:
    """Split the given tables' records into `texts`, in schema order; null if malformed.

    The headers are materialized first so that Spark knows their size. Unless there are millions
    of files, it then broadcasts them instead of shuffling all the text.
    """
    split_lines = (
        lines.where(
            col("table_name").isin(*table_names) & ~col("line_text").isin("", "\r")
        )
        .withColumn("text", strip_carriage_return(col("line_text")))
        .withColumn("fields", split_fields(col("text")))
    )
    schema_columns = _get_declared_columns(table_names)
    positions = transform(
        schema_columns, lambda name: _index_of(name, col("fields"))
    ).alias("places")
    is_header = (col("line_no") == 1) & (
        sort_array("fields") == sort_array(schema_columns)
    )
    headers = materialize(
        split_lines.where(is_header).select("table_name", "file_id", positions)
    )

    records = lookup(
        split_lines.where("line_no != 1"), headers, ["table_name", "file_id"]
    )
    raw_values = transform(
        "places", lambda position: text_or_null(get("fields", position))
    )
    is_well_formed = array_size("fields") == array_size("places")
    return records.select(
        *LINEAGE_COLUMNS, "line_text", when(is_well_formed, raw_values).alias("texts")
    )


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast one table's `split_records` output to its schema, keeping lineage and raw `line_text`.

    `outcome` is `malformed`, `bad_value` or `missing_value`, or null for a valid record.
    """
    raw_values = {
        field: get("texts", index) for index, field in enumerate(table.source_fields)
    }
    failure_reasons = (
        get_cast_failure_reason(text, col(field.name), field)
        for field, text in raw_values.items()
    )
    # Text that fits a date column but is not a valid date loads as null.
    has_bad_value = any_of(reason != "date" for reason in failure_reasons)
    outcome = when(col("texts").isNull(), MALFORMED).when(has_bad_value, BAD_VALUE)
    typed_records = (
        records.where(col("table_name") == table.name)
        .withColumns(
            {field.name: cast_field(text, field) for field, text in raw_values.items()}
        )
        .select(
            *LINEAGE_COLUMNS, "line_text", outcome.alias(OUTCOME), *table.source_columns
        )
    )
    return reject_missing_values(typed_records, table)


def parse_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse one table's raw lines into typed records, as returned by `cast_records`."""
    return cast_records(split_records(lines, [table.name]), table)


def extract_field_values(
    lines: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return lineage, `column_name` and `raw_value` per well-formed record and requested column.

    `columns_by_table` lists the columns to extract from each table. All tables are read in one pass.
    """
    column_name = explode(
        when(col("texts").isNotNull(), _get_columns_for_table(columns_by_table))
    )
    exploded = split_records(lines, columns_by_table).withColumn(
        "column_name", column_name
    )
    index = _index_of(col("column_name"), _get_declared_columns(columns_by_table))
    return exploded.select(
        *LINEAGE_COLUMNS, "column_name", get("texts", index).alias("raw_value")
    )


def _index_of(name: Column, names: Column) -> Column:
    return array_position(names, name).cast("int") - 1


def _get_declared_columns(table_names: Collection[str]) -> Column:
    return _get_columns_for_table(
        {name: TABLES[name].source_columns for name in table_names}
    )


def _get_columns_for_table(columns_by_table: Mapping[str, Sequence[str]]) -> Column:
    """Look up the array of column names for each row's `table_name`."""
    entries = (
        (lit(table_name), lit(list(columns)))
        for table_name, columns in columns_by_table.items()
    )
    return try_element_at(create_map(*chain.from_iterable(entries)), "table_name")
