"""Set-based table edits.

Parquet cannot be updated in place, and rewriting a large table for a small change is wasteful.
A rule therefore describes its effect on a table as an *edit*: a DataFrame of only the affected
rows, each tagged as an append, upsert or delete. `apply_edits` returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.functions.conditions import is_true
from tillhouse.functions.dates import parse_date
from tillhouse.plans.joins import anti_join
from tillhouse.schema import Field, Table

EDIT_COLUMN = "_edit"
APPEND = "append"
REPLACE = "replace"
DELETE = "delete"

Edits = dict[str, DataFrame]


def append_edit(rows: DataFrame) -> DataFrame:
    """Return an edit that appends `rows` without removing existing rows."""
    return rows.withColumn(EDIT_COLUMN, lit(APPEND))


def upsert_edit(rows: DataFrame) -> DataFrame:
    """Return an edit that upserts `rows`, replacing all existing rows with the same keys."""
    return rows.withColumn(EDIT_COLUMN, lit(REPLACE))


def delete_edit(keys: DataFrame) -> DataFrame:
    """Return an edit that deletes all existing rows with the given keys."""
    return keys.withColumn(EDIT_COLUMN, lit(DELETE))


def upsert_or_delete_edit(rows: DataFrame, gone: Column) -> DataFrame:
    """Return an edit that deletes the rows where `gone` is true and upserts the rest."""
    return rows.withColumn(EDIT_COLUMN, when(gone, DELETE).otherwise(REPLACE))


def is_edit(rows: DataFrame) -> bool:
    """Return whether `rows` is an edit rather than a full table."""
    return EDIT_COLUMN in rows.columns


def apply_edits(rows: DataFrame, edit: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply an edit to a table. Deletes affect only `rows`, never the rows the edit adds."""
    if key:
        rows = anti_join(
            rows, edit.where(col(EDIT_COLUMN) != APPEND), key, match_nulls=True
        )
    added_rows = edit.where(col(EDIT_COLUMN) != DELETE)
    return rows.unionByName(added_rows, allowMissingColumns=True).select(*rows.columns)


def conform_to_schema(
    rows: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by the columns in `keep`.

    Date strings are parsed. A missing column defaults to 0 if it is derived and null otherwise.
    """
    dtypes = dict(rows.dtypes)

    def conform_column(field: Field) -> str | Column:
        if dtypes.get(field.name) == field.type:
            return field.name
        if field.name not in dtypes:
            value = lit(0 if field.derived else None)
        elif field.type == "date" and dtypes[field.name] == "string":
            value = parse_date(col(field.name))
        else:
            value = col(field.name)
        return value.cast(field.type).alias(field.name)

    return rows.select(*map(conform_column, table.fields), *keep)


def append_rows(
    rows: DataFrame,
    new_rows: DataFrame,
    table: Table,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Append rows by column name, or by position into `columns`. Missing columns get defaults."""
    named_rows = new_rows.toDF(*columns) if columns else new_rows
    unknown_columns = set(named_rows.columns) - set(table.columns)
    if unknown_columns:
        raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}")
    return conform_to_schema(rows, table).unionByName(
        conform_to_schema(named_rows, table)
    )


def add_column(
    rows: DataFrame,
    name: str,
    data_type: str,
    default: object,
    after: str | None = None,
) -> DataFrame:
    """Add a column filled with `default`, at the end or following the `after` column.

    An existing column with the same name is replaced.
    """
    columns: list[str | Column] = [column for column in rows.columns if column != name]
    position = columns.index(after) + 1 if after else len(columns)
    columns.insert(position, lit(default).cast(data_type).alias(name))
    return rows.select(*columns)


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions read the pre-update values."""
    schema = rows.schema
    return rows.withColumns(
        {
            name: when(condition, value.cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
    )


def update_from(
    rows: DataFrame, source: DataFrame, key: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Update columns from `source`, which must have one row per join key.

    A null in a matched source row overwrites the old value. Unmatched rows are unchanged.
    """
    packed_source = source.withColumn("_new", struct(*columns)).drop(*columns)
    new_values = col("_new")
    updated = update_where(
        rows.join(packed_source, key, "left"),
        new_values.isNotNull(),
        {name: new_values[name] for name in columns},
    )
    return updated.select(*rows.columns)


def delete_where(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the remaining and the deleted rows. Rows where the condition is null remain."""
    return rows.where(~is_true(condition)), rows.where(condition)
