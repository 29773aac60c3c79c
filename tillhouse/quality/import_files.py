"""Data quality checks on CSV lines before import. Malformed records are handled by the import."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from tillhouse.functions.csv_fields import get_cast_failure_reason, cast_field
from tillhouse.loading.records import LINEAGE_COLUMNS, extract_field_values
from tillhouse.operators.constraints import repeated_keys
from tillhouse.plans.scratch import materialize
from tillhouse.schema import ID_TYPE, TABLES, Field


def missing_values(lines: DataFrame) -> DataFrame:
    """Return one row for each null value in a required column of a record."""
    field_values = extract_field_values(
        lines, {name: table.required_columns for name, table in TABLES.items()}
    )
    return field_values.where(col("raw_value").isNull()).select(
        *LINEAGE_COLUMNS, "column_name"
    )


def find_duplicate_primary_keys(lines: DataFrame) -> DataFrame:
    """Return records with a duplicate primary key in their table's files, compared numerically."""
    field_values = extract_field_values(
        lines, {name: table.key for name, table in TABLES.items() if table.unique}
    )
    key_value = cast_field(col("raw_value"), Field("key_value", ID_TYPE))
    keys = materialize(
        field_values.select(*LINEAGE_COLUMNS, key_value.alias("key_value"))
    )
    return repeated_keys(keys, ["table_name", "key_value"])


def find_invalid_values(lines: DataFrame) -> DataFrame:
    """Return one row per value that fails length, numeric or date validation, with the `rule`."""
    # A column name has the same type and length in every table, and many columns share both.
    columns_by_domain = defaultdict(set)
    for table in TABLES.values():
        for field in table.source_fields:
            columns_by_domain[replace(field, name="", required=False, parent=None)].add(
                field.name
            )
    raw_value = col("raw_value")
    rules = (
        when(
            col("column_name").isin(*names),
            get_cast_failure_reason(raw_value, cast_field(raw_value, f), f),
        )
        for f, names in columns_by_domain.items()
    )
    field_values = extract_field_values(
        lines, {name: table.source_columns for name, table in TABLES.items()}
    )
    # Explode blocks predicate pushdown, which would duplicate the expression in the filter.
    validated = field_values.withColumn("rule", explode(array(coalesce(*rules))))
    return validated.where(col("rule").isNotNull())
