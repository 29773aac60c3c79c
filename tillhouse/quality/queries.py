"""Entry points for running data quality checks on the Parquet extract in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import constraints
from tillhouse.operators.requests import filter_by_kind
from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.quality import import_files, stored_tables
from tillhouse.schema import CHANGE_FEED, DELETE_ORDER, IMPORT_LINES, ORDERS
from tillhouse.sources.extract import FILE_NAMES, open_extract, read_table
from tillhouse.sources.versioned import VersionedFolder


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import records that are missing a required value."""
    return import_files.missing_values(read_table(spark, data_dir, IMPORT_LINES))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import records with duplicate primary keys."""
    return import_files.find_duplicate_primary_keys(
        read_table(spark, data_dir, IMPORT_LINES)
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import values that violate their column's type or length, including invalid dates."""
    return import_files.find_invalid_values(read_table(spark, data_dir, IMPORT_LINES))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return foreign key values with no matching parent row, using the extract's table names.

    The violating rows are published to `output_dir`, which defaults to a scratch folder.
    """
    violations = stored_tables.find_foreign_key_violations(
        open_extract(spark, data_dir)
    )
    missing_parents = violations.pop(stored_tables.MISSING_PARENTS)
    output = VersionedFolder(spark, output_dir or create_scratch_folder(spark))
    output.commit(output.latest(), violations)
    return missing_parents.replace(FILE_NAMES, subset="table_name")


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested order deletions would be blocked by lines under ON DELETE RESTRICT."""
    requests = filter_by_kind(read_table(spark, data_dir, CHANGE_FEED), DELETE_ORDER)
    return constraints.check_delete_restrict(
        open_extract(spark, data_dir), ORDERS, requests
    )


def check_unused_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreferenced brands, categories, stores, staff, products and orders."""
    return stored_tables.find_unreferenced_rows(open_extract(spark, data_dir))


def check_order_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable date strings in stored orders, with the order id and column name."""
    return stored_tables.find_unparsed_dates(read_table(spark, data_dir, ORDERS))


def check_duplicate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (store, product) pairs with more than one stock row."""
    return stored_tables.duplicate_stock(open_extract(spark, data_dir))


def check_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total spend per unknown customer id."""
    return cast_decimals_to_double(
        stored_tables.find_orphan_orders(open_extract(spark, data_dir))
    )


def check_status_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status and dates are inconsistent."""
    return stored_tables.find_status_date_conflicts(open_extract(spark, data_dir))
