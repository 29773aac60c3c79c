"""Warehouse load jobs. Each makes a single commit, so an interrupted job is safe to rerun.

The import jobs take CSV `lines` as read by `sources.csv_files`. Rejected records are written to
the `quarantine` table with their file, line number, raw text and rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.database import Database
from tillhouse.loading.import_log import (
    compute_file_digests,
    build_import_log_edits,
    find_new_files,
    refused_records,
)
from tillhouse.loading.master_inserts import MASTER_TABLES, validate_master_records
from tillhouse.loading.merges import (
    UNCHANGED,
    compute_catalogue_changes,
    compute_stock_count_differences,
)
from tillhouse.loading.records import (
    arrival_order,
    parse_records,
    split_records,
    cast_records,
)
from tillhouse.operators import totals
from tillhouse.operators.constraints import (
    is_not_rejected,
    reject_later_duplicates,
    reject_missing_parent,
)
from tillhouse.operators.edits import append_edit, upsert_edit
from tillhouse.plans.graphs import find_nodes_with_valid_ancestry
from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import run_concurrently, materialize, scratch_scope
from tillhouse.quality.stored_tables import find_unparsed_dates
from tillhouse.schema import (
    CUSTOMERS,
    IMPORTED_FILES,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    STOCKS,
    TABLES,
    Table,
)
from tillhouse.sources.extract import normalize_dates, open_extract
from tillhouse.warehouse import Snapshot, Warehouse

# Report tables for a job's latest run, published alongside the tables that it changed.
UNPARSED_DATES = "unparsed_dates"
CATALOGUE_CHANGES = "catalogue_changes"
STOCK_COUNT_DIFFERENCES = "stock_count_differences"


def build_database(warehouse: Warehouse, extract: str) -> Snapshot:
    """Overwrite the warehouse from an extract, with parsed dates, order totals and loyalty points."""
    db = totals.with_totals_and_points(open_extract(warehouse.spark, extract))
    return warehouse.reset({name: db[name] for name in TABLES})


def store_orders_with_parsed_dates(warehouse: Warehouse, orders: DataFrame) -> Snapshot:
    """Store orders with their date strings parsed, and report the values that fail to parse."""
    tables = {
        ORDERS.name: normalize_dates(orders),
        UNPARSED_DATES: find_unparsed_dates(orders),
    }
    return warehouse.commit(warehouse.snapshot(), tables)


def backfill_order_totals(warehouse: Warehouse) -> Snapshot:
    """Rewrite the orders table with `total_amount` computed from the order items."""
    db = warehouse.snapshot()
    return warehouse.commit(db, {ORDERS.name: totals.backfill_order_totals(db)})


def backfill_loyalty_points(warehouse: Warehouse) -> Snapshot:
    """Rewrite the customers table with `loyalty_point` computed from the order items."""
    db = warehouse.snapshot()
    return warehouse.commit(db, {CUSTOMERS.name: totals.backfill_loyalty_points(db)})


@scratch_scope()
def import_database(warehouse: Warehouse, lines: DataFrame) -> Snapshot:
    """Overwrite the warehouse with a full import of all nine tables, enforcing every constraint.

    Rejections cascade from parent to child records, including through manager chains of any depth.
    """
    records = split_records(lines)
    validated: dict[str, DataFrame] = {}
    for names in _iter_dependency_levels():
        validate = partial(_validate_records, records, validated)
        validated.update(
            zip(
                names,
                run_concurrently(warehouse.spark, validate, map(TABLES.get, names)),
            )
        )
    for name, table in TABLES.items():
        if table.unique:
            validated[name] = reject_later_duplicates(
                validated[name], table.primary_key, arrival_order()
            )
    return warehouse.reset(
        {name: df.where(is_not_rejected()) for name, df in validated.items()}
        | {QUARANTINE.name: union_all(map(refused_records, validated.values()))}
        | {IMPORTED_FILES.name: compute_file_digests(lines, TABLES)}
    )


@scratch_scope()
def replace_from_csv(warehouse: Warehouse, table: Table, lines: DataFrame) -> Snapshot:
    """Overwrite one table with its files' valid records. Primary and foreign keys are not checked."""
    db = warehouse.snapshot()
    records = materialize(parse_records(lines, table))
    previous_files = db[IMPORTED_FILES.name].where(col("table_name") == table.name)
    log_edits = build_import_log_edits(
        compute_file_digests(lines, [table.name]), records, forget=previous_files
    )
    return warehouse.commit(
        db, {table.name: records.where(is_not_rejected())} | log_edits
    )


@scratch_scope()
def append_from_csv(warehouse: Warehouse, table: Table, lines: DataFrame) -> Snapshot:
    """Append the valid records of files not yet imported. Primary and foreign keys are not checked.

    A file is identified by both its path and its content, so a daily `orders.csv` loads every day.
    """
    db = warehouse.snapshot()
    files, new_lines = find_new_files(db, lines, [table.name])
    records = materialize(parse_records(new_lines, table))
    edits = {
        table.name: append_edit(records.where(is_not_rejected()))
    } | build_import_log_edits(files, records)
    return warehouse.commit(db, edits)


@scratch_scope()
def insert_master_records(warehouse: Warehouse, lines: DataFrame) -> Snapshot:
    """Insert brands, categories, stores, staff, customers and products that satisfy every constraint.

    Existing rows are left unchanged, and previously imported files are skipped.
    """
    db = warehouse.snapshot()
    files, new_lines = find_new_files(db, lines, MASTER_TABLES)
    if files.isEmpty():
        return db
    validated = validate_master_records(db, new_lines)
    edits = {
        name: append_edit(records.where(is_not_rejected()))
        for name, records in validated.items()
    }
    return warehouse.commit(
        db, edits | build_import_log_edits(files, union_all(validated.values()))
    )


@scratch_scope()
def merge_product_catalog(warehouse: Warehouse, lines: DataFrame) -> Snapshot:
    """Upsert the products of a re-imported catalogue. No product is deleted."""
    db = warehouse.snapshot()
    records = _validate_against_stored(db, lines, PRODUCTS)
    changes = materialize(
        compute_catalogue_changes(db.products, records.where(is_not_rejected()))
    )
    tables = {
        PRODUCTS.name: upsert_edit(changes.where(col("action") != UNCHANGED)),
        CATALOGUE_CHANGES: changes,
    }
    files = compute_file_digests(lines, [PRODUCTS.name])
    return warehouse.commit(
        db, tables | build_import_log_edits(files, records, forget=files)
    )


@scratch_scope()
def merge_stock_counts(warehouse: Warehouse, lines: DataFrame) -> Snapshot:
    """Upsert stock counts, replacing all rows for each counted store and product with a single row."""
    db = warehouse.snapshot()
    records = _validate_against_stored(db, lines, STOCKS)
    counts = materialize(
        compute_stock_count_differences(db.stocks, records.where(is_not_rejected()))
    )
    tables = {STOCKS.name: upsert_edit(counts), STOCK_COUNT_DIFFERENCES: counts}
    files = compute_file_digests(lines, [STOCKS.name])
    return warehouse.commit(
        db, tables | build_import_log_edits(files, records, forget=files)
    )


def _iter_dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield table names in topological levels, with parent tables before their children."""
    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in table.foreign_keys} - {name}
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while names := sorter.get_ready():
        yield names
        sorter.done(*names)


def _validate_records(
    all_records: DataFrame, screened: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Apply all checks except key uniqueness, given the validated parent tables in `screened`."""
    records = cast_records(all_records, table)
    self_references = [
        field for field in table.foreign_keys if field.parent == table.name
    ]
    for field in table.foreign_keys:
        if field not in self_references:
            parents = screened[field.parent].where(is_not_rejected())
            parent_keys = parents.select(*TABLES[field.parent].key).distinct()
            records = reject_missing_parent(records, field, parent_keys)
    records = materialize(records)
    for field in self_references:
        edges = records.where(is_not_rejected()).select(table.primary_key, field.name)
        valid_nodes = find_nodes_with_valid_ancestry(edges.toDF("node", "parent"))
        records = reject_missing_parent(
            records, field, valid_nodes.toDF(table.primary_key)
        )
    return records


def _validate_against_stored(db: Database, lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's records and reject those whose foreign keys have no match in `db`."""
    records = parse_records(lines, table)
    for field in table.foreign_keys:
        records = reject_missing_parent(records, field, db[field.parent])
    return materialize(records)
