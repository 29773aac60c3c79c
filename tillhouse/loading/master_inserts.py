"""Validate master data inserts into an existing database, with row-by-row insert semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillhouse.database import Database
from tillhouse.loading.records import arrival_order, split_records, cast_records
from tillhouse.operators.constraints import (
    DUPLICATE_KEY,
    MISSING_PARENT,
    is_not_rejected,
    reject_where,
    reject_later_duplicates,
    reject_missing_parent,
)
from tillhouse.plans.graphs import find_nodes_with_valid_ancestry
from tillhouse.plans.joins import lookup, union_all, anti_join
from tillhouse.plans.ordered import OrderedGroups, latest, asof_join
from tillhouse.plans.scratch import run_concurrently, materialize
from tillhouse.schema import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    STAFFS,
    STORES,
    TABLES,
    Table,
)

# Tables in the second level have foreign keys to tables in the first.
_DEPENDENCY_LEVELS = ((BRANDS, CATEGORIES, STORES, CUSTOMERS), (STAFFS, PRODUCTS))
MASTER_TABLES = tuple(table.name for level in _DEPENDENCY_LEVELS for table in level)


def validate_master_records(db: Database, lines: DataFrame) -> dict[str, DataFrame]:
    """Return the typed records of each master table, with `outcome` set on the rejected ones.

    Each record is validated against the existing rows and the records inserted before it. A
    rejected record does not reserve its key, and a manager inserted later does not satisfy the
    foreign key.
    """
    all_records = materialize(split_records(lines, MASTER_TABLES))
    validated: dict[str, DataFrame] = {}

    def validate_table(table: Table) -> DataFrame:
        records = cast_records(all_records, table)
        for field in table.foreign_keys:
            if field.parent == table.name:
                records = _reject_missing_managers(db, records)
            else:
                parents = union_all(
                    [db[field.parent], validated[field.parent].where(is_not_rejected())]
                )
                parent_keys = parents.select(*TABLES[field.parent].key)
                records = reject_missing_parent(records, field, parent_keys)
        existing_keys = db[table.name].select(*table.key, lit(True).alias("taken"))
        records = reject_where(
            lookup(records, existing_keys, table.key), col("taken"), DUPLICATE_KEY
        )
        return reject_later_duplicates(
            materialize(records), table.primary_key, arrival_order()
        )

    for level in _DEPENDENCY_LEVELS:
        validated |= zip(
            (table.name for table in level),
            run_concurrently(lines.sparkSession, validate_table, level),
        )
    return validated


def _reject_missing_managers(db: Database, records: DataFrame) -> DataFrame:
    """Reject staff records whose manager does not exist at the time they are inserted.

    After a record is processed, its staff id exists if its manager existed or the id already did.
    Each record therefore has edges to the latest preceding record of its manager and of its own id,
    and a path along these edges must end at a root: a record with no unresolved manager.
    """
    records = materialize(records.withColumn("node", monotonically_increasing_id()))
    insert_order = arrival_order().alias("turn")
    valid_records = records.where(is_not_rejected()).select(
        "node", "staff_id", "manager_id", insert_order
    )
    unresolved = anti_join(
        valid_records.where("manager_id != staff_id"),
        db.staffs.select(col("staff_id").alias("manager_id")),
        "manager_id",
    )
    candidate_managers = valid_records.select("staff_id", "turn", "node").toDF(
        "manager_id", "turn", "parent"
    )
    manager_edges = asof_join(
        unresolved, candidate_managers, ["manager_id"], "turn", "parent"
    )
    manager_edges = materialize(manager_edges.select("node", "parent"))
    by_staff_id = OrderedGroups.of(valid_records, ["staff_id"], ["turn"])
    same_id_edges = by_staff_id.before(parent=latest(col("node"))).rows.select(
        "node", "parent"
    )
    roots = valid_records.select("node").join(manager_edges, "node", "left_anti")
    edges = materialize(
        union_all([manager_edges.dropna(), same_id_edges.dropna(), roots])
    )

    orphans = anti_join(
        manager_edges, find_nodes_with_valid_ancestry(edges).toDF("parent"), "parent"
    )
    flagged = records.join(
        orphans.select("node", lit(True).alias("absent")), "node", "left"
    )
    return reject_where(flagged, col("absent"), MISSING_PARENT).drop("node", "absent")
