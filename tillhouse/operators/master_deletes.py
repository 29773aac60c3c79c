"""Delete unreferenced products, staff, stores, brands and categories. Deletes never cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.database import Database
from tillhouse.functions.conditions import is_true
from tillhouse.operators.constraints import OUTCOME, check_delete_restrict
from tillhouse.operators.edits import Edits, delete_edit
from tillhouse.operators.orders import DELETED
from tillhouse.plans.graphs import sum_over_descendants
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import BRANDS, CATEGORIES, PRODUCTS, STAFFS, STORES, Table

MASTER_DELETIONS = "master_deletions"
DELETABLE_TABLES = (PRODUCTS, STAFFS, STORES, BRANDS, CATEGORIES)


def delete_master_records(db: Database, requests: DataFrame) -> Edits:
    """Delete each requested row (table_name, row_id) that no remaining row references.

    A deleted product no longer blocks its brand and category, and a deleted staff member no longer
    blocks their store and manager, transitively. Staff in a management cycle block each other.

    The `master_deletions` entry lists each distinct request with the `child_rows` that still
    reference it and its `outcome`: `deleted`, `blocked` or `not_found`. Requests without an id are
    ignored.
    """

    def select_keys(df: DataFrame, table: Table) -> DataFrame:
        table_rows = df.where(col("table_name") == table.name)
        return table_rows.select(col("row_id").cast("bigint").alias(table.primary_key))

    def check_deletes(snapshot: Database, table: Table) -> DataFrame:
        results = check_delete_restrict(snapshot, table, select_keys(requests, table))
        renamed = results.replace("allowed", DELETED).toDF(
            "row_id", "child_rows", OUTCOME
        )
        return renamed.select(lit(table.name).alias("table_name"), "*")

    def select_deleted_keys(outcomes: DataFrame, table: Table) -> DataFrame:
        return select_keys(outcomes.where(col(OUTCOME) == DELETED), table)

    db_without_managers = db.with_tables(
        staffs=db.staffs.withColumn("manager_id", lit(None).cast("long"))
    )
    first_pass = materialize(
        check_deletes(db, PRODUCTS).union(check_deletes(db_without_managers, STAFFS))
    )
    deletable_staff = materialize(
        _filter_deletable_staff(db.staffs, select_deleted_keys(first_pass, STAFFS))
    )
    # Deletable staff keep their primary key so their own request matches, but have no foreign keys.
    pruned_db = db.with_tables(
        products=db.products.join(
            select_deleted_keys(first_pass, PRODUCTS), "product_id", "left_anti"
        ),
        staffs=union_all(
            [db.staffs.join(deletable_staff, "staff_id", "left_anti"), deletable_staff]
        ),
    )
    product_outcomes = first_pass.where(col("table_name") == PRODUCTS.name)
    outcomes = materialize(
        union_all(
            [
                product_outcomes,
                *(check_deletes(pruned_db, t) for t in DELETABLE_TABLES[1:]),
            ]
        )
    )
    return {MASTER_DELETIONS: outcomes} | {
        t.name: delete_edit(select_deleted_keys(outcomes, t)) for t in DELETABLE_TABLES
    }


def _filter_deletable_staff(staffs: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return the candidates that are in no cycle and whose descendants are all candidates too."""
    flagged_staff = staffs.join(
        candidate_ids.withColumn("is_free", lit(True)), "staff_id", "left"
    )
    edges = materialize(
        flagged_staff.select(
            col("staff_id").alias("node"),
            col("manager_id").alias("parent"),
            lit(1).cast("bigint").alias("team"),
            col("is_free").isNull().cast("bigint").alias("staying"),
        )
    )
    subtree_totals = sum_over_descendants(edges, ["team", "staying"])
    unblocked = subtree_totals.where("staying = 0").join(
        edges.select("node", "parent"), "node"
    )
    with_parent_size = lookup(
        unblocked,
        subtree_totals.select("node", "team").toDF("parent", "above"),
        "parent",
    )
    # A node's subtree is the same size as its parent's only when the node is in a cycle.
    outside_cycles = with_parent_size.where(~is_true(col("team") == col("above")))
    return outside_cycles.select(col("node").alias("staff_id"))
