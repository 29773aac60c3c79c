"""Data quality checks on stored tables, for issues that the declared constraints allow or missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, nullif, when

from tillhouse.database import Database
from tillhouse.functions.dates import parse_date
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.constraints import (
    MISSING_PARENT,
    check_delete_restrict,
    check_not_null,
    check_primary_key,
)
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import (
    NOT_SHIPPED_STATUSES,
    ORDER_DATE_COLUMNS,
    STOCK_KEY,
    SHIPPED,
    TABLES,
    Field,
    Table,
)

MISSING_PARENTS = "missing_parents"


def run_all_checks(db: Database) -> dict[str, DataFrame]:
    """Return the violations of each integrity check by name. All are empty for valid tables."""
    missing_values = (
        check_not_null(db[name], table).select(
            lit(name).alias("table_name"), "column_name"
        )
        for name, table in TABLES.items()
    )
    duplicate_keys = (
        check_primary_key(db[name], table).select(
            lit(name).alias("table_name"),
            col(table.primary_key).alias("key_value"),
            "copies",
        )
        for name, table in TABLES.items()
        if table.unique
    )
    return {
        "missing_values": union_all(missing_values)
        .groupBy("table_name", "column_name")
        .count(),
        "repeated_keys": union_all(duplicate_keys).distinct(),
        **find_foreign_key_violations(db),
        "duplicate_stock": duplicate_stock(db),
        "orphan_orders": find_orphan_orders(db),
        "status_and_date_conflicts": find_status_date_conflicts(db),
    }


def find_foreign_key_violations(db: Database) -> dict[str, DataFrame]:
    """Return `missing_parents` and each child table's violating rows as `<table>_without_parent`.

    A row appears once per violated foreign key, tagged with `column_name` and `rule`.
    """
    missing_parents = materialize(find_missing_parents(db))

    def find_violating_rows(table: Table, field: Field) -> DataFrame:
        matches_column = (col("table_name") == table.name) & (
            col("column_name") == field.name
        )
        missing_ids = missing_parents.where(matches_column).select(
            col("missing_id").alias(field.name)
        )
        rows = db[table.name].join(missing_ids, field.name, "left_semi")
        return rows.withColumns(
            {"column_name": lit(field.name), "rule": lit(MISSING_PARENT)}
        )

    return {MISSING_PARENTS: missing_parents} | {
        f"{name}_without_parent": union_all(
            find_violating_rows(table, key) for key in table.foreign_keys
        )
        for name, table in TABLES.items()
        if table.foreign_keys
    }


def find_missing_parents(db: Database) -> DataFrame:
    """Return each foreign key value that has no matching parent, with its row count.

    Values are aggregated before the join, so a hot key is a single row and cannot cause skew.
    Use `constraints.check_foreign_keys` to validate an incoming batch.
    """

    def find_missing_ids(table: Table, field: Field) -> DataFrame:
        child_keys = db[table.name].select(col(field.name).alias("missing_id")).dropna()
        parent_keys = (
            db[field.parent].select(*TABLES[field.parent].key).toDF("missing_id")
        )
        unmatched = (
            child_keys.groupBy("missing_id")
            .count()
            .join(parent_keys, "missing_id", "left_anti")
        )
        return unmatched.select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "missing_id",
            col("count").alias("row_count"),
        )

    return union_all(
        find_missing_ids(t, field) for t in TABLES.values() for field in t.foreign_keys
    )


def find_unreferenced_rows(db: Database) -> DataFrame:
    """Return the primary keys in all parent tables that no other row references."""
    non_self_manager_id = nullif("manager_id", "staff_id")
    db = db.with_tables(staffs=db.staffs.withColumn("manager_id", non_self_manager_id))
    parent_names = sorted(
        {field.parent for table in TABLES.values() for field in table.foreign_keys}
    )
    return union_all(
        check_delete_restrict(db, TABLES[name], db[name])
        .where(col("verdict") == "allowed")
        .select(
            lit(name).alias("table_name"),
            col(TABLES[name].primary_key).alias("key_value"),
        )
        for name in parent_names
    )


def find_unparsed_dates(orders: DataFrame) -> DataFrame:
    """Return date strings in extracted orders that cannot be parsed and will load as null."""
    date_strings = orders.select(
        "order_id", *(col(name).cast("string") for name in ORDER_DATE_COLUMNS)
    )
    unpivoted = date_strings.unpivot(
        "order_id", list(ORDER_DATE_COLUMNS), "column_name", "raw_value"
    )
    return unpivoted.where(
        col("raw_value").isNotNull() & parse_date(col("raw_value")).isNull()
    )


def duplicate_stock(db: Database) -> DataFrame:
    """Return (store, product) pairs with multiple stock rows. All their sales are rejected."""
    stock_stats = db.stocks.groupBy(*STOCK_KEY).agg(
        count("*").alias("row_count"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("quantity").alias("total_quantity"),
    )
    return stock_stats.where("row_count > 1")


def find_orphan_orders(db: Database) -> DataFrame:
    """Return the order count and total spend per unknown customer id.

    These orders earn no loyalty points and are omitted from customer rankings.
    """
    orphan_orders = lookup(
        db.orders, db.customers.select("customer_id"), "customer_id", "left_anti"
    )
    return (
        get_orders_with_amount(db.with_tables(orders=orphan_orders), "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            round_to_cents(F.sum("amount")).alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def find_status_date_conflicts(db: Database) -> DataFrame:
    """Return one row per order and shipping `rule` that its status or dates violate."""
    status = col("order_status")
    order_date = col("order_date")
    shipped_date = col("shipped_date")
    conflicts = {
        "shipped_without_date": (status == SHIPPED) & shipped_date.isNull(),
        "date_without_shipping": status.isin(*NOT_SHIPPED_STATUSES)
        & shipped_date.isNotNull(),
        "shipped_before_order": shipped_date < order_date,
        "required_before_order": col("required_date") < order_date,
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in conflicts.items())
    )
    violations = db.orders.withColumn("rule", explode(violated_rules)).where(
        col("rule").isNotNull()
    )
    return violations.select("order_id", "rule", "store_id", "order_status")
