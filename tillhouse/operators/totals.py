"""Order totals and loyalty points, the two columns derived from order lines.

Both are always recomputed from all lines of an order or customer. Incrementally adding rounded
deltas to the stored values would accumulate rounding errors.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.database import Database
from tillhouse.functions.money import loyalty_points, net_amount, round_to_cents
from tillhouse.operators.edits import Edits, add_column, upsert_edit, update_from
from tillhouse.plans.joins import semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import CUSTOMERS, MONEY_TYPE, ORDERS

REPAIRS = "repairs"
TOTALS, POINTS = TOTALS_AND_POINTS = ("total_amount", "loyalty_point")


def compute_order_amounts(lines: DataFrame) -> DataFrame:
    """Compute the unrounded `amount` of every `order_id` that has lines."""
    return lines.groupBy("order_id").agg(F.sum(net_amount()).alias("amount"))


def get_orders_with_amount(db: Database, how: str = "inner") -> DataFrame:
    """Return orders with their unrounded `amount`; `how="left"` includes orders without lines.

    Lines are aggregated before the shuffle, so both sides of the join have one row per order.
    """
    return db.orders.join(compute_order_amounts(db.order_items), "order_id", how)


def backfill_order_totals(db: Database) -> DataFrame:
    """Return orders with `total_amount` after `shipped_date`; 0 for an order without lines."""
    orders = add_column(db.orders, "total_amount", MONEY_TYPE, 0, after="shipped_date")
    return update_from(orders, _compute_order_totals(db), "order_id", ["total_amount"])


def backfill_loyalty_points(db: Database) -> DataFrame:
    """Return customers with `loyalty_point` as the last column; 0 for a customer without lines."""
    customers = add_column(db.customers, "loyalty_point", "bigint", 0)
    return update_from(
        customers,
        _compute_loyalty_points(get_orders_with_amount(db)),
        "customer_id",
        ["loyalty_point"],
    )


def with_totals_and_points(db: Database) -> Database:
    """Return the database with both backfills. Spark prunes a backfill whose column is unused."""
    backfills = {
        ORDERS.name: backfill_order_totals,
        CUSTOMERS.name: backfill_loyalty_points,
    }
    return Database(lambda name: backfills[name](db) if name in backfills else db[name])


def refresh_after_sales(
    db: Database, sold_lines: DataFrame, columns: Collection[str] = TOTALS_AND_POINTS
) -> Edits:
    """Recompute the order totals, loyalty points, or both, that `sold_lines` affect.

    The lines must include their order's `customer_id` and not be in `db` yet. Orders and lines are
    each read once, because points and totals are derived from the same per-order sums.
    """
    if not columns:
        return {}
    if POINTS in columns:
        orders = materialize(
            semi_join(db.orders.drop(TOTALS), sold_lines, "customer_id")
        )
    else:
        orders = materialize(db.with_orders_in(sold_lines).orders.drop(TOTALS))
    order_customers = orders.select("order_id", "customer_id")
    stored = db.near_orders(orders).order_items.join(order_customers, "order_id")
    lines = union_all(
        [stored, sold_lines.select(*stored.columns, lit(True).alias("is_new"))]
    )
    amounts = materialize(
        lines.groupBy("order_id", "customer_id").agg(
            F.sum(net_amount()).alias("amount"), F.max("is_new").alias("has_new")
        )
    )
    edits = {}
    if TOTALS in columns:
        totals = amounts.where("has_new").select(
            "order_id", round_to_cents("amount").alias(TOTALS)
        )
        edits[ORDERS.name] = upsert_edit(orders.join(totals, "order_id"))
    if POINTS in columns:
        customers = db.customers.drop(POINTS)
        edits[CUSTOMERS.name] = upsert_edit(
            customers.join(_compute_loyalty_points(amounts), "customer_id")
        )
    return edits


def repair_totals_and_points(db: Database) -> Edits:
    """Correct totals and points that no longer match the order lines, e.g. after deletions.

    The `repairs` entry lists each corrected `entity` with its stale and correct value.
    """
    stale_totals = _find_mismatches(
        "order", "total_amount", db.orders, backfill_order_totals(db)
    )
    stale_points = _find_mismatches(
        "customer", "loyalty_point", db.customers, backfill_loyalty_points(db)
    )
    repairs = materialize(stale_totals.unionByName(stale_points))

    def build_repair_edit(entity: str, column: str, stored: DataFrame) -> DataFrame:
        corrections = repairs.where(col("entity") == entity).select(
            col("entity_id").alias(f"{entity}_id"), col("correct_value").alias(column)
        )
        return upsert_edit(stored.drop(column).join(corrections, f"{entity}_id"))

    return {
        ORDERS.name: build_repair_edit("order", "total_amount", db.orders),
        CUSTOMERS.name: build_repair_edit("customer", "loyalty_point", db.customers),
        REPAIRS: repairs,
    }


def _compute_order_totals(db: Database) -> DataFrame:
    amounts = compute_order_amounts(db.order_items)
    return amounts.select("order_id", round_to_cents("amount").alias("total_amount"))


def _compute_loyalty_points(amounts: DataFrame) -> DataFrame:
    by_customer = amounts.groupBy("customer_id")
    return by_customer.agg(loyalty_points(F.sum("amount")).alias("loyalty_point"))


def _find_mismatches(
    entity: str, column: str, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    def select_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col(f"{entity}_id").alias("entity_id"),
            col(column).cast(MONEY_TYPE).alias(alias),
        )

    return (
        select_values(stored, "stale_value")
        .join(select_values(expected, "correct_value"), "entity_id")
        .where(~col("stale_value").eqNullSafe(col("correct_value")))
        .select(
            lit(entity).alias("entity"), "entity_id", "stale_value", "correct_value"
        )
    )
