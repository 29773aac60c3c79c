"""Cascade deletes from customers to orders to order lines, and restock the deleted quantities.

Order totals and loyalty points are left unchanged; `totals.repair_totals_and_points` corrects them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.database import Database
from tillhouse.functions.conditions import is_true
from tillhouse.operators.constraints import OUTCOME
from tillhouse.operators.edits import Edits, append_edit, delete_where, delete_edit
from tillhouse.operators.orders import DELETED, NOT_FOUND
from tillhouse.operators.stock import apply_stock_movements
from tillhouse.plans.id_filter import IdFilter
from tillhouse.plans.joins import Keys, lookup, semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.plans.spread import spread_lookup
from tillhouse.schema import (
    CHANGE_JOURNAL,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    STOCK_KEY,
    REMOVED_LINES,
    REMOVED_ORDERS,
)

_ORDER_ID_COLUMNS = ("order_id", "customer_id", "store_id")


def delete_customers(db: Database, requests: DataFrame, restock: bool = True) -> Edits:
    """Delete customers with their orders and order lines. An unknown id deletes nothing."""
    customers = materialize(
        semi_join(db.customers.select("customer_id"), requests, "customer_id")
    )
    orders = materialize(
        semi_join(db.orders.select(*_ORDER_ID_COLUMNS), customers, "customer_id")
    )
    return {
        CHANGE_JOURNAL.name: _build_journal_entries(requests, customers, "customer_id"),
        CUSTOMERS.name: delete_edit(customers),
    } | _remove_orders(db, orders, restock)


def delete_orders(db: Database, requests: DataFrame, restock: bool = True) -> Edits:
    """Delete orders and their lines, regardless of order status."""
    orders = materialize(db.with_orders_in(requests).orders.select(*_ORDER_ID_COLUMNS))
    journal_edits = {
        CHANGE_JOURNAL.name: _build_journal_entries(requests, orders, "order_id")
    }
    return journal_edits | _remove_orders(db, orders, restock)


def delete_order_lines(db: Database, requests: DataFrame) -> Edits:
    """Delete all order lines that match a request on all five columns. Nulls never match."""
    join_keys = ORDER_ITEMS.columns
    requested_lines = (
        requests.select(*join_keys).distinct().withColumn("requested", lit(True))
    )
    flagged_lines = materialize(
        lookup(db.with_orders_in(requests).order_items, requested_lines, join_keys)
    )
    remaining_lines, removed_lines = delete_where(flagged_lines, col("requested"))
    journal_edits = {
        CHANGE_JOURNAL.name: _build_journal_entries(requests, removed_lines, join_keys)
    }
    return journal_edits | _remove_lines(db, remaining_lines, removed_lines)


def delete_order_lines_where(db: Database, condition: Column) -> Edits:
    """Delete the order lines for which `condition` is true."""
    remaining_lines, removed_lines = delete_where(db.order_items, condition)
    return _remove_lines(db, remaining_lines, materialize(removed_lines))


def with_restocked_flag(
    db: Database, removed_lines: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Add `restocked`: whether a removed line's store has a stock row for its product."""
    stock_keys = (
        db.stocks.select(*STOCK_KEY).distinct().withColumn("restocked", lit(True))
    )
    return join_fn(removed_lines, stock_keys, STOCK_KEY).withColumn(
        "restocked", is_true(col("restocked"))
    )


def build_line_removal_edit(
    remaining_lines: DataFrame, removed_lines: DataFrame
) -> DataFrame:
    """Build the edit that replaces each affected order's lines with its remaining ones."""
    order_ids = removed_lines.select("order_id").distinct()
    remaining_lines = IdFilter.of(removed_lines, "order_id").candidates(remaining_lines)
    return union_all(
        [
            append_edit(semi_join(remaining_lines, order_ids, "order_id")),
            delete_edit(order_ids),
        ]
    )


def _remove_orders(db: Database, orders: DataFrame, restock: bool) -> Edits:
    lines = lookup(db.near_orders(orders).order_items, orders, "order_id", "inner")
    return {
        ORDERS.name: delete_edit(orders.select("order_id")),
        ORDER_ITEMS.name: delete_edit(orders.select("order_id")),
        REMOVED_ORDERS.name: append_edit(orders),
    } | _restock_removed_lines(db, lines, restock)


def _remove_lines(
    db: Database, remaining_lines: DataFrame, removed_lines: DataFrame
) -> Edits:
    parent_orders = db.with_orders_in(removed_lines).orders.select(*_ORDER_ID_COLUMNS)
    restock_edits = _restock_removed_lines(
        db, spread_lookup(removed_lines, parent_orders, ["order_id"]), restock=True
    )
    return {
        ORDER_ITEMS.name: build_line_removal_edit(remaining_lines, removed_lines)
    } | restock_edits


def _restock_removed_lines(db: Database, lines: DataFrame, restock: bool) -> Edits:
    if not restock:
        return {
            REMOVED_LINES.name: append_edit(lines.withColumn("restocked", lit(False)))
        }
    lines = materialize(lines)
    db = db.with_tables(stocks=materialize(semi_join(db.stocks, lines, STOCK_KEY)))
    restock_units = lines.groupBy(*STOCK_KEY).agg(F.sum("quantity").alias("units"))
    stock_edits = apply_stock_movements(
        db, semi_join(restock_units, db.stocks, STOCK_KEY), col("units")
    )
    return {
        REMOVED_LINES.name: append_edit(with_restocked_flag(db, lines, spread_lookup))
    } | stock_edits


def _build_journal_entries(
    requests: DataFrame, removed_df: DataFrame, join_keys: Keys
) -> DataFrame:
    """Journal the first request for each removed key as deleted and all others as not found."""
    first_requests = (
        semi_join(requests, removed_df, join_keys)
        .groupBy(join_keys)
        .agg(F.min("seq").alias("seq"))
    )
    outcomes = first_requests.select("seq", lit(DELETED).alias(OUTCOME))
    return append_edit(
        requests.join(outcomes, "seq", "left").fillna({OUTCOME: NOT_FOUND})
    )
