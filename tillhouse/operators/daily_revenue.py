"""A materialized table of revenue per ship date, updated incrementally from each commit's edits.

Each day stores its exact amount and line counts alongside the rounded revenue. These measures are
additive, so an update processes only the affected orders rather than all orders on their dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.database import Database
from tillhouse.functions.conditions import any_of
from tillhouse.functions.money import net_amount, round_to_cents
from tillhouse.operators.edits import Edits, upsert_or_delete_edit
from tillhouse.plans.joins import lookup, semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import DAILY_REVENUE, ORDER_ITEMS, ORDERS

SOURCE_TABLES = (ORDERS.name, ORDER_ITEMS.name)

_ADDITIVE_COLUMNS = ("line_count", "priced_lines", "amount")


def build_daily_revenue_table(db: Database) -> DataFrame:
    """Compute the full table from all orders and order lines."""
    return _aggregate_by_day(_get_shipped_lines(db, sign=1))


def build_daily_revenue_edit(db: Database, edits: Edits) -> DataFrame:
    """Build the incremental update to the table for edits to `db`'s orders and order lines."""
    edits = {name: materialize(edit) for name, edit in edits.items()}
    affected_db = db.with_orders_in(
        union_all(edit.select("order_id") for edit in edits.values())
    )
    before_db = Database.of(
        orders=materialize(affected_db.orders.select("order_id", "shipped_date")),
        order_items=materialize(affected_db.order_items),
    )
    line_deltas = _get_shipped_lines(before_db.with_edits(edits), sign=1).union(
        _get_shipped_lines(before_db, sign=-1)
    )
    has_changed = any_of(col(name) != 0 for name in _ADDITIVE_COLUMNS)
    daily_deltas = materialize(_aggregate_by_day(line_deltas).where(has_changed))
    affected_days = semi_join(db[DAILY_REVENUE.name], daily_deltas, "shipped_date")
    updated_days = _aggregate_by_day(affected_days.unionByName(daily_deltas))
    return upsert_or_delete_edit(updated_days, gone=col("line_count") == 0)


def _get_shipped_lines(db: Database, sign: int) -> DataFrame:
    shipped_orders = db.orders.select("order_id", "shipped_date").dropna()
    return lookup(db.order_items, shipped_orders, "order_id", "inner").select(
        "shipped_date",
        lit(sign).alias("line_count"),
        when(net_amount().isNotNull(), sign).otherwise(0).alias("priced_lines"),
        (coalesce(net_amount(), lit(0)) * sign).alias("amount"),
    )


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    daily_totals = df.groupBy("shipped_date").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )
    return daily_totals.withColumn(
        "total_revenue", when(col("priced_lines") > 0, round_to_cents("amount"))
    )
