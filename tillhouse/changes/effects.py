"""Summaries of the changes that jobs have made to a warehouse, derived from its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lit, struct, when

from tillhouse.database import Database
from tillhouse.operators.constraints import OUTCOME
from tillhouse.operators.orders import DELETED
from tillhouse.operators.requests import filter_by_kind
from tillhouse.operators.stock import ORDER_REJECTED, is_accepted
from tillhouse.plans.joins import lookup
from tillhouse.schema import (
    CHANGE_JOURNAL,
    DAILY_REVENUE,
    DELETE_CUSTOMER,
    LINE_JOURNAL,
    STOCK_KEY,
    REMOVED_LINES,
    REMOVED_ORDERS,
    STOCK_MOVEMENTS,
)


def compare_stock_levels(db: Database) -> DataFrame:
    """Return each stock row's quantity before and after all logged stock movements."""
    net_movements = (
        db[STOCK_MOVEMENTS.name].groupBy(*STOCK_KEY).agg(F.sum("units").alias("units"))
    )
    return lookup(db.stocks, net_movements, STOCK_KEY).select(
        *STOCK_KEY,
        (col("quantity") - coalesce("units", lit(0))).alias("quantity_before"),
        col("quantity").alias("quantity_after"),
    )


def summarize_customer_deletions(db: Database) -> DataFrame:
    """Count the removed orders, removed lines and restocked units for each deleted customer."""
    requests = filter_by_kind(db[CHANGE_JOURNAL.name], DELETE_CUSTOMER)
    deleted_customers = requests.where(col(OUTCOME) == DELETED).select("customer_id")
    row_count = count("*")
    restocked_units = F.sum(when(col("restocked"), col("quantity")))
    order_counts = (
        db[REMOVED_ORDERS.name]
        .groupBy("customer_id")
        .agg(row_count.alias("orders_removed"))
    )
    line_counts = (
        db[REMOVED_LINES.name]
        .groupBy("customer_id")
        .agg(row_count.alias("lines_removed"), restocked_units.alias("units_returned"))
    )
    summary = deleted_customers.join(order_counts, "customer_id", "left").join(
        line_counts, "customer_id", "left"
    )
    return summary.fillna(
        {"orders_removed": 0, "lines_removed": 0, "units_returned": 0}
    )


def summarize_order_outcomes(db: Database) -> DataFrame:
    """Summarize new lines per order: count, whether all were accepted, and first failed `seq`."""
    is_failed = ~is_accepted() & (col(OUTCOME) != ORDER_REJECTED)
    lines = db[LINE_JOURNAL.name].where(col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        every(is_accepted()).alias("accepted"),
        F.min(when(is_failed, col("seq"))).alias("failed_seq"),
    )


def diff_daily_revenue(before: Database, after: Database) -> DataFrame:
    """Compare two versions of the daily revenue table, with each day's change type in `action`."""

    def select_revenue(db: Database, alias: str) -> DataFrame:
        return db[DAILY_REVENUE.name].select(
            "shipped_date", struct("total_revenue").alias(alias)
        )

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    joined = select_revenue(before, "old").join(
        select_revenue(after, "new"), "shipped_date", "full"
    )
    return joined.select(
        "shipped_date",
        col("old.total_revenue").alias("old_revenue"),
        "new.total_revenue",
        action.alias("action"),
    )
