"""Fulfilment analytics: shipping performance and open order backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    percentile,
    sequence,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.dates import from_month_index, to_month_index, month_start
from tillhouse.schema import ON_HOLD, ORDER_DATE_COLUMNS, SHIPPED


def get_completed_shipments(db: Database) -> DataFrame:
    """Return shipped orders with all three dates non-null, adding an `is_late` flag."""
    orders = db.orders.where(col("order_status") == SHIPPED).dropna(
        subset=list(ORDER_DATE_COLUMNS)
    )
    return orders.withColumn("is_late", col("shipped_date") > col("required_date"))


def compute_shipping_performance(db: Database) -> DataFrame:
    """Compute the late order rate and mean and median days to ship per store and ship month.

    Orders are pre-aggregated by days to ship, so the exact median needs only that histogram.
    """
    histogram = (
        get_completed_shipments(db)
        .groupBy(
            "store_id",
            month_start("shipped_date").alias("month_start"),
            datediff("shipped_date", "order_date").alias("days"),
        )
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    order_count = F.sum("orders")
    late_count = F.sum("late")
    return histogram.groupBy("store_id", "month_start").agg(
        order_count.alias("shipped_orders"),
        late_count.alias("late_orders"),
        (late_count / order_count).alias("late_share"),
        (F.sum(col("days") * col("orders")) / order_count).alias("avg_days_to_ship"),
        percentile("days", 0.5, col("orders")).alias("median_days_to_ship"),
    )


def compute_open_order_backlog(
    db: Database, first_month: date, last_month: date
) -> DataFrame:
    """Count open and overdue orders per store at each month end in the given range.

    Each order is exploded to one row per month end at which it is open, so most produce no rows.
    """
    status = col("order_status")
    eligible_orders = db.orders.where(
        (status != ON_HOLD)
        & col("order_date").isNotNull()
        & ((status != SHIPPED) | col("shipped_date").isNotNull())
    )
    start_index = greatest(
        to_month_index("order_date"), to_month_index(lit(first_month))
    )
    end_index = least(
        to_month_index("shipped_date") - 1, to_month_index(lit(last_month))
    )
    return (
        eligible_orders.withColumn(
            "month",
            explode(when(start_index <= end_index, sequence(start_index, end_index))),
        )
        .withColumn("month_end", last_day(from_month_index(col("month"))))
        .groupBy("store_id", "month_end")
        .agg(
            count("*").alias("open_orders"),
            count_if(col("required_date") < col("month_end")).alias("overdue_orders"),
            datediff("month_end", F.min("order_date")).alias("oldest_age_days"),
        )
    )
