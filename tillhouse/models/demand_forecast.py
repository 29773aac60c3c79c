"""Forecast monthly units per category from level, trend and seasonality over the full history.

The model assumes a constant chain-wide monthly growth rate and a seasonal share of sales for each
calendar month. Both are estimated from order counts, which are robust to occasional bulk purchases.
The seasonal shares of small categories are shrunk toward the chain-wide shares.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.dates import to_month_index
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import max_group_rows
from tillhouse.plans.scratch import materialize

# Number of pseudo-orders used to smooth a category's seasonality toward the chain-wide pattern.
PRIOR_ORDERS = 500
# Standard deviation of the prior on monthly growth. It regularizes the fit on a very short history.
PRIOR_GROWTH_STDDEV = 0.05


def forecast_demand(db: Database, first_month: date, months: int = 6) -> DataFrame:
    """Forecast up to twelve `months` starting at `first_month`, using only earlier orders.

    Each row also includes `baseline_units`, the mean of the previous twelve months, and
    `actual_units`, the units ordered so far.
    """
    if not 1 <= months <= 12:
        raise ValueError("The forecast covers between one and twelve months")
    start = lit(first_month.replace(day=1))
    offset = col("offset")
    units = col("units")
    orders = col("orders")
    monthly_sales = materialize(_aggregate_monthly_sales(db, start, months))
    chain_shares, trend_factors = _estimate_seasonality_and_trend(monthly_sales)

    category_totals = monthly_sales.groupBy("category_id").agg(
        F.sum(when(offset.between(-12, -1), units)).alias("last_year"),
        F.sum(when(offset < 0, units)).alias("all_units"),
        F.sum(when(offset < 0, orders)).alias("all_orders"),
    )
    seasonal_totals = monthly_sales.groupBy(
        "category_id", pmod(offset, lit(12)).alias("offset")
    ).agg(
        F.sum(when(offset < 0, orders)).alias("orders"),
        F.sum(when(offset >= 0, units)).alias("actual_units"),
    )
    category_months = (
        db.categories.join(category_totals, "category_id", "left")
        .withColumn("offset", explode(sequence(lit(0), lit(months - 1))))
        .join(seasonal_totals, ["category_id", "offset"], "left")
        .fillna(0)
    )
    chain_share = lit(chain_shares)[offset]
    smoothed_share = (orders + PRIOR_ORDERS * chain_share) / (
        col("all_orders") + PRIOR_ORDERS
    )
    forecast = col("all_units") * smoothed_share * lit(trend_factors)[offset]
    return category_months.select(
        "category_id",
        add_months(start, offset).alias("month_start"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
        (col("last_year") / 12).alias("baseline_units"),
        "actual_units",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecast.agg(
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(col("baseline_units") - col("actual_units"))).alias(
            "baseline_error"
        ),
        F.sum("actual_units").alias("actual_units"),
    )


def _aggregate_monthly_sales(db: Database, start: Column, months: int) -> DataFrame:
    """Aggregate `units` and `orders` by category and month `offset` from `start`, below `months`.

    These narrow rows compress so well that partitions sized by bytes would hold millions of them,
    so the partition count is derived from the row count instead.
    """
    spark = db.orders.sparkSession
    row_count = db.order_items.count() + db.orders.count()
    num_partitions = max(
        row_count // max_group_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )
    product_categories = db.products.select("product_id", "category_id")
    units_per_order = (
        lookup(db.order_items, product_categories, "product_id", "inner")
        .repartition(num_partitions, "order_id", "category_id")
        .groupBy("order_id", "category_id")
        .agg(F.sum("quantity").alias("units"))
    )
    offset = (to_month_index("order_date") - to_month_index(start)).alias("offset")
    orders = db.orders.select("order_id", offset).where(col("offset") < months)
    # Duplicate order rows multiply the units but still count as one order.
    order_months = (
        orders.repartition(num_partitions, "order_id")
        .groupBy("order_id", "offset")
        .count()
    )
    return (
        units_per_order.repartition(num_partitions, "order_id")
        .join(order_months, "order_id")
        .groupBy("category_id", "offset")
        .agg(
            F.sum(col("units") * col("count")).alias("units"),
            count("*").alias("orders"),
        )
    )


def _estimate_seasonality_and_trend(
    monthly_sales: DataFrame,
) -> tuple[list[float], list[float]]:
    """Return the seasonal shares and trend factors for the next twelve months.

    A seasonal share is the calendar month's fraction of all historical orders. A trend factor is
    the ratio of the month's projected sales to that calendar month's total over all earlier years.
    Only one row per historical month is collected to the driver.
    """
    history = monthly_sales.where("offset < 0").groupBy("offset").sum("orders")
    offsets, orders = np.array(sorted(history.collect()), np.int64).reshape(-1, 2).T
    month_masks = [offsets % 12 == month for month in range(12)]
    growth = _fit_monthly_growth(
        [(offsets[mask], orders[mask]) for mask in month_masks if mask.any()]
    )
    seasonal_shares = [
        float(orders[mask].sum() / max(orders.sum(), 1)) for mask in month_masks
    ]
    trend_factors = [
        (
            float(np.exp(-np.logaddexp.reduce(growth * (offsets[mask] - month))))
            if mask.any()
            else 0.0
        )
        for month, mask in enumerate(month_masks)
    ]
    return seasonal_shares, trend_factors


def _fit_monthly_growth(seasonal_series: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """Fit log growth by Poisson regression of orders on time, with an intercept per calendar month.

    At the optimum, the fitted and observed orders have the same mean month offset, apart from the
    effect of the prior.
    """

    def log_posterior_gradient(growth: float) -> float:
        gradient = -growth / PRIOR_GROWTH_STDDEV**2
        for offsets, orders in seasonal_series:
            fitted = orders.sum() * np.exp(
                growth * offsets - np.logaddexp.reduce(growth * offsets)
            )
            gradient += (orders - fitted) @ offsets
        return gradient

    low, high = -10.0, 10.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if log_posterior_gradient(mid) > 0 else (low, mid)
    return low
