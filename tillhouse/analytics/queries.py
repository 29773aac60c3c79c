"""Entry points that run the analytics queries on the Parquet extract in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    fulfilment,
    inventory,
    sales,
    staff,
    transfers,
)
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.requests import deduplicate_requests
from tillhouse.operators.stock import admit_lines
from tillhouse.plans.scratch import materialize
from tillhouse.schema import LINE_FEED
from tillhouse.sources.extract import open_extract, read_table

# Default reporting period.
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2018, 12, 31)


def category_brand_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and discount by year, category and brand, with all subtotals."""
    return cast_decimals_to_double(
        sales.compute_revenue_rollup(open_extract(spark, data_dir))
    )


def reconcile_revenue_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue rounded per line and per order with revenue rounded only once."""
    return cast_decimals_to_double(
        sales.compute_rounding_drift(open_extract(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of total revenue."""
    return cast_decimals_to_double(
        sales.assign_abc_classes(open_extract(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_frequent_pairs(open_extract(spark, data_dir).order_items)


def shipping_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to ship and the late order rate per store and month."""
    return fulfilment.compute_shipping_performance(open_extract(spark, data_dir))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_DAY,
    last_month: date = LAST_DAY,
) -> DataFrame:
    """Count open and overdue orders per store at each month end."""
    return fulfilment.compute_open_order_backlog(
        open_extract(spark, data_dir), first_month, last_month
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory value at list price per store and brand."""
    return cast_decimals_to_double(
        inventory.compute_inventory_valuation(open_extract(spark, data_dir))
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Compute days of supply per store and product from the last 90 days of sales."""
    return inventory.compute_days_of_supply(open_extract(spark, data_dir), as_of)


def lost_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units and revenue of pending lines that would be rejected for insufficient stock."""
    line_outcomes = admit_lines(
        open_extract(spark, data_dir), _read_pending_lines(spark, data_dir)
    )
    return cast_decimals_to_double(inventory.compute_lost_sales(line_outcomes))


def plan_stock_transfers(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Plan transfers of surplus stock between stores so that fewer pending lines are rejected."""
    db = open_extract(spark, data_dir)
    return transfers.plan_transfers(db, _read_pending_lines(spark, data_dir), as_of)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(open_extract(spark, data_dir), as_of)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-order-month cohort."""
    return customers.compute_cohort_retention(open_extract(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that share an email address or phone number."""
    return customers.find_duplicate_customers(open_extract(spark, data_dir))


def staff_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staff by shipped revenue within each store and year."""
    return cast_decimals_to_double(
        staff.rank_staff_by_revenue(open_extract(spark, data_dir))
    )


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staff member's top-level manager, flagging broken or cyclic reporting chains."""
    return staff.resolve_reporting_chains(open_extract(spark, data_dir))


def manager_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipped revenue through the staff hierarchy."""
    return cast_decimals_to_double(
        staff.compute_team_revenue(open_extract(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall."""
    return estimates.estimate_distinct_buyers(open_extract(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order totals per store and across all stores."""
    return estimates.estimate_order_value_percentiles(open_extract(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on at least 0.5% of all order lines, with estimated counts."""
    return estimates.estimate_frequent_products(open_extract(spark, data_dir))


def _read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(deduplicate_requests(read_table(spark, data_dir, LINE_FEED)))
