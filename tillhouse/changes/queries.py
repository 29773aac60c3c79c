"""Dry runs of the change jobs against the extract and feeds in `data_dir`.

Each query runs its job in a scratch warehouse and returns the result. The extract is not modified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.changes import effects, jobs
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import totals
from tillhouse.operators.stock import is_accepted
from tillhouse.plans.joins import semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import (
    CHANGE_FEED,
    CHANGE_JOURNAL,
    LINE_FEED,
    LINE_JOURNAL,
    ORDER_ITEMS,
    REMOVED_LINES,
    STATUS_HISTORY,
    Table,
)
from tillhouse.sources.extract import open_extract, read_table
from tillhouse.warehouse import Snapshot, Warehouse

Result = TypeVar("Result")


def insert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new orders and return each request's ship date and outcome."""
    journal = _dry_run_job(spark, data_dir, jobs.insert_orders, CHANGE_FEED)[
        CHANGE_JOURNAL.name
    ]
    return journal.select("seq", "order_id", "order_status", "shipped_date", "outcome")


def insert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new lines with all effects and return each line's outcome and remaining stock."""
    journal = _dry_run_job(spark, data_dir, jobs.insert_order_lines, LINE_FEED)[
        LINE_JOURNAL.name
    ]
    return journal.select("seq", "order_id", "product_id", "outcome", "stock_left")


def insert_lines_whole_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new lines atomically per order and return each order's outcome."""
    job = partial(jobs.insert_order_lines, whole_orders=True)
    return effects.summarize_order_outcomes(
        _dry_run_job(spark, data_dir, job, LINE_FEED)
    )


def reserve_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels before and after reserving stock for the new lines."""
    return effects.compare_stock_levels(
        _dry_run_job(spark, data_dir, jobs.reserve_stock, LINE_FEED)
    )


def reserve_stock_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new lines atomically and report which stock positions block the batch."""
    return _dry_run_job(spark, data_dir, jobs.insert_all_lines_or_none, LINE_FEED)


def refresh_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new lines without a stock check and return affected orders' old and new totals."""
    job = partial(jobs.add_sold_lines, refreshes=[totals.TOTALS])
    db = _dry_run_job(spark, data_dir, job, LINE_FEED)
    accepted_lines = db[LINE_JOURNAL.name].where(is_accepted())
    orders_before = totals.backfill_order_totals(
        open_extract(spark, data_dir).with_orders_in(accepted_lines)
    )
    old_totals = orders_before.select(
        "order_id", col("total_amount").alias("old_total")
    )
    return cast_decimals_to_double(
        old_totals.join(db.orders.select("order_id", "total_amount"), "order_id")
    )


def refresh_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new lines without a stock check and return affected customers' old and new points."""
    job = partial(jobs.add_sold_lines, refreshes=[totals.POINTS])
    db = _dry_run_job(spark, data_dir, job, LINE_FEED)
    affected_db = db.with_orders_in(db[LINE_JOURNAL.name].where(is_accepted()))
    new_points = db.customers.select("customer_id", "loyalty_point")
    affected_customers = materialize(
        semi_join(new_points, affected_db.orders, "customer_id")
    )
    extract = open_extract(spark, data_dir).with_tables(customers=affected_customers)
    db_before = extract.with_orders(
        semi_join(extract.orders, affected_customers, "customer_id")
    )
    old_points = totals.backfill_loyalty_points(db_before).toDF(
        "customer_id", "old_points"
    )
    return old_points.join(affected_customers, "customer_id")


def ship_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and ship date of every order after applying the ship-date updates."""
    db = _dry_run_job(spark, data_dir, jobs.ship_orders, CHANGE_FEED)
    return db.orders.select("order_id", "order_status", "shipped_date")


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers and summarize the cascading deletes for each."""
    return effects.summarize_customer_deletions(
        _dry_run_job(spark, data_dir, jobs.delete_customers, CHANGE_FEED)
    )


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels before and after deleting and restocking the requested orders."""
    db = _dry_run_job(spark, data_dir, jobs.delete_orders, CHANGE_FEED)
    return effects.compare_stock_levels(db)


def delete_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested lines and return each with its store and `restocked` flag."""
    removed_lines = _dry_run_job(spark, data_dir, jobs.delete_order_lines, CHANGE_FEED)[
        REMOVED_LINES.name
    ]
    return cast_decimals_to_double(
        removed_lines.select(*ORDER_ITEMS.columns, "store_id", "restocked")
    )


def replay_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels before and after replaying both feeds in arrival order."""
    return effects.compare_stock_levels(_run_replay(spark, data_dir))


def replay_totals_and_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order totals and customer loyalty points after replaying both feeds."""
    db = _run_replay(spark, data_dir)
    orders = db.orders.selectExpr(
        "'order' AS entity", "order_id AS entity_id", totals.TOTALS
    )
    customers = db.customers.selectExpr(
        "'customer' AS entity", "customer_id AS entity_id", totals.POINTS
    )
    return cast_decimals_to_double(union_all([orders, customers]))


def repair_totals_and_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested lines, repair stale totals and points, and return the repairs."""
    warehouse = Warehouse.over_extract(spark, data_dir)
    jobs.delete_order_lines(warehouse, read_table(spark, data_dir, CHANGE_FEED))
    return cast_decimals_to_double(
        jobs.repair_totals_and_points(warehouse)[totals.REPAIRS]
    )


def merge_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue before and after applying ship-date updates and late-arriving lines."""
    warehouse = Warehouse.over_extract(spark, data_dir, backfilled=False)
    before = jobs.track_daily_revenue(warehouse)
    jobs.ship_orders(warehouse, read_table(spark, data_dir, CHANGE_FEED))
    after = jobs.add_sold_lines(
        warehouse, read_table(spark, data_dir, LINE_FEED), refreshes=()
    )
    return cast_decimals_to_double(effects.diff_daily_revenue(before, after))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status and ship date history after recording the ship-date updates."""
    return _dry_run_job(spark, data_dir, jobs.record_status_history, CHANGE_FEED)[
        STATUS_HISTORY.name
    ]


def _run_replay(spark: SparkSession, data_dir: str) -> Snapshot:
    changes, lines = (
        read_table(spark, data_dir, feed) for feed in (CHANGE_FEED, LINE_FEED)
    )
    return jobs.replay_feeds(Warehouse.over_extract(spark, data_dir), changes, lines)


def _dry_run_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], Result],
    feed: Table,
) -> Result:
    warehouse = Warehouse.over_extract(spark, data_dir, backfilled=False)
    return job(warehouse, read_table(spark, data_dir, feed))
