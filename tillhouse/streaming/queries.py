"""Queries that run the streaming jobs over all available feed data in the `data_dir` extract.

Each query writes to a scratch warehouse and reads its result from there. The extract is never
modified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.changes.effects import compare_stock_levels
from tillhouse.changes.jobs import apply_deferred_requests
from tillhouse.functions.money import round_to_cents, cast_decimals_to_double
from tillhouse.operators.constraints import OUTCOME
from tillhouse.operators.orders import UPDATED
from tillhouse.operators.stock import is_accepted
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.schema import (
    ARRIVED_ORDERS,
    CHANGE_FEED,
    CHANGE_JOURNAL,
    DAILY_DEMAND,
    DELETE_CUSTOMER,
    DELETE_LINE,
    DELETE_ORDER,
    LINE_FEED,
    LINE_JOURNAL,
    LINE_MATCHES,
    ORDERS,
    UPDATE_ORDER,
    Table,
)
from tillhouse.sources.extract import read_table, get_table_path
from tillhouse.streaming import jobs
from tillhouse.warehouse import Snapshot, Warehouse

StreamJob = Callable[..., DataStreamWriter]


def stream_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming order, with its ship date derived from its status."""
    return _run_and_snapshot(spark, data_dir, jobs.stream_new_orders, CHANGE_FEED)[
        ARRIVED_ORDERS.name
    ]


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming lines and return each affected order with its total and loyalty points."""
    db = _run_and_snapshot(spark, data_dir, jobs.stream_order_lines, LINE_FEED)
    accepted_lines = db[LINE_JOURNAL.name].where(is_accepted())
    line_counts = accepted_lines.groupBy("order_id").agg(
        count("*").alias("accepted_lines")
    )
    loyalty_points = db.customers.select("customer_id", "loyalty_point")
    orders = lookup(
        line_counts.join(db.orders, "order_id"), loyalty_points, "customer_id"
    )
    return cast_decimals_to_double(
        orders.select(*line_counts.columns, "total_amount", "loyalty_point")
    )


def stream_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming ship-date updates and return the final state of each updated order."""
    db = _run_changes_and_snapshot(spark, data_dir, UPDATE_ORDER)
    applied_updates = db[CHANGE_JOURNAL.name].where(col(OUTCOME) == UPDATED)
    update_counts = applied_updates.groupBy("order_id").agg(
        count("*").alias("update_count")
    )
    return db.orders.select("order_id", "order_status", "shipped_date").join(
        update_counts, "order_id"
    )


def stream_customer_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer deletions and return the remaining orders with their line counts."""
    db = _run_changes_and_snapshot(spark, data_dir, DELETE_CUSTOMER)
    return _orders_with_line_count(db).select("order_id", "customer_id", "line_count")


def stream_order_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order deletions and return the remaining order, line and stock counts per store."""
    db = _run_changes_and_snapshot(spark, data_dir, DELETE_ORDER)
    dfs = [
        read_table(spark, data_dir, ORDERS).select("store_id"),
        _orders_with_line_count(db).select("store_id", "line_count"),
        db.stocks.select("store_id", "quantity"),
    ]
    by_store = union_all(dfs).groupBy("store_id")
    return by_store.agg(
        count("line_count").alias("orders_left"),
        F.sum("line_count").alias("lines_left"),
        F.sum("quantity").alias("stock_units"),
    ).fillna({"lines_left": 0, "stock_units": 0})


def stream_line_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line deletions and return the stock levels before and after."""
    return compare_stock_levels(_run_changes_and_snapshot(spark, data_dir, DELETE_LINE))


def stream_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a mixed stream of inserts, updates and deletes and return the orders table."""
    db = _run_and_snapshot(spark, data_dir, jobs.stream_order_changes, CHANGE_FEED)
    return db.orders.select(*ORDERS.source_columns)


def stream_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds, then any deferred requests, and return each request's outcome."""
    warehouse = _run_stream_job(
        spark, data_dir, jobs.stream_all_changes, CHANGE_FEED, LINE_FEED
    )
    db = apply_deferred_requests(warehouse)
    requests = union_all(db[journal.name] for journal in (CHANGE_JOURNAL, LINE_JOURNAL))
    return requests.fillna({"kind": "insert_line"}).select(
        "seq", "kind", "order_id", OUTCOME
    )


def stream_daily_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested line count, units and amount per store and day, including late data."""
    demand = _run_and_snapshot(spark, data_dir, jobs.stream_daily_demand, LINE_FEED)[
        DAILY_DEMAND.name
    ]
    return cast_decimals_to_double(
        demand.withColumn("net_amount", round_to_cents("amount")).drop("amount")
    )


def stream_match_lines_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines of orders not yet stored, each joined to its header or marked `waiting`."""
    db = _run_and_snapshot(
        spark, data_dir, jobs.stream_line_matches, LINE_FEED, CHANGE_FEED
    )
    return db[LINE_MATCHES.name]


def _run_stream_job(
    spark: SparkSession, data_dir: str, job: StreamJob, *feeds: Table
) -> Warehouse:
    warehouse = Warehouse.over_extract(spark, data_dir, backfilled=False)
    streams = (
        jobs.read_feed(spark, get_table_path(data_dir, feed), feed) for feed in feeds
    )
    jobs.run(job(*streams, warehouse), create_scratch_folder(spark)).awaitTermination()
    return warehouse


def _run_and_snapshot(
    spark: SparkSession, data_dir: str, job: StreamJob, *feeds: Table
) -> Snapshot:
    return _run_stream_job(spark, data_dir, job, *feeds).snapshot()


def _run_changes_and_snapshot(
    spark: SparkSession, data_dir: str, kind: str
) -> Snapshot:
    return _run_and_snapshot(
        spark, data_dir, partial(jobs.stream_changes, kind=kind), CHANGE_FEED
    )


def _orders_with_line_count(db: Snapshot) -> DataFrame:
    line_counts = db.order_items.groupBy("order_id").agg(count("*").alias("line_count"))
    return db.orders.join(line_counts, "order_id", "left").fillna({"line_count": 0})
