"""Streaming jobs. Each takes a stream and a warehouse and returns a writer to pass to `run`.

State is kept in the warehouse's tables and journals rather than in Spark's state store. A line may
arrive for an order of any age, so no watermark could ever expire that state. Spark may redeliver a
micro-batch after a restart; the journals make reprocessing idempotent.

Jobs that depend on request ordering sort each micro-batch by `seq`, and assume that a request is
first delivered no later than any request with a higher `seq`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.changes import jobs as batch_jobs
from tillhouse.loading.jobs import append_from_csv
from tillhouse.operators.edits import append_edit, conform_to_schema
from tillhouse.operators.requests import split_changes_and_lines, filter_by_kind
from tillhouse.operators.shipping import with_ship_date_from_status
from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import materialize, scratch_scope
from tillhouse.schema import (
    ARRIVED_ORDERS,
    DAILY_DEMAND_JOURNAL,
    DELETE_CUSTOMER,
    DELETE_LINE,
    DELETE_ORDER,
    INSERT_ORDER,
    UPDATE_ORDER,
    Table,
)
from tillhouse.sources.csv_files import add_line_numbers
from tillhouse.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, escape_glob
from tillhouse.streaming.running_tables import (
    daily_demand_edits,
    build_line_match_edits,
)
from tillhouse.warehouse import Warehouse

BatchJob = Callable[[Warehouse, DataFrame], object]

# Merge edits periodically: each micro-batch adds one or two per table, and reads apply them all.
MERGE_AFTER_EDITS = 200

JOBS_BY_KIND: dict[str, BatchJob] = {
    INSERT_ORDER: batch_jobs.insert_orders,
    UPDATE_ORDER: batch_jobs.ship_orders,
    DELETE_ORDER: batch_jobs.delete_orders,
    DELETE_CUSTOMER: batch_jobs.delete_customers,
    DELETE_LINE: batch_jobs.delete_order_lines,
}


def read_feed(
    spark: SparkSession, path: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream from a single Parquet file or a landing directory."""
    reader = spark.readStream.schema(feed.source_ddl).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a directory or a glob but not a single file, so wrap the name in a glob.
    parent, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def run(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or by default runs until it has caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def stream_new_orders(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append new orders to `arrived_orders` without validation, deriving ship date from status."""
    orders = with_ship_date_from_status(
        conform_to_schema(filter_by_kind(changes, INSERT_ORDER), ARRIVED_ORDERS)
    )

    def append_orders(warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_jobs.apply_once(
            warehouse,
            batch_df,
            ARRIVED_ORDERS,
            lambda _, new_df: {ARRIVED_ORDERS.name: append_edit(new_df)},
        )

    return _build_foreach_batch_writer(orders, warehouse, append_orders)


def stream_order_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Insert incoming order lines and update stock, order totals and loyalty points."""
    return _build_foreach_batch_writer(lines, warehouse, batch_jobs.insert_order_lines)


def stream_changes(
    changes: DataFrame, warehouse: Warehouse, kind: str
) -> DataStreamWriter:
    """Apply incoming change requests of the given kind, including their side effects."""
    return _build_foreach_batch_writer(
        filter_by_kind(changes, kind), warehouse, JOBS_BY_KIND[kind]
    )


def stream_order_changes(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply a mixed stream of inserts, updates and deletes to orders and customers."""
    return _build_foreach_batch_writer(
        changes, warehouse, batch_jobs.apply_order_changes
    )


def stream_all_changes(
    changes: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Apply both feeds with all business rules, deferring each request until both reach its `seq`.

    An idle feed can report progress with a heartbeat, which is journaled but is otherwise a no-op:
    a line with only a `seq`, or a change with only a `seq` and the kind `heartbeat`. Once both
    feeds have ended, `changes.jobs.apply_deferred_requests` applies the remaining requests.
    """

    def replay_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_jobs.replay_feeds(
            warehouse, *split_changes_and_lines(batch_df), complete=False
        )

    return _build_foreach_batch_writer(
        union_all([changes, lines]), warehouse, replay_batch
    )


def stream_daily_demand(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `daily_demand`: the requested line count, units and amount per store and day sent."""

    def update_demand(warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_jobs.apply_once(
            warehouse, batch_df, DAILY_DEMAND_JOURNAL, daily_demand_edits
        )

    return _build_foreach_batch_writer(lines, warehouse, update_demand)


def stream_line_matches(
    lines: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `line_matches`: lines of orders not yet stored, joined to headers as they arrive."""
    requests = union_all([filter_by_kind(changes, INSERT_ORDER), lines]).where(
        col("order_id").isNotNull()
    )

    def match_lines(warehouse: Warehouse, batch_df: DataFrame) -> None:
        db = warehouse.snapshot()
        headers, new_lines = split_changes_and_lines(materialize(batch_df))
        warehouse.commit(db, build_line_match_edits(db, new_lines, headers))

    projected_df = requests.select("seq", "kind", "order_id", "store_id", "customer_id")
    return _build_foreach_batch_writer(projected_df, warehouse, match_lines)


def stream_csv_import(
    text: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Append each file from `csv_files.stream_csv_files` to a table exactly once."""

    def load_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        append_from_csv(warehouse, table, add_line_numbers(batch_df))

    return _build_foreach_batch_writer(text, warehouse, load_batch)


def _build_foreach_batch_writer(
    stream_df: DataFrame, warehouse: Warehouse, job: BatchJob
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            job(warehouse, batch_df)
        warehouse.merge_recent_edits(min_edits=MERGE_AFTER_EDITS)

    return stream_df.writeStream.foreachBatch(process_batch)
