"""The command line: `python -m tillhouse COMMAND WAREHOUSE ...`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_args, get_type_hints

from tillhouse.analytics.transfers import plan_transfers
from tillhouse.changes import jobs as change_jobs
from tillhouse.loading import jobs as load_jobs
from tillhouse.loading.export import export_database
from tillhouse.operators.edits import conform_to_schema
from tillhouse.plans.scratch import scratch_scope
from tillhouse.quality.stored_tables import run_all_checks
from tillhouse.reports.facts import publish_sales_facts, republish_months
from tillhouse.reports.pack import (
    REPORTS,
    MissingArgumentsError,
    ReportArguments,
    write_report_pack,
)
from tillhouse.schema import (
    CHANGE_FEED,
    LINE_FEED,
    LINE_JOURNAL,
    PRODUCTS,
    STOCKS,
    TABLES,
)
from tillhouse.session import build_session
from tillhouse.sources.csv_files import (
    read_csv_export,
    read_csv_files,
    stream_csv_files,
)
from tillhouse.sources.versioned import VersionedFolder
from tillhouse.streaming import jobs as stream_jobs
from tillhouse.warehouse import Warehouse

MERGE_JOBS = {
    PRODUCTS.name: load_jobs.merge_product_catalog,
    STOCKS.name: load_jobs.merge_stock_counts,
}
STREAMING_JOBS = {
    "order_lines": (LINE_FEED, stream_jobs.stream_order_lines),
    "daily_demand": (LINE_FEED, stream_jobs.stream_daily_demand),
    "new_orders": (CHANGE_FEED, stream_jobs.stream_new_orders),
    "order_changes": (CHANGE_FEED, stream_jobs.stream_order_changes),
} | {
    kind: (CHANGE_FEED, partial(stream_jobs.stream_changes, kind=kind))
    for kind in stream_jobs.JOBS_BY_KIND
}


def build(warehouse: Warehouse, extract: str) -> None:
    """Replace the warehouse by the tables of a Parquet extract."""
    load_jobs.build_database(warehouse, extract)


def import_all(warehouse: Warehouse, folder: str) -> None:
    """Replace the warehouse by a folder of CSV files, enforcing all constraints."""
    load_jobs.import_database(warehouse, read_csv_export(warehouse.spark, folder))


def import_table(warehouse: Warehouse, table: str, path: str, append: bool) -> None:
    """Replace one table by its CSV files, or append them to it."""
    job = load_jobs.append_from_csv if append else load_jobs.replace_from_csv
    job(warehouse, TABLES[table], read_csv_files(warehouse.spark, path, TABLES[table]))


def insert_records(warehouse: Warehouse, folder: str) -> None:
    """Add brands, categories, stores, staff, customers and products, enforcing all constraints."""
    load_jobs.insert_master_records(warehouse, read_csv_export(warehouse.spark, folder))


def export(warehouse: Warehouse, output: str) -> None:
    """Write all tables as CSV files, and print the folder that import-all can load."""
    print(
        export_database(warehouse.snapshot(), VersionedFolder(warehouse.spark, output))
    )


def merge(warehouse: Warehouse, table: str, path: str) -> None:
    """Merge the CSV files of a product catalogue or a stock count."""
    MERGE_JOBS[table](warehouse, read_csv_files(warehouse.spark, path, TABLES[table]))


def backfill(warehouse: Warehouse) -> None:
    """Fill all order totals and loyalty points, which an import leaves at 0."""
    load_jobs.backfill_order_totals(warehouse)
    load_jobs.backfill_loyalty_points(warehouse)


def replay(warehouse: Warehouse, changes: str, lines: str) -> None:
    """Apply the Parquet feeds of order changes and new lines in arrival order."""
    feeds = ((CHANGE_FEED, changes), (LINE_FEED, lines))
    change_jobs.replay_feeds(
        warehouse,
        *(warehouse.spark.read.schema(f.source_ddl).parquet(path) for f, path in feeds),
    )


def update_orders(warehouse: Warehouse, edits: str) -> None:
    """Change details of stored orders."""
    change_jobs.update_orders(warehouse, warehouse.spark.read.parquet(edits))


def delete_records(warehouse: Warehouse, requests: str) -> None:
    """Delete the requested products, staff, stores, brands and categories that nothing names."""
    change_jobs.delete_master_records(warehouse, warehouse.spark.read.parquet(requests))


def transfer(warehouse: Warehouse, lines: str, day: str) -> None:
    """Move surplus stock to the stores that need it for pending lines, at most once a day."""
    db = warehouse.snapshot()
    feed = conform_to_schema(warehouse.spark.read.parquet(lines), LINE_FEED)
    pending = change_jobs.get_unprocessed_requests(db, feed, LINE_JOURNAL)
    as_of = date.fromisoformat(day)
    change_jobs.transfer_stock(
        warehouse, plan_transfers(db, pending, as_of), plan=str(as_of)
    )


def stream(
    warehouse: Warehouse, job: str, feed: str, checkpoint: str, every: str | None
) -> None:
    """Apply a Parquet feed as its files arrive."""
    table, define = STREAMING_JOBS[job]
    writer = define(stream_jobs.read_feed(warehouse.spark, feed, table), warehouse)
    stream_jobs.run(writer, checkpoint, every).awaitTermination()


def stream_both(
    warehouse: Warehouse, changes: str, lines: str, checkpoint: str, every: str | None
) -> None:
    """Apply the feeds of order changes and new lines together as their files arrive."""
    writer = stream_jobs.stream_all_changes(
        stream_jobs.read_feed(warehouse.spark, changes, CHANGE_FEED),
        stream_jobs.read_feed(warehouse.spark, lines, LINE_FEED),
        warehouse,
    )
    stream_jobs.run(writer, checkpoint, every).awaitTermination()


def drain(warehouse: Warehouse) -> None:
    """Apply the requests that stream-both still holds back, once both feeds have ended."""
    change_jobs.apply_deferred_requests(warehouse)


def watch(
    warehouse: Warehouse, table: str, folder: str, checkpoint: str, every: str | None
) -> None:
    """Append CSV files to a table as they land in a folder."""
    text = stream_csv_files(warehouse.spark, folder, TABLES[table])
    writer = stream_jobs.stream_csv_import(text, warehouse, TABLES[table])
    stream_jobs.run(writer, checkpoint, every).awaitTermination()


def check(warehouse: Warehouse, output: str) -> None:
    """Write the findings of every check of the stored tables, and print how many each has."""
    folder = VersionedFolder(warehouse.spark, output)
    findings = run_all_checks(warehouse.snapshot())
    folder.commit(folder.latest(), findings)
    for name in findings:
        print(f"{name}: {folder.table(name).count()}")


def repair(warehouse: Warehouse) -> None:
    """Recompute the order totals and loyalty points that do not match the lines."""
    change_jobs.repair_totals_and_points(warehouse)


def report(
    warehouse: Warehouse, output: str, only: list[str], **given: date | int | None
) -> None:
    """Write the result sets of the standard reports, or only some of them."""
    folder = VersionedFolder(warehouse.spark, output)
    try:
        write_report_pack(warehouse.snapshot(), ReportArguments(**given), folder, only)
    except MissingArgumentsError as error:
        raise SystemExit(str(error)) from error


def facts(warehouse: Warehouse, output: str, months: list[str] | None) -> None:
    """Publish the wide table of order lines, or republish some of its months."""
    db = warehouse.snapshot()
    folder = VersionedFolder(warehouse.spark, output)
    if months:
        republish_months(db, folder, months)
    else:
        publish_sales_facts(db, folder)


def sql(warehouse: Warehouse, statement: str, rows: int) -> None:
    """Show the first rows of a Spark SQL query over the tables and logs."""
    warehouse.snapshot().create_views()
    warehouse.spark.sql(statement).show(rows, truncate=False)


def compact(warehouse: Warehouse, min_edits: int) -> None:
    """Fold edits into their tables, and print the directories that are no longer read."""
    warehouse.compact(min_edits)
    print(*warehouse.folder.unused_directories(), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    warehouse = Warehouse(
        build_session(options.pop("master")), options.pop("warehouse")
    )
    starts_one = command in (build, import_all, import_table, watch)
    if not starts_one and warehouse.folder.latest().version == 0:
        raise SystemExit(f"There is no warehouse in {warehouse.folder.path}")
    with scratch_scope():
        command(warehouse, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **positionals: object) -> argparse.ArgumentParser:
        """A command with its positional arguments, each with its help text or its choices."""
        name = command.__name__.replace("_", "-")
        arguments = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        arguments.add_argument("warehouse", help="the warehouse folder")
        for positional, detail in positionals.items():
            if isinstance(detail, str):
                arguments.add_argument(positional, help=detail)
            else:
                arguments.add_argument(positional, choices=detail)
        return arguments

    csv_path = "a CSV file, or a folder of them"
    checkpoint = "the folder in which the stream keeps its progress"
    feeds = {
        "changes": "the feed of order changes",
        "lines": "the feed of new order lines",
    }
    add(build, extract="a folder with a Parquet file per table")
    add(import_all, folder="a folder with TABLE.csv or a TABLE folder per table")
    add(import_table, table=TABLES, path=csv_path).add_argument(
        "--append", action="store_true"
    )
    add(insert_records, folder="a folder with TABLE.csv or a TABLE folder per table")
    add(export, output="the folder for the files")
    add(merge, table=MERGE_JOBS, path=csv_path)
    add(backfill)
    add(replay, **feeds)
    add(
        update_orders,
        edits="Parquet with seq, order_id, the new values and optionally assigned",
    )
    add(delete_records, requests="Parquet with table_name and row_id")
    add(transfer, lines=feeds["lines"], day="the day of the plan, as YYYY-MM-DD")
    for streaming in (
        add(
            stream,
            job=STREAMING_JOBS,
            feed="the folder of the feed",
            checkpoint=checkpoint,
        ),
        add(stream_both, **feeds, checkpoint=checkpoint),
        add(watch, table=TABLES, folder="the landing folder", checkpoint=checkpoint),
    ):
        streaming.add_argument(
            "--every", help="such as '5 minutes'; else stop when caught up"
        )
    add(drain)
    add(check, output="the folder for the findings")
    add(repair)
    reporting = add(report, output="the folder for the results")
    reporting.add_argument("--only", nargs="+", choices=REPORTS, default=list(REPORTS))
    for name, kind in get_type_hints(ReportArguments).items():
        parse = date.fromisoformat if date in get_args(kind) else int
        reporting.add_argument(f"--{name.replace('_', '-')}", type=parse)
    publishing = add(facts, output="the folder of the table")
    publishing.add_argument("--months", nargs="+", metavar="YYYY-MM")
    add(sql, statement="the query").add_argument("--rows", type=int, default=20)
    add(compact).add_argument("--min-edits", type=int, default=1)
    return parser
