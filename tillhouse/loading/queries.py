"""Run the setup and import jobs on the extract in `data_dir`, writing to a scratch warehouse.

Each function returns results read back from the tables that its job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.database import Database
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.loading import export, jobs
from tillhouse.loading.merges import UNCHANGED
from tillhouse.loading.records import LOADED
from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.schema import IMPORT_LINES, ORDERS, QUARANTINE, TABLES
from tillhouse.sources.extract import read_table
from tillhouse.sources.versioned import VersionedFolder
from tillhouse.warehouse import Warehouse

# The column summed as each table's control total, a quick check that it loaded correctly.
CONTROL_COLUMNS = {
    "orders": "total_amount",
    "customers": "loyalty_point",
    "order_items": "quantity",
    "stocks": "quantity",
}
VIEW_PREFIX = "retail_"


def build_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full setup and return each published table's row count, columns and control total."""
    jobs.build_database(Warehouse.in_scratch(spark), data_dir).create_views(VIEW_PREFIX)

    def summarize_table(name: str) -> DataFrame:
        table = spark.table(VIEW_PREFIX + name)
        control_total = (
            F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        )
        return table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(table.columns)).alias("column_names"),
            control_total.cast("double").alias("control_total"),
        )

    return union_all(map(summarize_table, TABLES))


def normalize_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with their three date columns parsed from strings."""
    orders = read_table(spark, data_dir, ORDERS)
    db = jobs.store_orders_with_parsed_dates(Warehouse.in_scratch(spark), orders)
    return db.orders.select(*ORDERS.source_columns)


def backfill_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each order's total, computed from its order items."""
    db = jobs.backfill_order_totals(Warehouse.over_extract(spark, data_dir))
    return cast_decimals_to_double(db.orders.select("order_id", "total_amount"))


def backfill_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each customer's loyalty points, at one point per 10 spent."""
    db = jobs.backfill_loyalty_points(Warehouse.over_extract(spark, data_dir))
    return db.customers.select("customer_id", "loyalty_point")


def import_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all nine tables and count the loaded and rejected records per table and outcome."""
    lines = read_table(spark, data_dir, IMPORT_LINES)
    db = jobs.import_database(Warehouse.in_scratch(spark), lines)
    rejected = db[QUARANTINE.name].select("table_name", col("reason").alias("outcome"))
    loaded = (
        db[name].select(lit(name).alias("table_name"), lit(LOADED).alias("outcome"))
        for name in TABLES
    )
    records = union_all([rejected, *loaded])
    return records.groupBy("table_name", "outcome").agg(
        count("*").alias("record_count")
    )


def export_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the nine tables, leaving date strings unparsed, and return the exported records."""
    raw_db = Database(lambda name: read_table(spark, data_dir, TABLES[name]))
    output = VersionedFolder(spark, output_dir or create_scratch_folder(spark))
    export.export_database(raw_db, output)
    return export.read_export(output)


def merge_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the re-imported catalogue and return all products with their merge action."""
    lines = read_table(spark, data_dir, IMPORT_LINES)
    db = jobs.merge_product_catalog(Warehouse.over_extract(spark, data_dir), lines)
    actions = db[jobs.CATALOGUE_CHANGES].select("product_id", "action")
    merged = db.products.join(actions, "product_id", "left")
    return cast_decimals_to_double(merged.fillna({"action": UNCHANGED}))


def merge_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the re-imported stock counts and return their differences from the old quantities."""
    lines = read_table(spark, data_dir, IMPORT_LINES)
    db = jobs.merge_stock_counts(Warehouse.over_extract(spark, data_dir), lines)
    return db[jobs.STOCK_COUNT_DIFFERENCES]
