"""Entry points for running reports on the Parquet extract in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import create_scratch_folder
from tillhouse.reports import facts, standard
from tillhouse.reports.pack import ReportArguments, write_report_pack
from tillhouse.sources.extract import open_extract
from tillhouse.sources.versioned import VersionedFolder

EXAMPLE_ARGUMENTS = ReportArguments(
    revenue_day=date(2016, 1, 3),
    sales_start=date(2016, 1, 1),
    sales_end=date(2016, 6, 1),
    revenue_store_id=3,
    best_sellers_store_id=1,
    best_sellers_month=date(2016, 6, 1),
    stock_store_id=1,
    count_store_id=1,
    count_status=4,
    customer_id=123,
    top_customers_month=date(2016, 1, 29),
    top_customers_limit=5,
)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per ship date."""
    return cast_decimals_to_double(
        standard.daily_revenue(open_extract(spark, data_dir))
    )


def product_sales_report(
    spark: SparkSession,
    data_dir: str,
    start: date = EXAMPLE_ARGUMENTS.sales_start,
    end: date = EXAMPLE_ARGUMENTS.sales_end,
) -> DataFrame:
    """Return units, revenue and revenue share per product for a range of order dates."""
    return cast_decimals_to_double(
        standard.product_sales(open_extract(spark, data_dir), start, end)
    )


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped revenue per store and month, with the change from its last month with sales."""
    return cast_decimals_to_double(
        standard.monthly_revenue(open_extract(spark, data_dir))
    )


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per store and month."""
    return cast_decimals_to_double(standard.best_sellers(open_extract(spark, data_dir)))


def store_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units in stock per store and category name."""
    return standard.stock_by_category(open_extract(spark, data_dir))


def order_count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per store and status."""
    return standard.order_counts(open_extract(spark, data_dir))


def customer_orders(
    spark: SparkSession, data_dir: str, customer_id: int = EXAMPLE_ARGUMENTS.customer_id
) -> DataFrame:
    """Return all order headers for a customer."""
    return standard.orders_of_customer(open_extract(spark, data_dir), customer_id)


def top_customers_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend for each month."""
    return cast_decimals_to_double(
        standard.top_customers(open_extract(spark, data_dir))
    )


def order_lookup(spark: SparkSession, data_dir: str, order_id: int = 571) -> DataFrame:
    """Return an order with all its lines."""
    return cast_decimals_to_double(
        standard.order_with_lines(open_extract(spark, data_dir), order_id)
    )


def product_stock_lookup(
    spark: SparkSession, data_dir: str, product_id: int = 1
) -> DataFrame:
    """Return a product's stock in every store."""
    return standard.stock_for_product(open_extract(spark, data_dir), product_id)


def run_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine result sets of the report pack and return their row counts."""
    output = VersionedFolder(spark, create_scratch_folder(spark))
    manifest = write_report_pack(
        open_extract(spark, data_dir), EXAMPLE_ARGUMENTS, output
    )
    return union_all(
        output.read(table).select(
            lit(name).alias("report"), count("*").alias("row_count")
        )
        for name, table in manifest.tables.items()
    )


def publish_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table partitioned by month, and read it back."""
    output = VersionedFolder(spark, create_scratch_folder(spark))
    facts.publish_sales_facts(open_extract(spark, data_dir), output)
    return cast_decimals_to_double(facts.read_sales_facts(output))
