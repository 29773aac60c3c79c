"""Compute upserts for a re-imported catalogue or stock count, keeping the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tillhouse.loading.records import arrival_order
from tillhouse.plans.joins import semi_join
from tillhouse.schema import STOCK_KEY, PRODUCTS, STOCKS, Table

UNCHANGED = "unchanged"


def compute_catalogue_changes(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest record per product, with an `action` of `inserted`, `updated` or `unchanged`."""
    product_struct = struct(*PRODUCTS.columns)
    existing_products = products.select("product_id", product_struct.alias("stored"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored").eqNullSafe(product_struct), UNCHANGED)
        .otherwise("updated")
    )
    joined = _get_latest_per_key(records, PRODUCTS).join(
        existing_products, "product_id", "left"
    )
    return joined.select(*PRODUCTS.columns, action.alias("action"))


def compute_stock_count_differences(stocks: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the latest count per store and product with the stock rows that it replaces."""
    existing_totals = (
        semi_join(stocks, records, STOCK_KEY)
        .groupBy(*STOCK_KEY)
        .agg(count("*").alias("rows_replaced"), F.sum("quantity").alias("old_quantity"))
    )
    return (
        _get_latest_per_key(records, STOCKS)
        .join(existing_totals, list(STOCK_KEY), "left")
        .fillna({"rows_replaced": 0})
        .withColumn("difference", col("quantity") - col("old_quantity"))
    )


def _get_latest_per_key(records: DataFrame, table: Table) -> DataFrame:
    latest_record = max_by(struct(*table.columns), arrival_order())
    return records.groupBy(*table.key).agg(latest_record.alias("last")).select("last.*")
