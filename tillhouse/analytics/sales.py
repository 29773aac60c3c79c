"""Sales analytics: revenue rollups, rounding reconciliation and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, grouping, lit, when, year

from tillhouse.database import Database
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import net_amount, round_to_cents
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import OrderedGroups, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import EXACT_AMOUNT_TYPE, SHIPPED


def compute_revenue_rollup(db: Database) -> DataFrame:
    """Sum units, revenue and discount by year, category and brand, with subtotals and a grand total.

    Lines are pre-aggregated by product before the join to `products`, and by brand before the
    rollup expands each row into four grouping sets.
    """
    measures = ("units", "revenue", "discount_given")
    by_product = (
        db.lines_with(order_year=year("order_date"))
        .groupBy("order_year", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(net_amount()).alias("revenue"),
            F.sum(expr("quantity * list_price * discount")).alias("discount_given"),
        )
    )
    dimensions = ("order_year", "category_id", "brand_id")
    by_brand = (
        lookup(by_product, db.products, "product_id")
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    rollup_level = (
        when(grouping("order_year") == 1, "total")
        .when(grouping("category_id") == 1, "year")
        .when(grouping("brand_id") == 1, "category")
        .otherwise("brand")
    )
    rolled_up = by_brand.rollup(*dimensions).agg(
        rollup_level.alias("rollup_level"),
        F.sum("units").alias("units"),
        round_to_cents(F.sum("revenue")).alias("revenue"),
        round_to_cents(F.sum("discount_given")).alias("discount_given"),
    )
    return rolled_up.select("rollup_level", *dimensions, *measures)


def compute_rounding_drift(db: Database) -> DataFrame:
    """Compare each store's monthly shipped revenue when rounded per line, per order and only once."""
    order_amounts = db.order_items.groupBy("order_id").agg(
        F.sum(net_amount()).alias("amount"),
        F.sum(round_to_cents(net_amount())).alias("bill"),
    )
    by_store_month = (
        db.orders.where(col("order_status") == SHIPPED)
        .join(order_amounts, "order_id")
        .groupBy("store_id", month_start("shipped_date").alias("month_start"))
    )
    return by_store_month.agg(
        F.sum("bill").alias("by_line"),
        F.sum(round_to_cents("amount")).alias("by_order"),
        round_to_cents(F.sum("amount")).alias("rounded_once"),
    ).withColumns(
        {
            "line_drift": col("by_line") - col("rounded_once"),
            "order_drift": col("by_order") - col("rounded_once"),
        }
    )


def assign_abc_classes(
    db: Database, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    by_product = (
        db.lines_with().groupBy("product_id").agg(F.sum(net_amount()).alias("revenue"))
    )
    eligible_products = materialize(
        by_product.where("revenue > 0").join(db.products, "product_id", "left_semi")
    )
    ranked = OrderedGroups.of(
        eligible_products, [], [desc("revenue"), "product_id"]
    ).through(revenue_rank=total(lit(1)), cumulative=total(col("revenue")))
    with_total = ranked.rows.withColumn(
        "whole", eligible_products.select(F.sum("revenue")).scalar()
    )
    total_revenue = col("whole").cast(EXACT_AMOUNT_TYPE)
    preceding_x100 = (col("cumulative") - col("revenue")).cast(EXACT_AMOUNT_TYPE) * 100
    abc_class = when(preceding_x100 < total_revenue * a_percent, "A").when(
        preceding_x100 < total_revenue * b_percent, "B"
    )
    return with_total.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (col("cumulative").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )
