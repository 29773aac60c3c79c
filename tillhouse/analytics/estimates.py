"""Approximate aggregations using mergeable sketches, which shuffle only kilobytes per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from tillhouse.database import Database
from tillhouse.functions.dates import format_month, month_start
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.joins import lookup

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters bound the error in a product's count to 0.035% of all order lines.
FREQUENT_ITEM_COUNTERS = 10_000
# Per-partition sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_buyers(db: Database) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall (period `all`)."""
    lines = db.lines_with("customer_id", month=month_start("order_date"))
    categories = db.products.select("product_id", "category_id")
    monthly_sketches = (
        lookup(lines.where(col("month").isNotNull()), categories, "product_id", "inner")
        .groupBy("category_id", "month")
        .agg(hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("sketch"))
    )
    month = format_month("month")
    periods = explode(array(month, substring(month, 1, 4), lit("all")))
    return (
        monthly_sketches.select("category_id", periods.alias("period"), "sketch")
        .groupBy("category_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_order_value_percentiles(db: Database) -> DataFrame:
    """Estimate percentiles of order totals per store and across all stores (null `store_id`)."""
    totals = get_orders_with_amount(db).withColumn(
        "total", round_to_cents("amount").cast("double")
    )
    estimates = percentile_approx(
        "total", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    by_store = totals.dropna(subset="total").rollup("store_id")
    return by_store.agg(
        count("*").alias("order_count"), estimates.alias("estimates")
    ).select(
        "store_id",
        "order_count",
        *(
            col("estimates")[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def estimate_frequent_products(db: Database, min_share: float = 0.005) -> DataFrame:
    """Find products on at least `min_share` of all order lines, in one pass with bounded memory.

    The threshold is lowered by the sketch's maximum error to avoid false negatives.
    """
    threshold = min_share - 3.5 / FREQUENT_ITEM_COUNTERS
    if threshold < min_share / 2:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to tell apart"
        )
    lines = db.order_items.select("product_id").dropna()
    sketches = lines.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(product_id, {FREQUENT_ITEM_COUNTERS})").alias(
            "sketch"
        ),
        count("*").alias("lines"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    products = merged.select(
        inline(top_k).alias("product_id", "line_estimate"), "total_lines"
    )
    return products.where(col("line_estimate") >= threshold * col("total_lines"))
