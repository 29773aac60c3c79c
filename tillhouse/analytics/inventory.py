"""Inventory analytics: valuation, days of supply and lost sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.database import Database
from tillhouse.functions.money import net_amount, round_to_cents
from tillhouse.operators.constraints import OUTCOME
from tillhouse.operators.stock import INSUFFICIENT_STOCK
from tillhouse.plans.joins import lookup, union_all
from tillhouse.schema import STOCK_KEY


def compute_inventory_valuation(db: Database) -> DataFrame:
    """Value stock at list price per store and brand, and count rows with a null price or quantity."""
    stock_totals = db.stocks.groupBy(*STOCK_KEY).agg(
        F.sum("quantity").alias("units"),
        count("*").alias("stock_rows"),
        count("quantity").alias("counted_rows"),
    )
    valued_rows = when(col("list_price").isNotNull(), col("counted_rows")).otherwise(0)
    by_brand = (
        lookup(stock_totals, db.products, "product_id", "inner")
        .groupBy("store_id", "brand_id")
        .agg(
            count("*").alias("product_count"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("list_price")).alias("stock_value"),
            F.sum(col("stock_rows") - valued_rows).alias("unvalued_rows"),
        )
    )
    with_brand_names = lookup(by_brand, db.brands, "brand_id")
    return with_brand_names.select(
        "store_id", "brand_id", "brand_name", *by_brand.columns[2:]
    )


def get_recent_lines(db: Database, as_of: date, days: int) -> DataFrame:
    """Return order lines from the `days` days ending on `as_of`, with their store and order date.

    Lines with a null `product_id` are dropped.
    """
    in_window = col("order_date").between(as_of - timedelta(days=days - 1), as_of)
    recent_db = db.with_orders_where(in_window)
    return recent_db.lines_with("store_id", "order_date").dropna(subset="product_id")


def compute_days_of_supply(db: Database, as_of: date, days: int = 90) -> DataFrame:
    """Compute days of supply per store and product from the sales rate over the last `days` days."""
    stock = db.stocks.select(
        *STOCK_KEY, col("quantity").alias("on_hand"), lit(True).alias("stocked")
    )
    sales = get_recent_lines(db, as_of, days).select(
        *STOCK_KEY, col("quantity").alias("units_sold")
    )
    on_hand, units_sold = (
        coalesce(F.sum(name), lit(0)) for name in ("on_hand", "units_sold")
    )
    stock_state = (
        when(count("stocked") == 0, "unstocked")
        .when(on_hand <= 0, "sold_out")
        .when(units_sold <= 0, "idle")
        .otherwise("selling")
    )
    days_of_supply = when((on_hand > 0) & (units_sold > 0), days * on_hand / units_sold)
    by_stock_key = union_all([stock, sales]).groupBy(*STOCK_KEY)
    return by_stock_key.agg(
        on_hand.alias("on_hand"),
        units_sold.alias("units_sold"),
        days_of_supply.alias("days_of_cover"),
        stock_state.alias("stock_state"),
    )


def compute_lost_sales(line_outcomes: DataFrame) -> DataFrame:
    """Aggregate lines rejected by `stock.admit_lines` for insufficient stock, per store and product."""
    rejected_lines = line_outcomes.where(col(OUTCOME) == INSUFFICIENT_STOCK)
    return (
        rejected_lines.dropna(subset=["product_id", "quantity"])
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("refused_lines"),
            F.min("seq").alias("first_refused_seq"),
            F.sum("quantity").alias("lost_units"),
            round_to_cents(F.sum(net_amount())).alias("lost_revenue"),
        )
    )
