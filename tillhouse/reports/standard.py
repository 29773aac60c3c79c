"""The eight standard reports.

Most have two variants, both of which join orders to lines once. The variant for all stores, days
or months pre-aggregates lines per order to shuffle fewer rows. The filtered variant filters the
orders first, so that only their lines are shuffled and aggregated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lag

from tillhouse.database import Database
from tillhouse.functions.dates import in_month, format_month, month_start
from tillhouse.functions.money import net_amount, percentage, round_to_cents
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.joins import lookup, union_all, anti_join
from tillhouse.plans.ordered import top_n_per_group
from tillhouse.plans.scratch import materialize
from tillhouse.schema import ORDER_DATE_COLUMNS, ORDERS, PRODUCTS, SHIPPED


def daily_revenue(db: Database) -> DataFrame:
    """Return net revenue per ship date, regardless of order status."""
    shipped_orders = get_orders_with_amount(db).where(col("shipped_date").isNotNull())
    return shipped_orders.groupBy("shipped_date").agg(
        round_to_cents(F.sum("amount")).alias("total_revenue")
    )


def revenue_on(db: Database, shipped_date: date) -> DataFrame:
    """Return the revenue for one ship date as a single row, null if nothing shipped."""
    lines = db.with_orders_where(col("shipped_date") == shipped_date).lines_with()
    return lines.agg(round_to_cents(F.sum(net_amount())).alias("total_revenue"))


def product_sales(db: Database, start: date, end: date) -> DataFrame:
    """Return units, revenue and revenue share per product, sorted by units descending.

    Covers orders placed from `start` to `end`, inclusive.
    """
    lines = db.with_orders_where(col("order_date").between(start, end)).lines_with()
    product_totals = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum(net_amount()).alias("total_sales_amount"),
    )
    # Materialize because both the per-product rows and the grand total read this result.
    sales = materialize(
        db.products.select("product_id", "product_name").join(
            product_totals, "product_id"
        )
    )
    grand_total = sales.select(F.sum("total_sales_amount")).scalar()
    return sales.withColumn(
        "sales_percentage_of_total", percentage(col("total_sales_amount"), grand_total)
    ).orderBy(desc_nulls_last("total_quantity_sold"), "product_id")


def monthly_revenue(db: Database) -> DataFrame:
    """Return each store's monthly shipped revenue, compared with its previous month with sales.

    Unlike the other reports, this rounds every line to cents. Shipped orders without a ship date
    are grouped under a null month, which sorts first.
    """
    order_totals = db.order_items.groupBy("order_id").agg(
        F.sum(round_to_cents(net_amount())).alias("bill")
    )
    return _aggregate_revenue_by_month(db.orders.join(order_totals, "order_id"))


def monthly_revenue_of_store(db: Database, store_id: int) -> DataFrame:
    """Return `monthly_revenue` for one store, sorted by month."""
    store_db = db.with_orders_where(col("store_id") == store_id)
    lines = store_db.lines_with("store_id", "order_status", "shipped_date")
    line_amounts = lines.withColumn("bill", round_to_cents(net_amount()))
    return _aggregate_revenue_by_month(line_amounts).drop("store_id").orderBy("time")


def best_sellers(db: Database, limit: int = 5) -> DataFrame:
    """Return the top products by units ordered per store and month, breaking ties by lowest id."""
    units_sold = (
        db.lines_with("store_id", month=month_start("order_date"))
        .where(col("month").isNotNull())
        .groupBy("store_id", "month", "product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    ranked = top_n_per_group(
        lookup(units_sold, db.products, "product_id", "inner"),
        keys=["store_id", "month"],
        order=[desc_nulls_last("total_quantity"), "product_id"],
        limit=limit,
        rank="sales_rank",
    )
    return ranked.select(
        "store_id",
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        "sales_rank",
        *PRODUCTS.columns,
        "total_quantity",
    )


def best_sellers_of_store(
    db: Database, store_id: int, month: int, year: int, limit: int = 5
) -> DataFrame:
    """Return the best sellers for one store and month, sorted by rank."""
    order_filter = (col("store_id") == store_id) & in_month("order_date", year, month)
    ranked = best_sellers(db.with_orders_where(order_filter), limit)
    return ranked.orderBy("sales_rank").select(*PRODUCTS.columns, "total_quantity")


def stock_by_category(db: Database) -> DataFrame:
    """Return units in stock per store and category name, excluding products of unknown category."""
    categorized_products = lookup(db.products, db.categories, "category_id", "inner")
    return (
        lookup(
            db.stocks,
            categorized_products.select("product_id", "category_name"),
            "product_id",
            "inner",
        )
        .groupBy("store_id", "category_name")
        .agg(F.sum("quantity").alias("total_stocks"))
    )


def store_profile(db: Database, store_id: int) -> DataFrame:
    """Return the store's row, or an empty DataFrame if the id is unknown."""
    return db.stores.where(col("store_id") == store_id)


def store_profile_and_stock(db: Database, store_id: int) -> tuple[DataFrame, DataFrame]:
    """Return a store's profile and its rows from `stock_by_category`."""
    return store_profile(db, store_id), stock_by_category(db).where(
        col("store_id") == store_id
    )


def order_counts(db: Database) -> DataFrame:
    """Count orders per store and status."""
    return db.orders.groupBy("store_id", "order_status").agg(
        count("*").alias("order_count")
    )


def order_count_of_store(db: Database, store_id: int, status: int) -> DataFrame:
    """Count a store's orders with the given status. The result is empty if there are none."""
    condition = (col("store_id") == store_id) & (col("order_status") == status)
    return order_counts(db).where(condition)


def orders_of_customer(db: Database, customer_id: int) -> DataFrame:
    """Return the order headers for a customer."""
    orders = db.orders.where(col("customer_id") == customer_id)
    return orders.select(
        "order_id", "order_status", *ORDER_DATE_COLUMNS, "store_id", "staff_id"
    )


def top_customers(db: Database, limit: int = 5) -> DataFrame:
    """Return the names of the top customers by spend per order month, breaking ties by lowest id.

    Names are joined after ranking, so an unknown customer is dropped and leaves a gap in the ranks.
    """
    return _get_top_spenders(db, get_orders_with_amount(db), limit)


def top_customers_in_month(db: Database, day: date, limit: int) -> DataFrame:
    """Return the top customers for the month containing `day`, sorted by spend descending."""
    month_db = db.with_orders_where(in_month("order_date", day.year, day.month))
    lines = month_db.lines_with("customer_id", "order_date").withColumn(
        "amount", net_amount()
    )
    ranked = _get_top_spenders(db, lines, limit)
    return ranked.orderBy("spend_rank").select("first_name", "last_name", "total_spent")


def order_with_lines(db: Database, order_id: int) -> DataFrame:
    """Return an order left-joined to its lines. Line columns are null if it has none."""
    order = db.orders.where(col("order_id") == order_id).select(*ORDERS.source_columns)
    lines = db.order_items.where(col("order_id") == order_id)
    # Avoid a left join: Spark cannot split skew on its right side, which holds a large order's lines.
    join_results = [
        anti_join(order, lines, "order_id"),
        lookup(lines, order, "order_id", "inner"),
    ]
    return union_all(join_results)


def stock_for_product(db: Database, product_id: int) -> DataFrame:
    """Return a product's stock rows across all stores."""
    return db.stocks.where(col("product_id") == product_id)


def _aggregate_revenue_by_month(amounts: DataFrame) -> DataFrame:
    monthly_totals = (
        amounts.where(col("order_status") == SHIPPED)
        .groupBy("store_id", month_start("shipped_date").alias("month"))
        .agg(F.sum("bill").alias("total_revenue"))
    )
    prev_revenue = lag("total_revenue", 1, 0).over(
        Window.partitionBy("store_id").orderBy("month")
    )
    percent_change = percentage(
        col("total_revenue") - col("prev_revenue"), col("prev_revenue")
    )
    return monthly_totals.select(
        "store_id",
        format_month("month").alias("time"),
        "total_revenue",
        prev_revenue.alias("prev_revenue"),
    ).withColumn("percent_change", percent_change)


def _get_top_spenders(db: Database, amounts: DataFrame, limit: int) -> DataFrame:
    monthly_spend = (
        amounts.where(col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"), "customer_id")
        .agg(F.sum("amount").alias("spend"))
    )
    sort_order = [desc_nulls_last("spend"), "customer_id"]
    ranked = top_n_per_group(
        monthly_spend, ["month_start"], sort_order, limit, "spend_rank"
    )
    return ranked.join(db.customers, "customer_id").select(
        "month_start",
        "spend_rank",
        "first_name",
        "last_name",
        round_to_cents("spend").alias("total_spent"),
    )
