"""Recommend products by popularity in each customer's primary store.

Stores carry different ranges and most customers shop at one store, so store-level best sellers
predict purchases much better than chain-wide ones. The chain-wide ranking is the fallback when a
store has too few products.

For a customer who has bought k products, the top k + n of any ranking contain n new ones. Only that
prefix is joined to the customer, so the cost scales with purchases rather than catalogue size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.database import Database
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.ordered import OrderedGroups, top_n_per_group, total
from tillhouse.plans.scratch import materialize
from tillhouse.plans.spread import spread_lookup
from tillhouse.schema import STOCK_KEY

PAGE_SIZE = 32


def recommend_products(db: Database, cutoff: date, top_n: int = 10) -> DataFrame:
    """Return up to `top_n` ranked products per customer, based on purchases before `cutoff`."""
    purchases = materialize(_get_purchases(db, cutoff))
    # The chain-wide ranking has a null `store_id`.
    grouped_purchases = purchases.groupingSets(
        [list(STOCK_KEY), ["product_id"]], *STOCK_KEY
    )
    buyer_counts = materialize(grouped_purchases.agg(count("*").alias("buyers")))
    required_pages = _select_customer_rankings(
        purchases, buyer_counts, top_n
    ).withColumn(
        "page", explode(sequence(lit(0), expr(f"(depth - 1) div {PAGE_SIZE}")))
    )
    # The join key is skewed: every customer of a large store joins to its first page.
    customer_pages = spread_lookup(
        materialize(required_pages),
        _paginate_product_rankings(buyer_counts),
        ["store_id", "page"],
        "inner",
        match_nulls=True,
        growth=PAGE_SIZE,
    )
    entries = customer_pages.select(
        "customer_id", "store_id", "depth", inline("entries")
    )
    top_entries = entries.where("place < depth")
    # Purchased products get rank -1 and are filtered out; chain-wide entries rank after the store's.
    rank_offset = when(col("store_id").isNull(), col("depth")).otherwise(0)
    candidate_dfs = [
        top_entries.withColumn("place", col("place") + rank_offset),
        purchases.withColumn("place", lit(-1)),
    ]
    candidates = (
        union_all(candidate_dfs)
        .groupBy("customer_id", "product_id")
        .agg(F.min("place").alias("place"))
        .where("place >= 0")
    )
    ranked = top_n_per_group(candidates, ["customer_id"], ["place"], top_n, "pick_rank")
    return ranked.select("customer_id", "pick_rank", "product_id")


def _get_purchases(db: Database, cutoff: date) -> DataFrame:
    """Return distinct (customer, store, product) purchases for known customers and products."""
    prior_orders = db.orders.where(col("order_date") < cutoff)
    orders = lookup(
        prior_orders, db.customers.select("customer_id"), "customer_id", "left_semi"
    )
    lines = db.with_tables(orders=orders).lines_with("customer_id", "store_id")
    matched_lines = lookup(
        lines, db.products.select("product_id"), "product_id", "left_semi"
    )
    return matched_lines.select("customer_id", "store_id", "product_id").distinct()


def _paginate_product_rankings(buyer_counts: DataFrame) -> DataFrame:
    """Rank each store's products by buyer count, in pages of (`place`, `product_id`) entries."""
    store_groups = OrderedGroups.of(
        buyer_counts, ["store_id"], [desc("buyers"), "product_id"]
    )
    ranked = store_groups.before(place=total(lit(1))).rows
    pages = ranked.groupBy("store_id", expr(f"place div {PAGE_SIZE}").alias("page"))
    return pages.agg(collect_list(struct("place", "product_id")).alias("entries"))


def _select_customer_rankings(
    purchases: DataFrame, buyer_counts: DataFrame, top_n: int
) -> DataFrame:
    """Select the rankings to read for each customer, and the `depth` to read them to.

    Uses the primary store's ranking, plus the chain-wide one if the store's is too short.
    """
    primary_stores = (
        purchases.groupBy("customer_id", "store_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.max(struct("count", "store_id"))["store_id"].alias("store_id"),
            (F.sum("count") + top_n).alias("depth"),
        )
    )
    ranking_lengths = buyer_counts.groupBy("store_id").agg(count("*").alias("length"))
    store_ids = when(col("length") < col("depth"), array("store_id", lit(None)))
    return lookup(primary_stores, ranking_lengths, "store_id").select(
        "customer_id",
        "depth",
        explode(store_ids.otherwise(array("store_id"))).alias("store_id"),
    )
