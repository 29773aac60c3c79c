"""Market basket analysis: exact product pair counts with skew handling for large baskets.

Products below the minimum support are pruned first. Each product is then excluded from its
`min_orders - 1` largest oversized baskets during candidate generation. A frequent pair must still
co-occur in at least one remaining basket, so the excluded baskets are checked only for candidate
pairs. This is the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
The remaining items of an oversized basket are hash-partitioned into tiles, so that pair generation
holds at most two tiles of it at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.plans.joins import lookup, semi_join, union_all, anti_join
from tillhouse.plans.ordered import top_n_per_group
from tillhouse.plans.scratch import materialize

_PAIR_KEY = ("product_a", "product_b")
_ITEM_KEY = ("order_id", "product_id")


def find_frequent_pairs(
    lines: DataFrame, min_orders: int = 3, tile_size: int = 256
) -> DataFrame:
    """Return product pairs co-occurring in at least `min_orders` orders, with confidence and lift."""
    items = materialize(lines.select(*_ITEM_KEY).dropna().distinct())
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    basket_count, max_basket_size = basket_sizes.agg(count("*"), F.max("size")).first()
    support = items.groupBy("product_id").count().where(col("count") >= min_orders)
    frequent_items = semi_join(items, support, "product_id")

    if basket_count and max_basket_size > tile_size:
        oversized_baskets = materialize(basket_sizes.where(col("size") > tile_size))
        pairs = _count_pairs_with_skew_handling(
            frequent_items, oversized_baskets, min_orders, tile_size
        )
    else:
        pairs = _count_pairs(_generate_small_basket_pairs(frequent_items))

    pairs = pairs.where(col("pair_orders") >= min_orders)
    pairs = lookup(pairs, support.toDF("product_a", "orders_a"), "product_a", "inner")
    pairs = lookup(pairs, support.toDF("product_b", "orders_b"), "product_b", "inner")
    confidence_ab = col("pair_orders") / col("orders_a")
    return pairs.withColumns(
        {
            "confidence_ab": confidence_ab,
            "confidence_ba": col("pair_orders") / col("orders_b"),
            "lift": confidence_ab * basket_count / col("orders_b"),
        }
    )


def _count_pairs_with_skew_handling(
    items: DataFrame, oversized_baskets: DataFrame, min_orders: int, tile_size: int
) -> DataFrame:
    oversized_items = materialize(lookup(items, oversized_baskets, "order_id", "inner"))
    largest_first = [desc("size"), "order_id"]
    excluded_items = materialize(
        top_n_per_group(
            oversized_items, ["product_id"], largest_first, min_orders - 1, "place"
        )
    )
    small_basket_pairs = _generate_small_basket_pairs(
        anti_join(items, oversized_baskets, "order_id")
    )
    tiled_pairs = _generate_tiled_pairs(
        anti_join(oversized_items, excluded_items, _ITEM_KEY), tile_size
    )
    candidates = materialize(_count_pairs(small_basket_pairs.unionByName(tiled_pairs)))

    # Add back baskets that were excluded for one product of a pair and also contain the other.
    excluded_baskets = excluded_items.groupBy("product_id").agg(
        collect_list("order_id").alias("withheld")
    )
    recovered_pairs = union_all(
        semi_join(
            lookup(
                candidates,
                excluded_baskets.toDF(product_col, "withheld"),
                product_col,
                "inner",
            ).select(*_PAIR_KEY, explode("withheld").alias("order_id")),
            oversized_items.withColumnRenamed("product_id", other_col),
            ["order_id", other_col],
        )
        for product_col, other_col in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    partial_counts = candidates.unionByName(_count_pairs(recovered_pairs.distinct()))
    return partial_counts.groupBy(*_PAIR_KEY).agg(
        F.sum("pair_orders").alias("pair_orders")
    )


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        collect_list("product_id").alias("products")
    )
    return _explode_pairs(baskets, "products", "products")


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    tile_count = ceil(col("size") / tile_size)
    tiles = items.groupBy(
        "order_id", pmod(xxhash64("product_id"), tile_count).alias("tile")
    ).agg(
        collect_list("product_id").alias("products"), F.max(tile_count).alias("tiles")
    )
    tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    replicated_tiles = tiles.select(
        "order_id", tile_ids.alias("tile"), col("products").alias("others")
    )
    # Tile pairs are few and small but expensive to explode, so repartition regardless of data size.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = replicated_tiles.join(tiles, ["order_id", "tile"]).repartition(
        num_partitions, "products", "others"
    )
    return _explode_pairs(tile_pairs, "products", "others")


def _explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    exploded = df.select(explode(left_col).alias("product_a"), right_col)
    pairs = exploded.select("product_a", explode(right_col).alias("product_b"))
    return pairs.where("product_a < product_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(count("*").alias("pair_orders"))
