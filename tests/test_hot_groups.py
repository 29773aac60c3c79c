"""Tests that skewed groups are split into slices and still produce exact results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from tests.support.one_by_one import ReferenceShop, to_date
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.analytics.baskets import find_frequent_pairs
from tillhouse.operators import stock_claims
from tillhouse.operators.shipping import compute_final_states
from tillhouse.operators.stock_claims import resolve_claims
from tillhouse.plans.ordered import (
    MAX_GROUP_ROWS,
    SLICE_COLUMN,
    OrderedGroups,
    latest,
    split_skewed_groups,
    top_n_per_group,
    total,
)
from tillhouse.schema import STOCK_KEY

CLAIMS_SCHEMA = "store_id long, product_id long, stock long, seq long, request long, need long, units long"


def test_skewed_group_is_split_into_consecutive_slices(spark, configure):
    configure({MAX_GROUP_ROWS: 100})
    df = spark.range(3000).select(
        "id", when(col("id") % 3 != 0, col("id")).alias("key")
    )
    unskewed_df, skewed_df = split_skewed_groups(df, ["key"], ["id"])

    assert unskewed_df.count() == 2000
    slices = sorted(
        collect_tuples(
            skewed_df.groupBy(SLICE_COLUMN).agg(F.min("id"), F.max("id"), F.count("*"))
        )
    )
    assert sum(size for *_, size in slices) == 1000
    assert max(size for *_, size in slices) <= 150
    assert all(earlier[2] < later[1] for earlier, later in zip(slices, slices[1:]))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_over_between_slices(spark, small_slices, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, 1, 1, seq]), seq, rng.choice([None] * 20 + [-3, 5]))
        for seq in range(300)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, seq, value in rows:
        values = values_by_key[key if keys else None]
        last = values[-1] if values else None
        values += [value] if value else []
        expected.append((key, seq, value, sum(values), last))

    df = spark.createDataFrame(rows, "key int, seq int, value int")
    groups = OrderedGroups.of(df, keys, ["seq"])
    running = groups.through(sum=total(col("value"))).before(last=latest(col("value")))
    assert_same_rows(running.rows, expected)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, configure, limit):
    configure({MAX_GROUP_ROWS: 500})
    df = spark.range(4000).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], ["id"], limit, "rank")
    assert_same_rows(top_df, [(n, n % 2, n // 2 + 1) for n in range(2 * limit)])


@pytest.mark.parametrize(
    "stock, quantities",
    [
        pytest.param(1001, [2], id="a remainder that is never sold"),
        pytest.param(900, [1, 1, 2, 3, 7, -2], id="returns after selling out"),
        pytest.param(-2, [1, 2, 5, -1, -2, -5], id="stock that wanders"),
    ],
)
def test_resolve_claims_for_single_stock_key_across_many_slices(
    spark, configure, stock, quantities
):
    configure({MAX_GROUP_ROWS: 100})
    claims, expected, level = [], [], stock
    for seq, quantity in enumerate(random.Random(2).choices(quantities, k=2000)):
        claims.append((1, 1, stock, seq, seq, quantity, quantity))
        expected.append((seq, level))
        level -= quantity if level >= quantity else 0

    resolved = resolve_claims(spark.createDataFrame(claims, CLAIMS_SCHEMA), STOCK_KEY)
    assert_same_rows(resolved.select("seq", "level"), expected)


def test_only_oversubscribed_stock_keys_are_processed_in_python(
    spark, small_slices, monkeypatch
):
    processed_products = set()
    original_walk = stock_claims._walk

    def spy_walk(claims, group):
        processed_products.update(
            product for (product,) in collect_tuples(claims, "product_id")
        )
        return original_walk(claims, group)

    monkeypatch.setattr(stock_claims, "_walk", spy_walk)
    stock_and_demand = {1: (3, 3), 2: (2, 3), 3: (60, 60), 4: (59, 60)}
    claims = [
        (1, product, stock, seq, 100 * product + seq, 1, 1)
        for product, (stock, demand) in stock_and_demand.items()
        for seq in range(demand)
    ]
    resolved = resolve_claims(spark.createDataFrame(claims, CLAIMS_SCHEMA), STOCK_KEY)
    assert_same_rows(resolved, [(*claim, claim[2] - claim[3]) for claim in claims])
    assert processed_products == {2, 4}


def test_request_spanning_slices_and_batches_is_atomic(spark, configure):
    configure({MAX_GROUP_ROWS: 25, "spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    need_overrides = {1: {59: 2}, 2: {}, 3: {}}
    claims = [
        (1, p, 1, seq, seq, need_overrides[seq].get(p, 1), 1)
        for seq in need_overrides
        for p in range(60)
    ]
    resolved = resolve_claims(
        spark.createDataFrame(claims, CLAIMS_SCHEMA), ["store_id"]
    )
    assert_same_rows(
        resolved.groupBy("seq", "level").count(), [(1, 1, 60), (2, 1, 60), (3, 0, 60)]
    )


def test_final_states_match_reference_for_all_short_update_sequences(spark):
    day = "2016-01-01"
    possible_updates = list(product([None, 1, 3, 4], [None, day]))
    reference = ReferenceShop(defaultdict(list))
    rows = []
    cases = product(
        product([1, 3], [None, day]), product(possible_updates, repeat=4), [3, 4]
    )
    for order_id, ((status, shipped_date), updates, length) in enumerate(cases):
        initial_state = (status, to_date(shipped_date))
        reference.orders[order_id] = dict(
            zip(["order_status", "shipped_date"], initial_state)
        )
        for seq, (new_status, new_date) in enumerate(updates[:length]):
            reference.update_order(
                dict(order_id=order_id, order_status=new_status, shipped_date=new_date)
            )
            rows.append((order_id, seq, new_status, to_date(new_date), initial_state))

    state_schema = "order_status int, shipped_date date"
    updates = spark.createDataFrame(
        rows, f"order_id int, seq int, {state_schema}, start struct<{state_schema}>"
    )
    expected = [
        (order_id, *order.values()) for order_id, order in reference.orders.items()
    ]
    assert_same_rows(compute_final_states(updates, ["order_id"]), expected)


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pairs_in_oversized_baskets_are_counted_exactly(spark, min_orders):
    rng = random.Random(3)
    sizes = [40, 35, 20, 20, 9, 6] + [1, 2, 4, 5] * 15
    baskets = [rng.sample(range(40), size) for size in sizes]
    lines = [
        (order_id, item)
        for order_id, basket in enumerate(baskets)
        for item in basket * 2 + [None]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    items = spark.createDataFrame(lines, "order_id long, product_id long")
    pairs = find_frequent_pairs(items, min_orders, tile_size=5)
    assert_same_rows(
        pairs.select("product_a", "product_b", "pair_orders"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_orders],
    )


def test_two_huge_baskets_are_not_exploded_into_pairs(spark):
    products = spark.range(60_000).toDF("product_id")
    order_ids = array(lit(-1), lit(-2), expr("product_id div 2"))
    pairs = find_frequent_pairs(products.withColumn("order_id", explode(order_ids)))
    assert collect_tuples(pairs.groupBy("pair_orders").count()) == [(3, 30_000)]
