"""Tests for invariants that must hold for any sequence of requests."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse import Warehouse
from tillhouse.changes import jobs
from tillhouse.operators.stock_walk import walk_claims
from tillhouse.schema import LINE_FEED
from tillhouse.sources.extract import read_table


@pytest.fixture
def warehouse(spark, awkward_data):
    return Warehouse.over_extract(spark, awkward_data)


def test_inserting_then_deleting_lines_restores_initial_state(
    spark, awkward_data, warehouse
):
    initial_db = warehouse.snapshot()
    feed = read_table(spark, awkward_data, LINE_FEED)
    # No stored line has this price, so the deletions match the new lines only.
    lines = feed.withColumn("list_price", lit(10.99)).dropna(subset="discount")

    db_after_insert = jobs.insert_order_lines(warehouse, lines)
    assert db_after_insert.order_items.count() > initial_db.order_items.count()
    assert jobs.repair_totals_and_points(warehouse)["repairs"].isEmpty()

    jobs.delete_order_lines(warehouse, lines.withColumn("kind", lit("delete_line")))
    final_db = jobs.repair_totals_and_points(warehouse)
    for name in ("customers", "orders", "order_items", "stocks"):
        assert_same_rows(final_db[name], collect_tuples(initial_db[name]))


@settings(database=None, deadline=None)
@given(
    stock=st.integers(-2, 9),
    requests=st.lists(
        st.dictionaries(st.integers(1, 3), st.integers(-3, 6), min_size=1)
    ),
    batch_size=st.integers(1, 5),
)
def test_walk_claims_is_independent_of_batch_boundaries(stock, requests, batch_size):
    levels, claims, expected = dict.fromkeys((1, 2, 3), stock), [], []
    for seq, request in enumerate(requests):
        base_claim = dict(store_id=1, seq=seq, request=seq, opening=stock, vetoed=False)
        claims += [
            base_claim | dict(product_id=p, need=n, units=n) for p, n in request.items()
        ]
        expected += [levels[product] for product in request]
        if all(levels[product] >= units for product, units in request.items()):
            levels |= {
                product: levels[product] - units for product, units in request.items()
            }

    batches = walk_claims(
        ["store_id"], pa.Table.from_pylist(claims).to_batches(batch_size)
    )
    assert [
        level for batch in batches for level in batch["level"].to_pylist()
    ] == expected
