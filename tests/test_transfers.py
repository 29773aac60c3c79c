from collections import Counter
from datetime import date

import pytest

from tests.support.one_by_one import INSUFFICIENT_STOCK, ReferenceShop
from tests.support.shuffles import NUM_FILLER_ROWS
from tests.support.small_shop import line, with_seq_numbers
from tests.support.tables import create_df, read_extract, collect_tuples
from tillhouse import open_extract
from tillhouse.analytics.queries import plan_stock_transfers
from tillhouse.analytics.transfers import plan_transfers, transfer_stock
from tillhouse.schema import LINE_FEED


def get_insufficient_stock_seqs(tables):
    outcomes = ReferenceShop(tables).replay(lines=tables[LINE_FEED.name]).line_outcomes
    return {seq for seq, outcome in outcomes.items() if outcome == INSUFFICIENT_STOCK}


def sum_units_by_product(stocks):
    units = Counter()
    for row in stocks:
        units[row["product_id"]] += row["quantity"] or 0
    return units


@pytest.mark.parametrize(
    "dataset, share_left", [("medium_data", 0.9), ("awkward_data", 1.0)]
)
def test_transfers_reduce_rejections_without_new_ones_at_source(
    request, spark, dataset, share_left
):
    data_dir = request.getfixturevalue(dataset)
    if dataset == "awkward_data":
        request.getfixturevalue("small_slices")
    db = open_extract(spark, data_dir)
    tables = read_extract(data_dir)
    transfers_df = plan_stock_transfers(spark, data_dir)
    updated_stocks = [
        row.asDict()
        for row in db.with_edits(transfer_stock(db, transfers_df)).stocks.collect()
    ]

    assert sum_units_by_product(updated_stocks) == sum_units_by_product(
        tables["stocks"]
    )
    before = get_insufficient_stock_seqs(tables)
    after = get_insufficient_stock_seqs(tables | {"stocks": updated_stocks})
    assert len(after) < share_left * len(before)
    source_keys = set(collect_tuples(transfers_df, "from_store_id", "product_id"))
    store_by_order = {
        order["order_id"]: order["store_id"] for order in tables["orders"]
    }
    for pending_line in tables[LINE_FEED.name]:
        if (
            store_by_order.get(pending_line["order_id"]),
            pending_line["product_id"],
        ) in source_keys:
            assert pending_line["seq"] not in after - before


@pytest.mark.parametrize("reserve_days, units", [(0, 17), (90, 15)])
def test_store_reserves_stock_for_pending_lines_and_recent_demand(
    spark, shop, reserve_days, units
):
    pending_lines = with_seq_numbers([line(5, 1, 10)] + [line(4, 1, 1)] * 40)
    transfers_df = plan_transfers(
        shop, create_df(spark, LINE_FEED, pending_lines), date(2016, 2, 1), reserve_days
    )
    assert collect_tuples(transfers_df) == [(1, 1, 2, units)]


def test_lines_older_than_sales_window_are_not_shuffled(spark, crowded_data, shuffles):
    pending_df = create_df(
        spark, LINE_FEED, with_seq_numbers([line(5, 1, 10)] + [line(4, 1, 1)] * 40)
    )
    db = open_extract(spark, crowded_data)
    old_lines_df = db.order_items.where("order_id >= 1000")
    db = db.with_tables(order_items=db.order_items.union(old_lines_df))
    assert collect_tuples(plan_transfers(db, pending_df, date(2016, 2, 1), 90)) == [
        (1, 1, 2, 15)
    ]
    assert max(shuffles).rows < 2 * NUM_FILLER_ROWS
