"""A replay must shuffle only the rows affected by its requests, regardless of table size."""

from tests.support.shuffles import NUM_FILLER_ROWS, collect_shuffle_metrics
from tests.support.small_shop import SMALL_SHOP, line, with_seq_numbers
from tests.support.tables import create_df, collect_tuples, write_extract
from tillhouse import Warehouse
from tillhouse.operators.edits import conform_to_schema, delete_edit
from tillhouse.operators.replay import replay
from tillhouse.schema import CHANGE_FEED, DELETE_CUSTOMER, LINE_FEED


def replay_sale_and_deletion(spark, db):
    changes_df = create_df(
        spark, CHANGE_FEED, [{"seq": 2, "kind": DELETE_CUSTOMER, "customer_id": 2}]
    )
    lines_df = create_df(spark, LINE_FEED, with_seq_numbers([line(5, 2, 3)]))
    return replay(db, conform_to_schema(changes_df, CHANGE_FEED), lines_df)


def test_unaffected_orders_and_lines_are_not_shuffled(spark, crowded_data, shuffles):
    warehouse = Warehouse.over_extract(spark, crowded_data)
    prior_delete = delete_edit(spark.range(4, 5).toDF("order_id"))
    db = warehouse.commit(
        warehouse.snapshot(), {"orders": prior_delete, "order_items": prior_delete}
    )
    edits = replay_sale_and_deletion(spark, db)
    assert collect_tuples(edits["removed_lines"], "order_id") == [(2,)] * 3
    assert max(shuffles).rows < NUM_FILLER_ROWS


def test_loyalty_points_refresh_shuffles_only_buyer_rows(spark, crowded_data, shuffles):
    db = Warehouse.over_extract(spark, crowded_data).snapshot()
    customers_df = replay_sale_and_deletion(spark, db)["customers"]
    assert max(shuffles + collect_shuffle_metrics(customers_df)).rows < NUM_FILLER_ROWS
    assert dict(collect_tuples(customers_df, "customer_id", "loyalty_point")) == {
        1: 139,
        2: None,
    }


def test_retained_lines_are_shuffled_once(spark, shuffles, tmp_path):
    retained_lines = [line(5, 100 + n, 1) for n in range(NUM_FILLER_ROWS)]
    tables = SMALL_SHOP | {"order_items": SMALL_SHOP["order_items"] + retained_lines}
    db = Warehouse.over_extract(spark, write_extract(tmp_path, tables)).snapshot()
    stocks_df = replay_sale_and_deletion(spark, db)["stocks"]
    assert (
        sum(
            rows >= NUM_FILLER_ROWS
            for rows, _ in shuffles + collect_shuffle_metrics(stocks_df)
        )
        == 1
    )
    assert sorted(collect_tuples(stocks_df, "store_id", "product_id", "quantity")) == [
        (1, 2, 2),
        (1, 3, 2),
    ]
