import pytest
from pyspark.sql.functions import col

from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.operators import edits
from tillhouse.plans.joins import union_all
from tillhouse.schema import ORDERS
from tillhouse.sources.extract import normalize_dates


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value int")


def test_append_rows_uses_defaults_for_omitted_columns(spark, shop):
    new_orders = spark.createDataFrame([(9, "2016-1-3")])
    orders = edits.append_rows(
        shop.orders, new_orders, ORDERS, ["order_id", "order_date"]
    )
    [added] = orders.where("order_id = 9").collect()
    assert (str(added.order_date), added.total_amount, added.store_id) == (
        "2016-01-03",
        0,
        None,
    )
    assert orders.dtypes == shop.orders.dtypes


def test_append_rows_rejects_unknown_columns(shop, table):
    with pytest.raises(ValueError, match="no columns"):
        edits.append_rows(shop.orders, table((1, 1)), ORDERS)


def test_add_column_inserts_last_or_after_given_column(table):
    df = table((1, 2))
    assert collect_tuples(edits.add_column(df, "new", "int", 0)) == [(1, 2, 0)]
    assert collect_tuples(edits.add_column(df, "new", "int", 0, after="key")) == [
        (1, 0, 2)
    ]


def test_update_where_evaluates_assignments_against_original_row(table):
    swap = {"key": col("value"), "value": col("key")}
    updated = edits.update_where(table((1, 2), (3, None)), col("value") > 0, swap)
    assert_same_rows(updated, [(2, 1), (3, None)])


def test_update_from_overwrites_matched_value_with_null(table):
    updated = edits.update_from(
        table((1, 1), (2, 2)), table((1, None), (3, 3)), "key", ["value"]
    )
    assert_same_rows(updated, [(1, None), (2, 2)])


def test_delete_where_keeps_rows_when_condition_is_null(table):
    remaining, deleted = edits.delete_where(
        table((1, 1), (2, None), (3, 0)), col("value") > 0
    )
    assert_same_rows(remaining, [(2, None), (3, 0)])
    assert_same_rows(deleted, [(1, 1)])


def test_apply_edits_appends_upserts_and_deletes_by_key(table):
    df = table((1, 1), (1, 1), (2, 2), (2, 3), (3, 3), (None, 4))
    edits_df = union_all(
        [
            edits.append_edit(table((1, 1), (3, 30))),
            edits.upsert_edit(table((2, 20), (None, 40))),
            edits.delete_edit(table((3, 0)).select("key")),
        ]
    )
    expected = [(1, 1)] * 3 + [(2, 20), (3, 30), (None, 40)]
    assert_same_rows(edits.apply_edits(df, edits_df, ["key"]), expected)


def test_normalize_dates_leaves_date_typed_columns_unchanged(shop):
    assert_same_rows(normalize_dates(shop.orders), collect_tuples(shop.orders))
