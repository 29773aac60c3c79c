import pytest

from tests.support.small_shop import line
from tests.support.tables import assert_same_rows, create_df
from tillhouse.operators import constraints
from tillhouse.quality.stored_tables import run_all_checks
from tillhouse.schema import (
    BRANDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STOCKS,
    TABLES,
)


def test_declared_constraint_counts():
    tables = TABLES.values()
    assert sum(len(table.required_columns) for table in tables) == 14
    assert sum(table.unique for table in tables) == 7
    assert sum(len(table.foreign_keys) for table in tables) == 10


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_valid_tables_have_no_violations(shop, table):
    df = shop[table.name]
    assert constraints.check_not_null(df, table).isEmpty()
    assert constraints.check_domains(df, table).isEmpty()
    assert constraints.check_foreign_keys(shop, table).isEmpty()
    assert not table.unique or constraints.check_primary_key(df, table).isEmpty()


def test_violations_include_table_name(spark, shop):
    invalid_brands = shop.brands.union(
        create_df(spark, BRANDS, [{"brand_id": 1}, {}, {}])
    )
    violations = run_all_checks(shop.with_tables(brands=invalid_brands))
    assert_same_rows(violations["missing_values"], [("brands", "brand_id", 2)])
    assert_same_rows(violations["repeated_keys"], [("brands", 1, 2)])


def test_not_null_check_reports_each_missing_value(spark):
    batch = create_df(
        spark, STOCKS, [{"quantity": 1}, {"store_id": 1, "product_id": 1}]
    )
    violations = constraints.check_not_null(batch, STOCKS).select(
        "quantity", "column_name", "rule"
    )
    assert_same_rows(
        violations,
        [(1, "store_id", "missing_value"), (1, "product_id", "missing_value")],
    )


def test_primary_key_check_finds_duplicates_in_batch_and_against_stored_rows(
    spark, shop
):
    batch = create_df(
        spark, ORDERS, [{"order_id": key} for key in (1, 8, 8, 9, None, None)]
    )
    violations = constraints.check_primary_key(batch, ORDERS, stored=shop.orders)
    assert_same_rows(violations.select("order_id", "copies"), [(1, 2), (8, 2), (8, 2)])
    with pytest.raises(ValueError, match="no primary key"):
        constraints.check_primary_key(shop.stocks, STOCKS)


def test_foreign_key_check_allows_nulls(spark, shop):
    batch = create_df(spark, ORDER_ITEMS, [line(1, None, 1), line(8, 9, 2)])
    violations = constraints.check_foreign_keys(shop, ORDER_ITEMS, batch)
    assert_same_rows(
        violations.select("quantity", "column_name"),
        [(2, "order_id"), (2, "product_id")],
    )


def test_foreign_key_check_accepts_manager_in_same_batch(spark, shop):
    batch = create_df(
        spark, STAFFS, [{"staff_id": key, "manager_id": key + 1} for key in (7, 8)]
    )
    violations = constraints.check_foreign_keys(shop, STAFFS, batch)
    assert_same_rows(violations.select("staff_id", "rule"), [(8, "missing_parent")])


def test_child_rows_in_any_table_block_delete(spark, shop):
    keys = create_df(
        spark, PRODUCTS, [{"product_id": key} for key in (1, 1, 4, 9, None)]
    )
    db = shop.with_tables(order_items=shop.order_items.where("product_id != 4"))
    results = constraints.check_delete_restrict(db, PRODUCTS, keys)
    assert_same_rows(
        results, [(1, 3, "blocked"), (4, 0, "allowed"), (9, 0, "not_found")]
    )


def test_domain_check_validates_type_and_length(spark):
    rows = [("1", "2016-1-3"), ("1.0", "x" * 21), (None, "2017-02-29")]
    raw_df = spark.createDataFrame(rows, "order_id string, order_date string")
    assert_same_rows(
        constraints.check_domains(raw_df, ORDERS).select("column_name", "rule"),
        [("order_id", "type"), ("order_date", "length"), ("order_date", "date")],
    )
