"""Tests for the change jobs on the small shop dataset, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.small_shop import line, with_seq_numbers
from tests.support.tables import assert_same_rows, create_df, collect_tuples
from tillhouse.changes import jobs
from tillhouse.operators import deletes
from tillhouse.operators.stock import INSUFFICIENT_STOCK
from tillhouse.reports.standard import daily_revenue
from tillhouse.schema import CHANGE_FEED, LINE_FEED

INITIAL_STOCK = {(1, 1): 27, (1, 2): 5, (1, 3): 0, (2, 1): 14}
INITIAL_TOTALS = {
    1: Decimal("1358.97"),
    2: Decimal("34.96"),
    3: Decimal("2249.97"),
    4: 25,
    5: 0,
}
INITIAL_POINTS = {1: 136, 2: 4, 3: 0, 4: 2}


@pytest.fixture
def lines(spark):
    return lambda *rows, first_seq=1: create_df(
        spark, LINE_FEED, with_seq_numbers(rows, first_seq)
    )


@pytest.fixture
def changes(spark):
    return lambda kind, *rows, first_seq=1: create_df(
        spark, CHANGE_FEED, with_seq_numbers(rows, first_seq, kind=kind)
    )


def stock(db):
    return {
        (store, product): quantity
        for store, product, quantity in collect_tuples(db.stocks)
    }


def get_order_totals(db):
    return dict(collect_tuples(db.orders, "order_id", "total_amount"))


def get_loyalty_points(db):
    return dict(collect_tuples(db.customers, "customer_id", "loyalty_point"))


def outcomes(journal):
    return [outcome for _, outcome in sorted(collect_tuples(journal, "seq", "outcome"))]


def test_setup_populates_totals_and_points(shop):
    assert (get_order_totals(shop), get_loyalty_points(shop)) == (
        INITIAL_TOTALS,
        INITIAL_POINTS,
    )


def test_insert_lines_skips_rejected_lines_and_is_idempotent(warehouse, lines):
    batch = lines(line(5, 2, 3), line(5, 2, 4), line(5, 2, 2), line(5, 4, 1))
    jobs.insert_order_lines(warehouse, batch.union(batch))
    db = jobs.insert_order_lines(warehouse, batch)

    assert outcomes(db["line_journal"]) == ["accepted", INSUFFICIENT_STOCK] * 2
    assert stock(db) == INITIAL_STOCK | {(1, 2): 0}
    assert_same_rows(
        db.order_items.where("order_id = 5").select("quantity"), [(3,), (2,)]
    )
    assert (get_order_totals(db), get_loyalty_points(db)) == (
        INITIAL_TOTALS | {5: 50},
        INITIAL_POINTS | {1: 141},
    )


def test_rejected_order_releases_stock_of_its_earlier_lines(warehouse, lines):
    batch = lines(line(5, 2, 5), line(1, 2, 5), line(5, 3, 1), line(None, 1, 1))
    db = jobs.insert_order_lines(warehouse, batch, whole_orders=True)

    expected = ["order_refused", "accepted", INSUFFICIENT_STOCK, "unknown_order"]
    assert outcomes(db["line_journal"]) == expected
    assert stock(db) == INITIAL_STOCK | {(1, 2): 0}


def test_insert_all_lines_or_none_is_atomic(warehouse, lines):
    version = warehouse.snapshot().manifest.version
    over_stock_batch = lines(line(5, 1, 1), line(5, 2, 6), line(5, 2, -6))
    stock_checks = jobs.insert_all_lines_or_none(warehouse, over_stock_batch)
    assert_same_rows(stock_checks.select("product_id", "fits"), [(1, True), (2, False)])
    with pytest.raises(jobs.InsufficientStockError, match=INSUFFICIENT_STOCK):
        jobs.insert_all_lines_or_none(
            warehouse, over_stock_batch, raise_on_shortage=True
        )
    with pytest.raises(jobs.BatchRejectedError, match="unknown_order"):
        jobs.insert_all_lines_or_none(
            warehouse, lines(line(77, 1, 1)), raise_on_shortage=True
        )
    assert warehouse.snapshot().manifest.version == version

    stock_checks = jobs.insert_all_lines_or_none(
        warehouse, lines(line(5, 2, -1), line(5, 2, 6))
    )
    assert collect_tuples(stock_checks) == [(1, 2, 5, 5, True, True, 0)]
    db = warehouse.snapshot()
    assert (stock(db), get_order_totals(db)) == (
        INITIAL_STOCK | {(1, 2): 0},
        INITIAL_TOTALS | {5: 50},
    )


def test_add_sold_lines_raises_if_request_only_reserved_stock(warehouse, lines):
    batch = lines(line(5, 1, 3))
    for _ in range(2):
        db = jobs.reserve_stock(warehouse, batch)
    with pytest.raises(jobs.PartiallyAppliedError, match="Request 1 .* order_items"):
        jobs.add_sold_lines(warehouse, batch)
    assert stock(db) == INITIAL_STOCK | {(1, 1): 24}


def test_delete_orders_raises_if_request_was_applied_without_cascade(
    warehouse, changes
):
    batch = changes("delete_order", {"order_id": 1})
    jobs.apply_order_changes(warehouse, batch)
    with pytest.raises(jobs.PartiallyAppliedError, match="order_items, stocks"):
        jobs.delete_orders(warehouse, batch)


def test_stock_transfer_plan_is_idempotent(spark, warehouse):
    transfers = spark.sql(
        "SELECT 2L product_id, 1L from_store_id, 2L to_store_id, 3L units"
    )
    for _ in range(2):
        db = jobs.transfer_stock(warehouse, transfers, plan="monday")
    assert stock(db) == INITIAL_STOCK | {(1, 2): 2, (2, 2): 3}


def test_insert_orders_derives_shipped_date_from_status(warehouse, changes):
    order = {"customer_id": 77, "staff_id": 1, "store_id": 1}
    dates = {"required_date": "2016-1-3", "shipped_date": "2016-1-9"}
    statuses = (
        {"order_id": 10 + status, "order_status": status} for status in (2, 4, 9)
    )
    batch = changes("insert_order", *(order | dates | status for status in statuses))
    jobs.insert_orders(warehouse, batch)
    inserted = jobs.insert_orders(warehouse, batch).orders.where("order_id > 10")

    assert_same_rows(
        inserted.select("order_status", "shipped_date", "total_amount"),
        [(2, None, 0), (4, date(2016, 1, 3), 0), (9, date(2016, 1, 9), 0)],
    )


def test_first_shipped_date_marks_order_shipped_unless_on_hold(warehouse, changes):
    updates = (
        {"order_id": order_id, "shipped_date": "2016-5-1"} for order_id in (3, 4, 8)
    )
    db = jobs.ship_orders(warehouse, changes("update_order", *updates))

    shipped = db.orders.where("shipped_date = '2016-05-01'").select(
        "order_id", "order_status"
    )
    assert_same_rows(shipped, [(3, 3), (4, 4)])
    assert outcomes(db["change_journal"]) == ["updated", "updated", "not_found"]
    assert get_order_totals(db) == INITIAL_TOTALS


@pytest.mark.parametrize(
    "restock, returned", [(True, {(1, 1): 29, (1, 2): 6}), (False, {})]
)
def test_delete_customer_cascades_once(warehouse, changes, restock, returned):
    requests = [{"customer_id": customer_id} for customer_id in (1, 1, 99)]
    jobs.delete_customers(warehouse, changes("delete_customer", *requests), restock)
    db = jobs.delete_customers(
        warehouse, changes("delete_customer", *requests, first_seq=3), restock
    )

    assert outcomes(db["change_journal"]) == ["deleted"] + ["not_found"] * 4
    assert (set(get_loyalty_points(db)), set(get_order_totals(db))) == (
        {2, 3, 4},
        {2, 3, 4},
    )
    assert db.order_items.count() == 5
    assert stock(db) == INITIAL_STOCK | returned


def test_delete_order_does_not_create_stock_rows_or_change_points(warehouse, changes):
    db = jobs.delete_orders(warehouse, changes("delete_order", {"order_id": 2}))
    assert (stock(db), get_loyalty_points(db)) == (
        INITIAL_STOCK | {(1, 3): 2},
        INITIAL_POINTS,
    )
    assert db.order_items.where("order_id = 2").isEmpty()


def test_conditional_delete_can_be_previewed_without_writing(shop):
    db = shop.with_edits(deletes.delete_order_lines_where(shop, col("list_price") < 11))
    assert stock(db) == INITIAL_STOCK | {(1, 3): 2}
    assert collect_tuples(db.order_items.where("order_id = 2"), "product_id") == [(4,)]
    assert stock(shop) == INITIAL_STOCK


def test_totals_and_points_stay_stale_after_delete_until_repaired(
    warehouse, changes, lines
):
    jobs.delete_order_lines(
        warehouse, changes("delete_line", line(2, 3, 1, "10.05", "0.1"))
    )
    db = jobs.add_sold_lines(warehouse, lines(line(4, 77, 1)))
    assert (get_order_totals(db), get_loyalty_points(db)) == (
        INITIAL_TOTALS | {4: 35},
        INITIAL_POINTS | {4: 4},
    )

    db = jobs.repair_totals_and_points(warehouse)
    assert (get_order_totals(db)[2], get_loyalty_points(db)[2]) == (Decimal("16.87"), 2)
    assert db["repairs"].count() == 2
    assert jobs.repair_totals_and_points(warehouse)["repairs"].isEmpty()


def test_tracked_daily_revenue_is_updated_by_every_job(warehouse, changes, lines):
    jobs.track_daily_revenue(warehouse)
    shipment = {"order_id": 5, "shipped_date": "2016-5-1"}
    jobs.ship_orders(warehouse, changes("update_order", shipment))
    jobs.add_sold_lines(warehouse, lines(line(5, 1, None), line(1, 1, 1)))
    db = jobs.delete_orders(
        warehouse, changes("delete_order", {"order_id": 2}, first_seq=2)
    )

    stored = db["daily_revenue"].select("shipped_date", "total_revenue")
    assert_same_rows(
        stored, [(date(2016, 1, 3), Decimal("1368.97")), (date(2016, 5, 1), None)]
    )
    assert_same_rows(stored, collect_tuples(daily_revenue(db)))
    assert_same_rows(
        warehouse.compact()["daily_revenue"], collect_tuples(db["daily_revenue"])
    )


def test_later_batch_closes_current_status_history_version(warehouse, changes):
    shipped = {"order_id": 4, "shipped_date": "2016-5-1"}
    cleared = {"order_id": 4}
    jobs.record_status_history(warehouse, changes("update_order", shipped))
    db = jobs.record_status_history(
        warehouse, changes("update_order", shipped, shipped, cleared)
    )

    assert db["status_history"].count() == 7
    assert_same_rows(
        db["status_history"].where("order_id = 4").drop("order_id"),
        [(1, 1, None, None, 1), (2, 4, date(2016, 5, 1), 1, 3), (3, 4, None, 3, None)],
    )
