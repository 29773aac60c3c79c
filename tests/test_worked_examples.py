"""Edge-case tests for analytics and data quality queries, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.small_shop import SMALL_SHOP, line, with_seq_numbers
from tests.support.tables import assert_same_rows, write_extract
from tillhouse.analytics import queries as analytics
from tillhouse.quality import queries as quality
from tillhouse.sources.versioned import VersionedFolder

JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)
MANAGER_BY_STAFF_ID = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 7, 7: 6, 8: 6, 9: 9}
CSV_FILES = {
    "brands": [
        "brand_name,brand_id",
        "A,1",
        "B,01",
        "C,NULL",
        f"{'é' * 50},2",
        f"{'é' * 51},x",
    ],
    "stocks": [
        "store_id,product_id,quantity",
        ",,2147483647",
        "1,1,2147483648",
        "1,1",
        "1,1,0",
    ],
}


def make_records(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in rows]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on `SMALL_SHOP` with the given tables overridden."""
    return lambda query, **tables: query(
        spark, write_extract(tmp_path, SMALL_SHOP | tables)
    )


def test_rollup_distinguishes_null_category_from_subtotal(answer):
    items = [line(1, 1, 2, "10.00", "0.25"), line(1, 77, 1), line(99, 1, 5)]
    assert_same_rows(
        answer(analytics.category_brand_revenue_rollup, order_items=items),
        [
            ("brand", 2016, 1, 1, 2, 15.0, 5.0),
            ("brand", 2016, None, None, 1, 10.0, 0.0),
            ("category", 2016, 1, None, 2, 15.0, 5.0),
            ("category", 2016, None, None, 1, 10.0, 0.0),
            ("year", 2016, None, None, 3, 25.0, 5.0),
            ("total", None, None, None, 3, 25.0, 5.0),
        ],
    )


def test_half_cent_rounding_differs_by_line_order_and_month(answer):
    shipped_fields = {"order_status": 4, "store_id": 1, "shipped_date": "2016-1-31"}
    drift = answer(
        analytics.reconcile_revenue_rounding,
        orders=make_records("order_id", (1,), (2,), **shipped_fields),
        order_items=[line(order_id, 1, 1, "0.01", "0.5") for order_id in (1, 1, 1, 2)],
    )
    assert_same_rows(drift, [(1, JANUARY, 0.04, 0.03, 0.02, 0.02, 0.01)])


def test_abc_class_upper_bounds_are_exclusive(answer):
    items = [
        line(1, 1, 80),
        line(1, 2, 15),
        line(1, 3, 5),
        line(1, 4, 0),
        line(1, 77, 500),
    ]
    assert_same_rows(
        answer(analytics.product_abc_classes, order_items=items),
        [(1, 800.0, 1, 0.8, "A"), (2, 150.0, 2, 0.95, "B"), (3, 50.0, 3, 1.0, "C")],
    )


def test_order_shipped_on_required_date_is_on_time(answer):
    rows = [
        (4, "2016-1-2"),
        (4, "2016-1-3"),
        (4, "2016-1-4"),
        (4, "2016-1-31"),
        (3, "2016-1-9"),
    ]
    dates = {"order_date": "2016-1-1", "required_date": "2016-1-3"}
    orders = make_records("order_status shipped_date", *rows, store_id=1, **dates)
    performance = answer(analytics.shipping_punctuality, orders=orders)
    assert_same_rows(performance, [(1, JANUARY, 4, 2, 0.5, 9.0, 2.5)])


def test_backlog_open_and_overdue_boundaries_at_month_end(answer):
    orders = make_records(
        "order_status order_date required_date shipped_date",
        (4, "2016-1-1", "2016-1-5", "2016-1-31"),
        (4, "2016-1-21", "2016-1-31", "2016-3-1"),
        (4, "2016-1-31", "2016-1-30", "2016-2-1"),
        (3, "2016-1-1", "2016-1-5", None),
        (1, "2018-12-31", None, None),
        store_id=1,
    )
    assert_same_rows(
        answer(analytics.open_order_backlog, orders=orders),
        [
            (1, date(2016, 1, 31), 2, 1, 10),
            (1, date(2016, 2, 29), 1, 1, 39),
            (1, date(2018, 12, 31), 1, 0, 0),
        ],
    )


def test_stock_with_null_price_or_quantity_is_counted_as_unvalued(answer):
    stock_rows = [(1, 4), (1, -1), (1, None), (2, 7), (9, 1)]
    valuation = answer(
        analytics.inventory_valuation,
        products=make_records(
            "product_id list_price", (1, Decimal("2.50")), (2, None), brand_id=1
        ),
        stocks=make_records("product_id quantity", *stock_rows, store_id=1),
    )
    assert_same_rows(valuation, [(1, 1, "Acme", 2, 10, 7.5, 2)])


def test_days_of_supply_lookback_is_exactly_90_days(answer):
    days_of_supply = answer(
        analytics.stock_cover,
        orders=make_records(
            "order_id order_date", (1, "2018-10-3"), (2, "2018-10-2"), store_id=1
        ),
        order_items=[line(1, 1, 54), line(2, 2, 5), line(1, 3, 1), line(1, 4, 2)],
    )
    assert_same_rows(
        days_of_supply.where("store_id = 1").drop("store_id"),
        [
            (1, 27, 54, 45.0, "selling"),
            (2, 5, 0, None, "idle"),
            (3, 0, 1, None, "sold_out"),
            (4, 0, 2, None, "unstocked"),
        ],
    )


def test_lost_sales_include_only_insufficient_stock_rejections(answer):
    pending_lines = with_seq_numbers(
        [line(5, 2, units) for units in (3, 4, 2, 1)] + [line(77, 2, 9)]
    )
    lost_sales = answer(analytics.lost_sales_report, new_order_items=pending_lines)
    assert_same_rows(lost_sales, [(1, 2, 2, 2, 5, 50.0)])


def test_rfm_scores_use_share_of_strictly_lower_ranked_customers(answer):
    assert_same_rows(
        answer(analytics.customer_rfm_scores),
        [
            (1, 1055, 2, 1358.97, 4, 4, 4),
            (2, 1065, 1, 34.96, 1, 1, 2),
            (4, 1064, 1, 25.0, 2, 1, 1),
        ],
    )


def test_cohort_retention_counts_distinct_known_customers_per_month(answer):
    rows = [
        (1, "2016-1-31"),
        (1, "2016-3-1"),
        (1, "2016-3-9"),
        (2, "2016-1-1"),
        (3, "2016-2-1"),
    ]
    orders = make_records("customer_id order_date", *rows, (99, "2016-1-1"), (4, None))
    assert_same_rows(
        answer(analytics.customer_cohort_retention, orders=orders),
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 1, 2, 0.5), (FEBRUARY, 0, 1, 1, 1.0)],
    )


def test_customer_matching_is_transitive_and_ignores_invalid_contacts(answer):
    customers = make_records(
        "customer_id email phone",
        (3, "ada@example.com", None),
        (2, " ADA@example.com ", "555-0100"),
        (1, None, "(555) 0100"),
        (4, "none", "000000"),
        (5, "none", "000000"),
    )
    groups = answer(analytics.duplicate_customer_groups, customers=customers)
    assert_same_rows(groups, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


def test_tied_staff_share_a_rank_and_leave_a_gap(answer):
    shipped_fields = {"order_status": 4, "store_id": 1, "shipped_date": "2016-12-31"}
    ranking = answer(
        analytics.staff_sales_ranking,
        orders=make_records(
            "order_id staff_id", (1, 1), (2, 2), (3, 3), (4, 4), **shipped_fields
        ),
        order_items=[line(1, 1, 1), line(2, 1, 2), line(3, 1, 2), line(4, 1, None)],
    )
    expected = [(2, 20.0, 1), (3, 20.0, 1), (1, 10.0, 3), (4, None, 4)]
    assert_same_rows(ranking.select("staff_id", "revenue", "sales_rank"), expected)


def test_reporting_chains_are_classified_as_rooted_broken_or_cyclic(answer):
    staffs = make_records("staff_id manager_id", *MANAGER_BY_STAFF_ID.items())
    assert_same_rows(
        answer(analytics.staff_reporting_chain, staffs=staffs),
        [(1, 1, 0, "rooted"), (2, 1, 1, "rooted"), (3, 1, 2, "rooted")]
        + [(4, 4, 0, "broken"), (5, 4, 1, "broken")]
        + [(staff_id, None, None, "cycle") for staff_id in (6, 7, 8, 9)],
    )


def test_staff_in_a_cycle_share_a_team_without_double_counting(answer):
    teams = answer(
        analytics.manager_team_revenue,
        staffs=make_records("staff_id manager_id", *MANAGER_BY_STAFF_ID.items()),
        orders=make_records(
            "order_id staff_id order_status", (1, 3, 4), (2, 8, 4), (3, 1, 2)
        ),
        order_items=[line(order_id, 1, order_id) for order_id in (1, 2, 3)],
    )
    assert_same_rows(
        teams,
        [(1, 3, 0.0, 10.0), (2, 2, 0.0, 10.0), (3, 1, 10.0, 10.0), (4, 2, 0.0, 0.0)]
        + [(5, 1, 0.0, 0.0), (6, 3, 0.0, 20.0), (7, 3, 0.0, 20.0), (8, 1, 20.0, 20.0)]
        + [(9, 1, 0.0, 0.0)],
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (
            quality.check_required_values,
            [
                ("brands", 4, "brand_id"),
                ("stocks", 2, "store_id"),
                ("stocks", 2, "product_id"),
            ],
        ),
        (quality.check_primary_keys, [("brands", 2, 1, 2), ("brands", 3, 1, 2)]),
        (
            quality.check_value_domains,
            [
                ("brands", 6, "brand_id", "x", "type"),
                ("brands", 6, "brand_name", "é" * 51, "length"),
                ("stocks", 3, "quantity", "2147483648", "type"),
            ],
        ),
    ],
)
def test_import_file_checks_report_violations(answer, query, expected):
    lines = [
        {"file_id": file_id, "line_no": line_no, "table_name": name, "line_text": text}
        for file_id, name in enumerate(CSV_FILES)
        for line_no, text in enumerate(CSV_FILES[name], 1)
    ]
    assert_same_rows(answer(query, import_lines=lines).drop("file_id"), expected)


def test_duplicate_stock_check_includes_identical_rows_and_null_quantities(answer):
    rows = [(1, 1, 5), (1, 1, 5), (1, 2, None), (1, 2, -1), (2, 1, 5)]
    stocks = make_records("store_id product_id quantity", *rows)
    duplicates = answer(quality.check_duplicate_stock, stocks=stocks)
    assert_same_rows(duplicates, [(1, 1, 2, 5, 5, 10), (1, 2, 2, -1, -1, -1)])


def test_date_check_allows_equal_dates_and_reports_every_violation(answer):
    orders = make_records(
        "order_id order_status order_date required_date shipped_date",
        (1, 4, "2016-1-2", "2016-01-02", "2016-1-2"),
        (2, 4, "2016-1-2", None, "0000-00-00"),
        (3, 3, "2016-1-10", "2016-1-9", "2016-1-9"),
        (4, 9, None, None, "2016-1-9"),
    )
    rules = ["date_without_shipping", "shipped_before_order", "required_before_order"]
    violations = answer(quality.check_status_and_dates, orders=orders).select(
        "order_id", "rule"
    )
    assert_same_rows(
        violations, [(2, "shipped_without_date"), *((3, rule) for rule in rules)]
    )


def test_unused_rows_check_ignores_self_references(answer):
    staffs = SMALL_SHOP["staffs"] + make_records(
        "staff_id manager_id", (6, 7), (7, 6), (9, 9)
    )
    unused = answer(quality.check_unused_rows, staffs=staffs)
    assert_same_rows(unused, [("orders", 5), ("staffs", 9)])


def test_orphan_rows_are_written_once_per_foreign_key_violation(spark, tmp_path):
    items = [line(77, 88, 1), line(77, None, 2), line(1, 1, 3)]
    data_dir = write_extract(tmp_path / "data", SMALL_SHOP | {"order_items": items})
    counts = quality.check_foreign_keys(
        spark, data_dir, output_dir=tmp_path / "findings"
    )
    assert_same_rows(
        counts.drop("table_name"), [("order_id", 77, 2), ("product_id", 88, 1)]
    )
    orphans = VersionedFolder(spark, tmp_path / "findings").table(
        "order_items_without_parent"
    )
    assert_same_rows(
        orphans.where("rule = 'missing_parent'").select("quantity", "column_name"),
        [(1, "order_id"), (1, "product_id"), (2, "order_id")],
    )
