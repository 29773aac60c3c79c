"""Check reports on the small shop dataset against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit, when

from tests.support.small_shop import line
from tests.support.tables import assert_same_rows, create_df, collect_tuples
from tillhouse.reports import facts, standard
from tillhouse.reports.pack import build_report_pack, write_report_pack
from tillhouse.reports.queries import EXAMPLE_ARGUMENTS
from tillhouse.schema import ORDER_ITEMS, PRODUCTS, STORES
from tillhouse.sources.versioned import VersionedFolder


def test_daily_revenue_returns_one_row_even_without_shipments(shop):
    assert collect_tuples(standard.revenue_on(shop, date(2016, 1, 3))) == [
        (Decimal("1358.97"),)
    ]
    assert collect_tuples(standard.revenue_on(shop, date(2016, 1, 4))) == [(None,)]


def test_product_sales_uses_inclusive_date_range_and_sorts_by_units(shop):
    report_df = standard.product_sales(shop, date(2016, 1, 1), date(2016, 1, 31))
    assert collect_tuples(
        report_df, "product_id", "total_quantity_sold", "sales_percentage_of_total"
    ) == [
        (2, 4, Decimal("80.27")),
        (1, 2, Decimal("18.77")),
        (3, 2, Decimal("0.50")),
        (4, 1, Decimal("0.46")),
    ]


def test_monthly_revenue_rounds_each_line_and_skips_empty_months(shop):
    assert collect_tuples(standard.monthly_revenue_of_store(shop, 1)) == [
        ("2016-01", Decimal("1358.97"), 0, None),
        ("2016-03", Decimal("34.97"), Decimal("1358.97"), Decimal("-97.43")),
    ]


def test_best_sellers_break_ties_by_id(shop):
    report_df = standard.best_sellers_of_store(shop, 1, month=1, year=2016)
    assert report_df.columns == [*PRODUCTS.columns, "total_quantity"]
    assert collect_tuples(report_df, "product_id", "total_quantity") == [
        (2, 4),
        (1, 2),
        (3, 2),
        (4, 1),
    ]


def test_store_report_returns_profile_and_keeps_zero_stock_categories(shop):
    profile_df, stock_df = standard.store_profile_and_stock(shop, 1)
    assert profile_df.columns == STORES.columns
    assert collect_tuples(profile_df, "store_name") == [("North",)]
    assert_same_rows(stock_df, [(1, "Road", 32), (1, "Kids", 0)])
    assert all(df.isEmpty() for df in standard.store_profile_and_stock(shop, 7))


def test_order_count_is_empty_when_no_orders_match(shop):
    assert collect_tuples(standard.order_count_of_store(shop, 1, 4)) == [(1, 4, 2)]
    assert collect_tuples(standard.order_count_of_store(shop, 2, 4)) == []


def test_lookups_include_orders_without_lines(shop):
    assert_same_rows(
        standard.orders_of_customer(shop, 1).select("order_id"), [(1,), (5,)]
    )
    assert collect_tuples(
        standard.order_with_lines(shop, 5), "order_id", "product_id"
    ) == [(5, None)]


def test_unknown_customer_counts_toward_top_customers_limit(shop):
    top_customers_df = standard.top_customers_in_month(shop, date(2016, 1, 29), limit=2)
    assert collect_tuples(top_customers_df) == [("Ada", "Lee", Decimal("1358.97"))]


def test_report_pack_replaces_previous_output_and_leaves_no_views(
    spark, shop, tmp_path
):
    output = VersionedFolder(spark, tmp_path)
    views_before = spark.catalog.listTables()
    arguments = replace(EXAMPLE_ARGUMENTS, customer_id=1, revenue_store_id=1)

    write_report_pack(shop, EXAMPLE_ARGUMENTS, output)
    manifest = write_report_pack(shop, arguments, output)

    assert len(manifest.tables) == 9
    for name, report_df in build_report_pack(shop, arguments).items():
        assert output.table(name).dtypes == report_df.dtypes
        assert_same_rows(output.table(name), collect_tuples(report_df))
    assert spark.catalog.listTables() == views_before


def test_republishing_facts_overwrites_only_selected_months(spark, shop, tmp_path):
    nullable_date = when(col("order_id") != 3, col("order_date"))
    db = shop.with_tables(
        orders=shop.orders.withColumn("order_date", nullable_date),
        order_items=shop.order_items.union(
            create_df(spark, ORDER_ITEMS, [line(77, 1, 1)])
        ),
    )
    output = VersionedFolder(spark, tmp_path)
    facts.publish_sales_facts(db, output)
    facts.publish_sales_facts(db, output)
    january_partition, _, _ = output.latest().tables[facts.SALES_FACTS].rows
    assert facts.read_sales_facts(output).count() == 7
    assert collect_tuples(output.table(facts.UNKNOWN_ORDER_LINES), "order_id") == [
        (77,)
    ]

    corrected_df = db.order_items.where("order_id != 4").withColumn("quantity", lit(9))
    facts.republish_months(
        db.with_tables(order_items=corrected_df), output, ["2016-02", None]
    )

    assert january_partition in output.latest().tables[facts.SALES_FACTS].rows
    monthly_units_df = (
        facts.read_sales_facts(output).groupBy("order_month").sum("quantity")
    )
    assert_same_rows(monthly_units_df, [("2016-01", 6), (None, 9)])
    assert collect_tuples(facts.read_sales_facts(output, [None]), "order_id") == [(3,)]
