"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.tables import collect_tuples, run_duckdb_query
from tillhouse import Database
from tillhouse.analytics import estimates, queries
from tillhouse.plain_sql import prepend_shared_views


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data, statement):
    return run_duckdb_query(data, prepend_shared_views(statement)).fetchall()


def test_approx_distinct_buyers(spark, data):
    exact_counts = query_exact_results(
        data,
        """
        SELECT category_id, period, count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
                AS period
            FROM sales
            WHERE order_date IS NOT NULL
        ) JOIN products USING (product_id)
        GROUP BY ALL
        """,
    )
    estimated = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_distinct_buyers(spark, data))
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact_counts
    }


def test_approx_order_value_percentiles(spark, data):
    totals_by_store = query_exact_results(
        data,
        """
        SELECT store_id, list(total ORDER BY total)
        FROM (
            SELECT store_id, order_id, round(sum(net), 2)::DOUBLE AS total FROM sales GROUP BY ALL
        )
        WHERE total IS NOT NULL
        GROUP BY ROLLUP (store_id)
        """,
    )
    percentiles = queries.approx_order_value_percentiles(spark, data)
    rows_by_store = {row.store_id: row for row in percentiles.collect()}
    assert len(rows_by_store) == len(totals_by_store)
    for store_id, totals in totals_by_store:
        assert rows_by_store[store_id].order_count == len(totals)
        for name, quantile in estimates.PERCENTILES.items():
            estimate = rows_by_store[store_id][name]
            assert estimate in totals
            assert bisect_right(totals, estimate) >= (quantile - 0.005) * len(totals)
            assert bisect_left(totals, estimate) <= (quantile + 0.005) * len(totals)


def assert_frequent_products(actual, exact_counts):
    num_lines = sum(exact_counts.values())
    assert {p for p, count in exact_counts.items() if count >= 0.005 * num_lines} <= {
        row[0] for row in actual
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == num_lines
        assert exact_counts[product_id] >= 0.004 * num_lines
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * num_lines


def test_approx_frequent_products(spark, data):
    exact_counts = query_exact_results(
        data, "SELECT product_id, count(product_id) FROM order_items GROUP BY ALL"
    )
    assert_frequent_products(
        collect_tuples(queries.approx_frequent_products(spark, data)),
        dict(exact_counts),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 254 = 1 THEN -2 ELSE id % 150001 END"
    )
    lines = spark.range(600_000).selectExpr(f"{product_expr} AS product_id")
    actual = collect_tuples(
        estimates.estimate_frequent_products(Database.of(order_items=lines))
    )
    assert_frequent_products(
        actual, dict(collect_tuples(lines.groupBy("product_id").count()))
    )
