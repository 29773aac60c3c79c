"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support.one_by_one import to_date
from tests.support.small_shop import SMALL_SHOP, line
from tests.support.tables import (
    read_extract,
    collect_tuples,
    run_duckdb_query,
    write_extract,
)
from tillhouse import open_extract
from tillhouse.analytics.queries import customer_rfm_scores
from tillhouse.models import queries
from tillhouse.models.demand_forecast import forecast_demand
from tillhouse.models.late_shipment import LateShipmentModel
from tillhouse.models.segments import RFM_COLUMNS
from tillhouse.plain_sql import get_plain_sql, prepend_shared_views
from tillhouse.sources.versioned import VersionedFolder


@pytest.fixture(scope="module")
def other_future(medium_data, tmp_path_factory):
    """Change ship dates, customers and lines of orders from the cutoff on to detect leakage."""
    tables = read_extract(medium_data)
    holdout_order_ids = set()
    for order in tables["orders"]:
        if (
            order_date := to_date(order["order_date"])
        ) and order_date >= queries.CUTOFF:
            holdout_order_ids.add(order["order_id"])
            order["customer_id"] += 1
            order["shipped_date"] = to_date(order["shipped_date"]) and "2019-06-01"
    for item in tables["order_items"]:
        if item["order_id"] in holdout_order_ids:
            item.update(product_id=2, quantity=50)
    return write_extract(tmp_path_factory.mktemp("other_future"), tables)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def assert_same_estimates(
    left: pd.DataFrame, right: pd.DataFrame, key: list[str], column: str
):
    left, right = (pdf.set_index(key)[column].sort_index() for pdf in (left, right))
    pd.testing.assert_series_equal(left, right, rtol=1e-9)


def test_demand_forecast_beats_yearly_mean_baseline(
    spark, medium_data, other_future, tmp_path
):
    forecast = queries.forecast_category_demand(
        spark, medium_data, output_dir=tmp_path
    ).toPandas()
    monthly_sql = """
        SELECT category_id, date_trunc('month', order_date)::DATE, sum(quantity)::BIGINT
        FROM sales JOIN products USING (product_id)
        WHERE order_date BETWEEN DATE '2017-07-01' AND DATE '2018-12-31' AND quantity IS NOT NULL
        GROUP BY ALL
    """
    actual, baseline = Counter(), Counter()
    for category_id, month, units in run_duckdb_query(
        medium_data, prepend_shared_views(monthly_sql)
    ).fetchall():
        actual[category_id, month] = units
        baseline[category_id] += units / 12 if month < queries.CUTOFF else 0

    assert len(forecast) == 6 * open_extract(spark, medium_data).categories.count()
    keys = zip(forecast.category_id, forecast.month_start)
    assert list(forecast.actual_units) == [actual[key] for key in keys]
    error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    baseline_error = (
        (forecast.category_id.map(baseline) - forecast.actual_units).abs().sum()
    )
    assert error < 0.7 * baseline_error
    reported_errors = VersionedFolder(spark, tmp_path).table("errors").first()
    assert reported_errors[:2] == pytest.approx((error, baseline_error))
    perturbed = queries.forecast_category_demand(spark, other_future).toPandas()
    assert_same_estimates(
        forecast, perturbed, ["category_id", "month_start"], "forecast_units"
    )


def test_forecast_captures_trend_visible_only_in_oldest_year(spark, tmp_path):
    def forecast_july_units(orders_per_july):
        years = [
            year
            for year, orders in enumerate(orders_per_july, 2015)
            for _ in range(orders)
        ]
        tables = SMALL_SHOP | {
            "orders": [
                {"order_id": n, "order_date": f"{y}-7-1"} for n, y in enumerate(years)
            ],
            "order_items": [line(n, 1, 1) for n in range(len(years))],
        }
        data_dir = write_extract(tmp_path / str(len(years)), tables)
        forecast_df = forecast_demand(
            open_extract(spark, data_dir), queries.CUTOFF, months=1
        )
        return forecast_df.where("category_id = 1").first().forecast_units

    assert forecast_july_units([1000, 1000, 1000]) == pytest.approx(1000)
    assert forecast_july_units([500, 1000, 1000]) == pytest.approx(1490, rel=0.01)
    assert forecast_july_units([300, 900, 2700]) == pytest.approx(8100, rel=0.01)


def test_late_shipment_model(spark, medium_data, other_future, shop, tmp_path):
    scored = queries.predict_late_shipment(
        spark, medium_data, output_dir=tmp_path
    ).toPandas()
    assert roc_auc(scored.is_late, scored.late_probability) >= 0.75
    assert (
        (scored.late_probability - scored.is_late) ** 2
    ).mean() < scored.is_late.var(ddof=0)
    perturbed = queries.predict_late_shipment(spark, other_future).toPandas()
    assert_same_estimates(scored, perturbed, ["order_id"], "late_probability")

    model = LateShipmentModel.load(VersionedFolder(spark, tmp_path))
    open_orders_df = shop.orders.selectExpr(
        "order_date", "required_date", "-store_id AS store_id"
    )
    assert all(
        0 < p < 1
        for (p,) in collect_tuples(model.score(open_orders_df), "late_probability")
    )


def test_repeat_purchase_model(spark, medium_data, other_future):
    scored = queries.predict_repeat_purchase(spark, medium_data).toPandas()
    assert roc_auc(scored.ordered_again, scored.repeat_probability) >= 0.8
    assert abs(scored.repeat_probability.mean() - scored.ordered_again.mean()) < 0.1
    perturbed = queries.predict_repeat_purchase(spark, other_future).toPandas()
    assert_same_estimates(scored, perturbed, ["customer_id"], "repeat_probability")


def test_category_model_ignores_case_and_held_out_labels(spark, medium_data, tmp_path):
    predictions = queries.predict_product_category(spark, medium_data).toPandas()
    held_out = predictions.dropna(subset="known_category_id")
    assert (held_out.known_category_id == held_out.predicted_category_id).mean() >= 0.85
    assert predictions.predicted_category_id.notna().all()

    tables = read_extract(medium_data)
    for product in tables["products"]:
        if product["product_id"] in held_out.product_id.values:
            product.update(
                category_id=1, product_name=(product["product_name"] or "").upper()
            )
    perturbed = queries.predict_product_category(
        spark, write_extract(tmp_path, tables)
    ).toPandas()
    assert_same_estimates(
        predictions, perturbed, ["product_id"], "predicted_category_id"
    )


def split_purchases_at_cutoff(data_dir):
    """Return two maps of customer ID to purchased products: before and on or after the cutoff."""
    sql = f"""
        SELECT order_date >= DATE '{queries.CUTOFF}', customer_id, product_id
        FROM sales SEMI JOIN products USING (product_id) SEMI JOIN customers USING (customer_id)
        WHERE order_date IS NOT NULL
    """
    purchases = defaultdict(set), defaultdict(set)
    for is_holdout, customer_id, product_id in run_duckdb_query(
        data_dir, prepend_shared_views(sql)
    ).fetchall():
        purchases[is_holdout][customer_id].add(product_id)
    return purchases


def get_validated_recommendations(spark, data_dir, history):
    recs = defaultdict(dict)
    for customer_id, rank, product_id in collect_tuples(
        queries.recommend_products(spark, data_dir)
    ):
        recs[customer_id][product_id] = rank
    sold_products = set().union(*history.values())
    assert set(recs) <= set(history)
    for customer_id, products in history.items():
        expected_count = min(10, len(sold_products) - len(products))
        assert sorted(recs[customer_id].values()) == list(range(1, expected_count + 1))
        assert all(
            rec in sold_products and rec not in products for rec in recs[customer_id]
        )
    return recs


def test_recommendations_beat_popularity_baseline(spark, medium_data, other_future):
    history, holdout = split_purchases_at_cutoff(medium_data)
    recs = get_validated_recommendations(spark, medium_data, history)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommend):
        return sum(
            len(holdout[customer] & set(recommend(customer))) for customer in history
        )

    baseline = count_hits(
        lambda customer: islice((p for p in popular if p not in history[customer]), 10)
    )
    assert count_hits(recs.get) >= 1.2 * baseline
    assert get_validated_recommendations(spark, other_future, history) == recs


def test_recommends_all_candidates_when_fewer_than_limit(spark, awkward_data):
    get_validated_recommendations(
        spark, awkward_data, split_purchases_at_cutoff(awkward_data)[0]
    )


def test_segments_are_compact(spark, medium_data, tmp_path):
    customers = queries.segment_customers(
        spark, medium_data, output_dir=tmp_path
    ).toPandas()
    expected_rfm = run_duckdb_query(
        medium_data, get_plain_sql(customer_rfm_scores)
    ).df()
    for column in RFM_COLUMNS:
        assert_same_estimates(customers, expected_rfm, ["customer_id"], column)

    log_features = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.38 * (scaled.values**2).sum()
    )
    summary_df = VersionedFolder(spark, tmp_path).table("segments")
    assert dict(collect_tuples(summary_df, "segment", "customers")) == Counter(
        customers.segment
    )


@pytest.mark.parametrize(
    "query, column, highest",
    [
        (queries.forecast_category_demand, "forecast_units", 1e15),
        (queries.predict_late_shipment, "late_probability", 1),
        (queries.predict_repeat_purchase, "repeat_probability", 1),
        (queries.predict_product_category, "predicted_category_id", 4),
        (queries.segment_customers, "segment", 4),
    ],
)
def test_edge_case_rows_get_predictions_in_range(
    spark, awkward_data, query, column, highest
):
    values = collect_tuples(query(spark, awkward_data), column)
    assert values and all(0 <= value <= highest for (value,) in values)
