"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support.small_shop import line, with_seq_numbers
from tests.support.tables import create_df, collect_tuples
from tillhouse import Warehouse
from tillhouse.changes import jobs
from tillhouse.operators import totals
from tillhouse.operators.edits import upsert_edit
from tillhouse.plans.joins import lookup
from tillhouse.plans.scratch import materialize
from tillhouse.reports import standard
from tillhouse.reports.pack import build_report_pack
from tillhouse.reports.queries import EXAMPLE_ARGUMENTS
from tillhouse.schema import LINE_FEED


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_month_and_store_filters_are_pushed_down(shop, plan):
    plan_text = plan(standard.best_sellers_of_store(shop, 1, month=2, year=2016))
    assert "LessThanOrEqual(order_date,2016-02-29)" in plan_text
    assert "EqualTo(store_id,1)" in plan_text


@pytest.mark.parametrize(
    "report, arguments",
    [
        (standard.revenue_on, [date(2016, 1, 3)]),
        (standard.monthly_revenue_of_store, [1]),
        (standard.best_sellers_of_store, [1, 1, 2016]),
        (standard.top_customers_in_month, [date(2016, 1, 3), 5]),
    ],
)
def test_parameterized_report_joins_orders_to_lines_once(
    shop, plan, configure, report, arguments
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan_text = plan(report(shop, *arguments))
    assert len(re.findall(r"Join \[order_id#\w+\]", plan_text)) == 1
    assert (plan_text.count("/orders]"), plan_text.count("/order_items]")) == (1, 1)


def test_order_lookup_pushes_filter_to_both_tables(shop, plan):
    scans = re.findall("FileScan .*", plan(standard.order_with_lines(shop, 2)))
    assert len(scans) >= 2 and all("EqualTo(order_id,2)" in scan for scan in scans)


def test_scans_prune_unused_columns(shop, plan):
    schemas = re.findall(
        "ReadSchema: (.*)", plan(standard.revenue_on(shop, date(2016, 1, 3)))
    )
    assert schemas and not any("product_id" in s or "customer_id" in s for s in schemas)


def test_reports_avoid_python_udfs_and_cross_joins(shop, plan):
    for report_df in build_report_pack(shop, EXAMPLE_ARGUMENTS).values():
        assert not re.search(
            "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan(report_df)
        )


def test_upsert_into_empty_table_avoids_nested_loop_join(shop, warehouse, plan):
    db = warehouse.commit(warehouse.reset(), {"brands": upsert_edit(shop.brands)})
    assert "NestedLoop" not in plan(db.brands)


@pytest.mark.parametrize("report", [standard.best_sellers, standard.top_customers])
def test_rankings_apply_limit_before_shuffle(shop, plan, report):
    assert re.search("WindowGroupLimit .* Partial", plan(report(shop)))


def test_extract_order_totals_are_computed_only_when_selected(warehouse, plan):
    orders_df = warehouse.snapshot().orders
    assert "order_items" in plan(orders_df)
    assert "order_items" not in plan(orders_df.drop("total_amount"))


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(60_000, numPartitions=8)
    df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x")
    joined_df = (
        lookup(df, df.groupBy("key").count(), "key").groupBy("key").max("x", "count")
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


def test_small_batch_writes_only_changed_rows(spark, warehouse):
    db = jobs.insert_order_lines(
        warehouse, create_df(spark, LINE_FEED, with_seq_numbers([line(5, 2, 3)]))
    )
    for name in ("customers", "orders", "order_items", "stocks"):
        table_entry = db.manifest.tables[name]
        assert not table_entry.rows
        assert (
            spark.read.parquet(
                f"{warehouse.folder.path}/{table_entry.edits[0]}"
            ).count()
            == 1
        )


def test_totals_refresh_scans_orders_and_lines_once(spark, shop, plan, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        totals, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    sales_df = create_df(spark, LINE_FEED, [line(5, 2, 3)]).withColumn(
        "customer_id", lit(1)
    )
    edits = totals.refresh_after_sales(shop, sales_df)
    plan_text = "".join(map(plan, [*captured_dfs, *edits.values()]))
    assert (plan_text.count("/orders]"), plan_text.count("/order_items]")) == (1, 1)


def test_single_order_change_uses_partition_pruning(spark, shop, plan, tmp_path):
    scaled_id = col("order_id") * 2**20
    tables = {
        name: shop[name].withColumn("order_id", scaled_id)
        for name in ("orders", "order_items")
    }
    warehouse = Warehouse(spark, tmp_path)
    warehouse.reset(tables)
    batch_df = create_df(spark, LINE_FEED, with_seq_numbers([line(3 * 2**20, 1, 7)]))

    pruned_db = jobs.add_sold_lines(warehouse, batch_df).with_orders_in(batch_df)
    for name in tables:
        assert re.search(
            r"PartitionFilters: \[[^]]*partition_no#\d+ = 3", plan(pruned_db[name])
        )
    assert sorted(collect_tuples(pruned_db.order_items, "quantity")) == [(3,), (7,)]
    assert [
        float(total) for (total,) in collect_tuples(pruned_db.orders, "total_amount")
    ] == [2319.97]
