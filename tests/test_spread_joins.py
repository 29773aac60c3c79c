"""Joins that salt hot keys by row count must distribute the work without changing the result."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.tables import assert_matches_sql, assert_same_rows, collect_tuples
from tillhouse.changes import queries as changes
from tillhouse.models import queries as models
from tillhouse.plain_sql import get_plain_sql
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import MAX_GROUP_ROWS
from tillhouse.plans.spread import spread_lookup


@pytest.mark.parametrize(
    "how, match_nulls",
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", True)],
)
def test_salted_join_matches_unsalted_join(spark, small_slices, how, match_nulls):
    df = spark.range(400).selectExpr("nullif(id % 4, 3) AS key", "id % 7 AS value")
    lookup_df = spark.createDataFrame(
        [(0, "a"), (2, "b"), (None, "c")], "key long, name string"
    )
    expected = collect_tuples(lookup(df, lookup_df, "key", how, match_nulls))
    assert_same_rows(spread_lookup(df, lookup_df, ["key"], how, match_nulls), expected)


@pytest.mark.parametrize("limit, growth", [(100, 1), (10_000, 100)])
def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, configure, limit, growth
):
    configure(
        {
            MAX_GROUP_ROWS: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(8000).selectExpr("id div 8000 AS key")
    joined_df = spread_lookup(
        df, spark.range(3).toDF("key"), ["key"], "inner", growth=growth
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500


@pytest.mark.parametrize("query", [changes.delete_orders, changes.delete_order_lines])
def test_deletes_match_sql_when_every_repeated_key_is_hot(
    spark, configure, awkward_data, query
):
    configure({MAX_GROUP_ROWS: 1})
    assert_matches_sql(query(spark, awkward_data), awkward_data, get_plain_sql(query))


@pytest.mark.parametrize(
    "query", [models.recommend_products, models.predict_product_category]
)
def test_predictions_are_unaffected_by_salting(spark, configure, awkward_data, query):
    expected = collect_tuples(query(spark, awkward_data))
    configure({MAX_GROUP_ROWS: 2})
    assert_same_rows(query(spark, awkward_data), expected)
