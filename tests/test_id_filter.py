from collections import Counter

from pyspark.sql.functions import col, lit

from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse import Database
from tillhouse.plans.id_filter import NUM_BITS, IdFilter
from tillhouse.plans.joins import lookup

FILTER_IDS = [None, -7, 1, 63, 64, 2**40, 2**63 - 1, -(2**63)]


def create_ids_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "order_id bigint")


def test_filter_keeps_all_matching_rows_including_duplicates(spark):
    id_filter = IdFilter.of(create_ids_df(spark, FILTER_IDS * 3), "order_id")
    candidates = id_filter.candidates(
        create_ids_df(spark, FILTER_IDS * 2 + [2, 62, 65, -8])
    )
    assert Counter(collect_tuples(candidates)) == {(value,): 2 for value in FILTER_IDS}


def test_lookup_on_candidates_matches_unfiltered_lookup(spark):
    df = create_ids_df(spark, [None, 1, 1, 2, 1 + NUM_BITS])
    lookup_df = create_ids_df(spark, [1, 3]).withColumn("found", lit(True))
    id_filter = IdFilter.of(lookup_df, "order_id")
    actual = id_filter.on_candidates(
        df, lambda candidates: lookup(candidates, lookup_df, "order_id")
    )
    assert_same_rows(actual, collect_tuples(lookup(df, lookup_df, "order_id")))


def test_false_positive_order_id_returns_no_lines(spark):
    db = Database.of(
        orders=create_ids_df(spark, [1, 1 + NUM_BITS]),
        order_items=create_ids_df(spark, [1, 1 + NUM_BITS]),
    )
    assert collect_tuples(db.with_orders_where(col("order_id") == 1).lines_with()) == [
        (1,)
    ]
