from datetime import date

from tests.support.shuffles import NUM_FILLER_ROWS
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse import open_extract
from tillhouse.models.demand_forecast import forecast_demand
from tillhouse.plans.ordered import max_group_rows


def test_task_count_scales_with_row_count(spark, crowded_data, small_slices, shuffles):
    forecast = forecast_demand(
        open_extract(spark, crowded_data), date(2016, 1, 1), months=1
    )
    assert_same_rows(
        collect_tuples(forecast, "category_id", "actual_units"), [(1, 6), (2, 3)]
    )
    large_shuffles = [
        shuffle for shuffle in shuffles if shuffle.rows >= NUM_FILLER_ROWS
    ]
    oversized = [
        rows
        for rows, partitions in large_shuffles
        if rows > partitions * max_group_rows(spark)
    ]
    # Only the products join leaves partitioning to Spark, so it can split a skewed product key.
    assert len(oversized) == 1 < len(large_shuffles)
