"""Shuffle metrics helpers and a dataset padded with rows that the jobs under test do not need."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tests.support.small_shop import SMALL_SHOP, line

NUM_FILLER_ROWS = 500

_FILLER_IDS = range(1000, 1000 + NUM_FILLER_ROWS)
_FILLER_ORDER = {
    "order_status": 1,
    "order_date": "2014-05-01",
    "staff_id": 3,
    "store_id": 2,
}

# SMALL_SHOP plus filler customers, each with one order dated long before the other orders.
PADDED_SHOP = SMALL_SHOP | {
    "customers": SMALL_SHOP["customers"] + [{"customer_id": n} for n in _FILLER_IDS],
    "orders": SMALL_SHOP["orders"]
    + [_FILLER_ORDER | {"order_id": n, "customer_id": n} for n in _FILLER_IDS],
    "order_items": SMALL_SHOP["order_items"] + [line(n, 1, 1) for n in _FILLER_IDS],
}


class ShuffleMetrics(NamedTuple):
    rows: int
    partitions: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute `df` and return metrics for each shuffle. Adaptive query execution must be disabled."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleMetrics(
                records_written, node.outputPartitioning().numPartitions()
            )
        children = node.children()
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))
