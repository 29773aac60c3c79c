"""A salted join that splits skewed keys by row count.

Adaptive query execution detects skew from compressed size before the join. It therefore misses hot
keys whose rows are nearly identical, and keys with few rows that fan out after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import max_group_rows
from tillhouse.plans.scratch import materialize

_SALT_COLUMN = "_piece"


def spread_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    growth: int = 1,
) -> DataFrame:
    """Run `lookup` with keys salted into buckets of at most `spark.tillhouse.maxGroupRows` rows.

    `growth` is the caller's fan-out factor after the join, and shrinks the buckets accordingly. Rows
    of `other` are replicated per bucket. `rows` is read twice, so it should be materialized.
    """
    bucket_size = max(max_group_rows(rows.sparkSession) // growth, 1)
    if rows.groupBy(*keys).count().where(col("count") > bucket_size).isEmpty():
        return lookup(rows, other, keys, how, match_nulls)
    # Generated row ids may change when a task is retried, so materialize the salted rows.
    salted = materialize(
        rows.withColumn(
            _SALT_COLUMN, expr(f"monotonically_increasing_id() div {bucket_size}")
        )
    )
    replicated = lookup(
        salted.select(*keys, _SALT_COLUMN).distinct(), other, keys, "inner", match_nulls
    )
    return lookup(salted, replicated, [*keys, _SALT_COLUMN], how, match_nulls).drop(
        _SALT_COLUMN
    )
