"""Running totals and forward fills over groups of any size.

A window function processes a whole group in one task. Here, groups above a row limit are instead
range-partitioned into consecutive slices. The window runs per slice, and one summary row per slice
propagates the result to later slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import materialize

MAX_GROUP_ROWS = "spark.tillhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

SLICE_COLUMN = "_slice"

Ordering = Sequence[str | Column]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Ordering
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split `df` into `(cold, hot)`: groups that fit in one task, and skewed groups that do not.

    `hot` has a `SLICE_COLUMN` that increases with `order` within each group, with about
    `spark.tillhouse.maxGroupRows` rows per slice. It is None if no group is skewed. Without keys,
    all rows form one group, which is always sliced, and `cold` is None.
    """
    limit = max_group_rows(df.sparkSession)
    if keys:
        hot_keys = df.groupBy(*keys).count().where(col("count") > limit)
        hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
        if not hot_row_count:
            return df, None
        hot_keys = materialize(hot_keys.drop("count"))
        cold = lookup(df, hot_keys, keys, "left_anti", match_nulls=True)
        hot = lookup(df, hot_keys, keys, "left_semi", match_nulls=True)
    else:
        cold, hot, hot_row_count = None, df, df.count()
    partitioned = hot.repartitionByRange(
        max(math.ceil(hot_row_count / limit), 2), *keys, *order
    )
    # Range boundaries are sampled, so materialize the slices to keep their assignment stable.
    return cold, materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, with a function that merges partial results of earlier and later rows."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of `value` that ignores nulls and defaults to 0."""
    return RunningAggregate(
        value,
        over=lambda column, window: coalesce(F.sum(column).over(window), lit(0)),
        merge=lambda earlier, later: earlier + later,
    )


def latest(value: Column) -> RunningAggregate:
    """Return a running aggregate that forward-fills the last non-null `value`."""
    return RunningAggregate(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(window),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each group.

    Calls can be chained, and each may use the columns added by earlier ones::

        OrderedGroups.of(sales, ["store_id"], ["seq"]).through(sold=total(F.col("units"))).rows
    """

    keys: Sequence[str]
    order: Ordering
    cold: DataFrame | None
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Ordering) -> OrderedGroups:
        """Group `df` and detect skew. This evaluates `df`, so materialize it first if it is expensive."""
        return cls(keys, order, *split_skewed_groups(df, keys, order))

    @property
    def rows(self) -> DataFrame:
        return union_all(
            part.drop(SLICE_COLUMN)
            for part in (self.cold, self.hot)
            if part is not None
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        parts = (self.cold, self.hot)
        cold, hot = (
            None if part is None else part.withColumns(columns) for part in parts
        )
        return replace(self, cold=cold, hot=hot)

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates within each group, excluding the current row."""
        return self._add(aggregates, last_row=-1)

    def through(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates within each group, including the current row."""
        return self._add(aggregates, last_row=Window.currentRow)

    def _add(
        self, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> OrderedGroups:
        cold, hot = self.cold, self.hot
        if cold is not None:
            window = _window_up_to(last_row, self.keys, self.order)
            cold = cold.withColumns(
                {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
            )
        if hot is not None:
            hot = self._add_to_slices(aggregates, last_row)
        return replace(self, cold=cold, hot=hot)

    def _add_to_slices(
        self, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> DataFrame:
        slice_key = [*self.keys, SLICE_COLUMN]
        result_window = _window_up_to(last_row, slice_key, self.order)
        summary_window = _window_up_to(Window.currentRow, slice_key, self.order)
        next_row = lead(SLICE_COLUMN).over(
            Window.partitionBy(*slice_key).orderBy(*self.order)
        )
        summary = struct(
            *(
                agg.over(agg.value, summary_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        partial_results = materialize(
            self.hot.select(
                "*",
                *(
                    agg.over(agg.value, result_window).alias(name)
                    for name, agg in aggregates.items()
                ),
                when(next_row.isNull(), summary).alias("_summary"),
            )
        )
        # This window processes one row per slice, so it stays small even when there are no keys.
        prefix_window = _window_up_to(-1, self.keys, [SLICE_COLUMN])
        prefix = struct(
            *(
                agg.over(col("_summary")[name], prefix_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        slice_prefixes = partial_results.where(col("_summary").isNotNull()).select(
            *slice_key, prefix.alias("_carried")
        )
        merged_columns = {
            name: agg.merge(col("_carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        return (
            lookup(partial_results, slice_prefixes, slice_key, match_nulls=True)
            .withColumns(merged_columns)
            .drop("_summary", "_carried")
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, limit: int, rank: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column named by `rank`.

    For limits up to `windowGroupLimitThreshold`, Spark applies the limit before the shuffle, so
    skewed groups do not need slicing.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank, row_number).where(col(rank) <= limit)
    ranked = OrderedGroups.of(materialize(df), keys, order).through(
        **{rank: total(lit(1))}
    )
    return ranked.rows.where(col(rank) <= limit).withColumn(rank, col(rank).cast("int"))


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """As-of join: add `value_column` from the key's last event at or before each row's time."""
    return _join_nearest_event(
        df,
        events.select(*keys, time_column, value_column),
        keys,
        [time_column, "_is_row"],
        value_column,
    )


def with_next_event_time(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the time of the key's first event after each row. Null times count as earliest."""
    event_times = events.select(
        *keys, time_column, col(time_column).alias(output_column)
    )
    return _join_nearest_event(
        df, event_times, keys, [desc(time_column), desc("_is_row")], output_column
    )


def _join_nearest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    value_column: str,
) -> DataFrame:
    """Union rows with events and forward-fill the event value per key, avoiding join fan-out."""
    tagged = (
        df.withColumn("_is_row", lit(True)),
        events.withColumn("_is_row", lit(False)),
    )
    merged = OrderedGroups.of(
        union_all(tagged).withColumnRenamed(value_column, "_value"), keys, order
    )
    filled = merged.through(**{value_column: latest(col("_value"))}).rows
    return filled.where("_is_row").select(*df.columns, value_column)


def _window_up_to(last_row: int, keys: Sequence[str], order: Ordering) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, last_row)
