"""First-come, first-served stock allocation: compute the stock available to each claim.

A rejected request consumes no stock, so a later, smaller one can still succeed. With 5 in stock,
requests for 3, 4 and 2 are accepted, rejected and accepted. This requires a sequential fold rather
than a running sum. Groups whose stock always covers the running sum skip the fold and its Python UDF.

Groups of claims that share no stock are folded independently. A group too large for one task is
split into slices, which are folded in parallel from estimated opening stocks. The estimates are
then corrected from one summary row per slice and product, and slices whose input changed are
recomputed until convergence. This is the predictor-corrector scheme of Lions, Maday and Turinici
("parareal", 2001). The first slice is correct from the start and each correct slice makes the next
one correct, so the result is exact. It usually converges in a few iterations, because once stock
runs out, later levels no longer depend on the opening stock.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tillhouse.functions.conditions import is_true
from tillhouse.operators.stock_walk import Batches, carry_openings, walk_claims
from tillhouse.plans.joins import lookup, semi_join, union_all, anti_join
from tillhouse.plans.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    split_skewed_groups,
    total,
)
from tillhouse.plans.scratch import materialize
from tillhouse.schema import STOCK_KEY, to_ddl

_CLAIM_SORT_COLUMNS = ("seq", "request", "product_id")


def resolve_claims(claims: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add `level`, the stock of each claim's store and product just before it is processed.

    Besides `store_id` and `product_id`, a claim has:

    - `stock`: the position's stock before any claim is applied;
    - `seq`: its position in the processing order;
    - `need`: the minimum stock it requires, or null if there is no minimum;
    - `units`: the quantity it consumes, negative for a return;
    - `request`: the id shared by claims that succeed or fail atomically, or null if it always applies.

    A request has at most one claim per product and `seq`. Its claims with a `need` share a `seq`
    that precedes its other claims, and all its claims have the same values in the `group` columns.
    """
    cold, hot = split_skewed_groups(claims, group, _CLAIM_SORT_COLUMNS)
    by_position = OrderedGroups(
        STOCK_KEY, _CLAIM_SORT_COLUMNS, cold.repartition(*group), hot
    )
    optimistic = by_position.before(taken=total(col("units")))
    optimistic = optimistic.with_columns(level=col("stock") - col("taken"))
    initial_estimates = [
        col("stock").cast("bigint").alias("opening"),
        lit(False).alias("vetoed"),
    ]

    cold = optimistic.cold.withColumn(
        "contested", F.max(has_insufficient_stock()).over(Window.partitionBy(*group))
    )
    contested = cold.where("contested").select(
        *claims.columns, lit(0).alias(SLICE_COLUMN), *initial_estimates
    )
    resolved_parts = [cold.where("NOT contested"), _walk(contested, group)]
    if hot is not None:
        shortages = optimistic.hot.where(has_insufficient_stock())
        contested = semi_join(hot, shortages, group, match_nulls=True).select(
            "*", *initial_estimates
        )
        resolved_parts.append(
            anti_join(optimistic.hot, shortages, group, match_nulls=True)
        )
        resolved_parts.append(_iterate_until_converged(contested, group))
    return union_all(part.select(*claims.columns, "level") for part in resolved_parts)


def has_insufficient_stock() -> Column:
    """Return whether a resolved claim's stock `level` is below its `need`."""
    return is_true(col("level") < col("need"))


def _walk(claims: DataFrame, group: Sequence[str]) -> DataFrame:
    slice_key = [*group, SLICE_COLUMN]
    return _map_sorted_groups(
        claims, slice_key, _CLAIM_SORT_COLUMNS, partial(walk_claims, slice_key), "level"
    )


def _iterate_until_converged(claims: DataFrame, group: Sequence[str]) -> DataFrame:
    """Recompute stale slices until none remain. Unchanged slices are not rewritten."""
    resolved = materialize(_walk(claims, group))
    while True:
        estimated = _update_slice_estimates(resolved)
        stale = semi_join(estimated, estimated.where("changed"), SLICE_COLUMN).drop(
            "changed", "level"
        )
        recomputed = materialize(_walk(stale, group))
        slice_ids = [
            slice_id
            for (slice_id,) in recomputed.select(SLICE_COLUMN).distinct().collect()
        ]
        if not slice_ids:
            return resolved
        resolved = resolved.where(~col(SLICE_COLUMN).isin(slice_ids)).unionByName(
            recomputed
        )


def _update_slice_estimates(resolved: DataFrame) -> DataFrame:
    """Update each slice's estimated inputs and flag the affected claims as `changed`.

    The inputs are the `opening` stock per product and which requests are `vetoed` because they
    had insufficient stock in another slice.
    """
    shortages = (
        resolved.where(has_insufficient_stock())
        .groupBy("request")
        .agg(
            F.min(SLICE_COLUMN).alias("first_short"),
            F.max(SLICE_COLUMN).alias("last_short"),
        )
    )
    with_shortages = lookup(resolved, shortages, "request")
    slice_id = col(SLICE_COLUMN)
    first_short = col("first_short")
    last_short = col("last_short")
    is_applied = ~col("vetoed") & ~is_true(slice_id.between(first_short, last_short))
    consumed_units = F.sum(when(is_applied, col("units")).otherwise(0))
    margin = col("level") - col("need")
    summaries = with_shortages.groupBy(*STOCK_KEY, SLICE_COLUMN, "opening").agg(
        (col("opening") - consumed_units).alias("closing"),
        F.min(when(is_applied, margin)).alias("spare"),
        F.min(when(has_insufficient_stock(), -margin)).alias("shortfall"),
        F.sum(when(has_insufficient_stock(), greatest("units", lit(0)))).alias("unmet"),
    )
    openings = _map_sorted_groups(
        summaries, STOCK_KEY, [SLICE_COLUMN], carry_openings, "next_opening"
    )
    is_vetoed = is_true((first_short != slice_id) | (last_short != slice_id))
    has_changed = (col("next_opening") != col("opening")) | (is_vetoed != col("vetoed"))
    join_keys = [*STOCK_KEY, SLICE_COLUMN]
    return (
        lookup(
            with_shortages,
            openings.select(*join_keys, "next_opening"),
            join_keys,
            match_nulls=True,
        )
        .withColumns(
            {
                "changed": has_changed,
                "opening": col("next_opening"),
                "vetoed": is_vetoed,
            }
        )
        .select(*resolved.columns, "changed")
    )


def _map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    add_column: Callable[[Batches], Batches],
    name: str,
) -> DataFrame:
    """Stream each sorted group through an Arrow function that appends one bigint column."""
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(add_column, f"{to_ddl(rows.dtypes)}, {name} bigint")
