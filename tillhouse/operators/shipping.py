"""State transition rules for an order's status and ship date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillhouse.functions.conditions import is_true
from tillhouse.plans.ordered import OrderedGroups, latest, total
from tillhouse.schema import NOT_SHIPPED_STATUSES, ON_HOLD, SHIPPED

STATE_COLUMNS = ("order_status", "shipped_date")


def with_ship_date_from_status(new_orders: DataFrame) -> DataFrame:
    """Derive the ship date of new orders from their status. Also supports streaming DataFrames.

    Unshipped orders get a null ship date and shipped orders get their required date. Orders with
    any other status keep the supplied date.
    """
    status = col("order_status")
    shipped_date = (
        when(status.isin(*NOT_SHIPPED_STATUSES), None)
        .when(status == SHIPPED, col("required_date"))
        .otherwise(col("shipped_date"))
    )
    return new_orders.withColumn("shipped_date", shipped_date)


def state_struct() -> Column:
    """Return a struct of the order's status and ship date."""
    return struct(*STATE_COLUMNS)


def compute_states_after_updates(
    updates: DataFrame, order_key: Sequence[str]
) -> OrderedGroups:
    """Add `state`, the order's status and ship date after each update, applied in `seq` order.

    An update always sets the ship date, and sets the status if it supplies a non-null one. A
    *shipping update* replaces a null ship date with a date, and sets the status to shipped unless
    the order was on hold. Each update must carry its order's initial state in `start`.

    States are derived from running aggregates, so an order may have any number of updates. The
    base status comes from the last non-shipping update that set one, or else from `start`. Any
    later shipping update results in "shipped", with one exception: a hold persists until a
    shipping update supplies a different status, which then applies until the next shipping update.
    """
    groups = OrderedGroups.of(updates, order_key, ["seq"]).before(
        _previous=latest(state_struct())
    )
    supplied_status = col("order_status")
    previous_date = coalesce("_previous", "start")["shipped_date"]
    is_shipping_update = col("shipped_date").isNotNull() & previous_date.isNull()
    releases_hold = is_true(is_shipping_update & (supplied_status != ON_HOLD))
    groups = groups.through(
        _ships=total(is_shipping_update.cast("int")),
        _lifts=total(releases_hold.cast("int")),
    )

    snapshot = struct(supplied_status.alias("status"), "_ships", "_lifts")
    groups = groups.through(
        _set=latest(when(~is_shipping_update & supplied_status.isNotNull(), snapshot)),
        _lifted=latest(when(releases_hold, snapshot)),
    )
    base_status = coalesce("_set.status", "start.order_status")
    shipments_since_base = col("_ships") - coalesce("_set._ships", lit(0))
    releases_since_base = col("_lifts") - coalesce("_set._lifts", lit(0))
    just_released = (releases_since_base == 1) & (
        col("_lifted._ships") == col("_ships")
    )
    status = (
        when(shipments_since_base == 0, base_status)
        .when(base_status != ON_HOLD, SHIPPED)
        .when(releases_since_base == 0, ON_HOLD)
        .when(just_released, col("_lifted.status"))
        .otherwise(SHIPPED)
    )
    return groups.with_columns(
        state=struct(status.alias("order_status"), "shipped_date")
    )


def compute_final_states(updates: DataFrame, order_key: Sequence[str]) -> DataFrame:
    """Return the status and ship date of each updated order after all of its updates."""
    by_order = compute_states_after_updates(updates, order_key).rows.groupBy(*order_key)
    return by_order.agg(
        *(max_by(f"state.{name}", "seq").alias(name) for name in STATE_COLUMNS)
    )
