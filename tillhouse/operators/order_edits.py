"""Update any editable column of stored orders. Totals, loyalty points and stock are unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.conditions import any_of
from tillhouse.operators.constraints import (
    MISSING_VALUE,
    OUTCOME,
    accept_remaining,
    reject_where,
    reject_missing_parent,
)
from tillhouse.operators.edits import Edits, append_edit, upsert_edit
from tillhouse.operators.orders import NOT_FOUND, UPDATED
from tillhouse.operators.shipping import STATE_COLUMNS, compute_states_after_updates
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.ordered import OrderedGroups, latest
from tillhouse.plans.scratch import materialize
from tillhouse.schema import ORDER_EDIT_JOURNAL, ORDERS

UNKNOWN_COLUMN = "unknown_column"
EDITABLE_COLUMNS = ORDERS.source_columns[1:]

_DETAIL_COLUMNS = [name for name in EDITABLE_COLUMNS if name != "order_status"]


def update_orders(db: Database, edits: DataFrame) -> Edits:
    """Apply edits sequentially, ordered by their unique `seq`.

    An edit sets the columns listed in `assigned`, even to null. If `assigned` is null, it sets the
    columns for which it has a non-null value. Replacing a null ship date marks the order as shipped
    unless it was on hold. A rejected edit has no effect. The journal records each edit's outcome
    and the state of the order immediately after it.
    """
    orders = materialize(db.with_orders_in(edits).orders)
    stored_values = orders.select("order_id", struct(*EDITABLE_COLUMNS).alias("stored"))
    validated = materialize(
        _validate_edits(db, lookup(edits, stored_values, "order_id"))
    )
    order_exists = col(OUTCOME) != NOT_FOUND
    versions = materialize(_versions(validated.where(order_exists)))
    latest_versions = versions.groupBy("order_id").agg(
        *(max_by(n, "seq").alias(n) for n in EDITABLE_COLUMNS)
    )
    journal = union_all(
        [versions, validated.where(~order_exists).select("seq", "order_id", OUTCOME)]
    )
    return {
        ORDER_EDIT_JOURNAL.name: append_edit(journal),
        ORDERS.name: upsert_edit(
            orders.drop(*EDITABLE_COLUMNS).join(latest_versions, "order_id")
        ),
    }


def _is_assigned(name: str) -> Column:
    is_listed = array_contains(array_compact("assigned"), name)
    return coalesce(is_listed, col(name).isNotNull())


def _validate_edits(db: Database, edits: DataFrame) -> DataFrame:
    df = edits.withColumns(
        {name: when(_is_assigned(name), col(name)) for name in EDITABLE_COLUMNS}
    )
    df = reject_where(df, col("stored").isNull(), NOT_FOUND)
    df = reject_where(
        df, size(array_except("assigned", lit(EDITABLE_COLUMNS))) > 0, UNKNOWN_COLUMN
    )
    required_columns = (name for name in EDITABLE_COLUMNS if ORDERS[name].required)
    df = reject_where(
        df,
        any_of(_is_assigned(n) & col(n).isNull() for n in required_columns),
        MISSING_VALUE,
    )
    for field in ORDERS.foreign_keys:
        df = reject_missing_parent(df, field, db[field.parent])
    return accept_remaining(df, UPDATED)


def _versions(validated: DataFrame) -> DataFrame:
    is_applied = col(OUTCOME) == UPDATED

    def last_assigned(name: str) -> Column:
        return col(f"last_{name}")

    # Wrap each value in a struct to distinguish an assigned null from no assignment.
    running_aggs = {
        f"last_{n}": latest(when(is_applied & _is_assigned(n), struct(n)))
        for n in _DETAIL_COLUMNS
    }
    current_values = {
        name: when(last_assigned(name).isNull(), col("stored")[name]).otherwise(
            last_assigned(name)[name]
        )
        for name in _DETAIL_COLUMNS
    }
    current_values["order_status"] = when(is_applied, col("order_status"))
    current_values["start"] = struct(
        *(col("stored")[name].alias(name) for name in STATE_COLUMNS)
    )
    updates = (
        OrderedGroups.of(validated, ["order_id"], ["seq"]).through(**running_aggs).rows
    )
    states = compute_states_after_updates(
        updates.withColumns(current_values), ["order_id"]
    ).rows
    return states.select(
        "seq", OUTCOME, "order_id", "state.order_status", *_DETAIL_COLUMNS
    )
