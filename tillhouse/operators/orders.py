"""Rules for new and updated orders. Each takes requests with a unique `seq` and journals them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.database import Database
from tillhouse.operators.constraints import (
    DUPLICATE_KEY,
    OUTCOME,
    accept_remaining,
    reject_where,
    reject_later_duplicates,
    reject_missing_parent,
    reject_missing_values,
)
from tillhouse.operators.edits import Edits, append_edit, upsert_edit
from tillhouse.operators.shipping import (
    STATE_COLUMNS,
    compute_final_states,
    state_struct,
    with_ship_date_from_status,
)
from tillhouse.plans.joins import lookup
from tillhouse.plans.scratch import materialize
from tillhouse.schema import CHANGE_JOURNAL, ORDERS

# Outcomes of a change request, in addition to the constraint violations an insert can have.
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
NOT_FOUND = "not_found"


def validate_new_orders(db: Database, new_orders: DataFrame) -> DataFrame:
    """Set ship dates and reject orders with missing values or an unknown store or staff member."""
    df = reject_missing_values(with_ship_date_from_status(new_orders), ORDERS)
    for field in ORDERS.foreign_keys:
        df = reject_missing_parent(df, field, db[field.parent])
    return df


def insert_orders(db: Database, new_orders: DataFrame) -> Edits:
    """Append the orders that satisfy all constraints. A rejected order does not reserve its id."""
    stored_orders = db.with_orders_in(new_orders).orders
    existing_ids = stored_orders.select("order_id", lit(True).alias("taken"))
    df = lookup(validate_new_orders(db, new_orders), existing_ids, "order_id")
    df = materialize(reject_where(df, col("taken"), DUPLICATE_KEY))
    outcomes = accept_remaining(
        reject_later_duplicates(df, "order_id", col("seq")), INSERTED
    )
    return {
        CHANGE_JOURNAL.name: append_edit(outcomes),
        ORDERS.name: append_edit(outcomes.where(col(OUTCOME) == INSERTED)),
    }


def ship_orders(db: Database, updates: DataFrame) -> Edits:
    """Update ship dates and statuses.

    Replacing a null ship date marks the order as shipped unless it is on hold.
    """
    orders = db.with_orders_in(updates).orders
    initial_states = orders.select("order_id", state_struct().alias("start"))
    joined_updates = materialize(lookup(updates, initial_states, "order_id"))
    outcomes = accept_remaining(
        reject_where(joined_updates, col("start").isNull(), NOT_FOUND), UPDATED
    )
    final_states = compute_final_states(
        joined_updates.where(col("start").isNotNull()), ["order_id"]
    )
    return {
        CHANGE_JOURNAL.name: append_edit(outcomes),
        ORDERS.name: upsert_edit(
            orders.drop(*STATE_COLUMNS).join(final_states, "order_id")
        ),
    }
