"""Apply a mixed batch of order inserts, updates and deletes as if processed sequentially.

An order id can be inserted, deleted and reinserted. Each interval in which it exists is a
*lifecycle*, from `born_at` (null for a stored order) to `ended_at` (null if never deleted).
Lifecycles are derived from the inserts and deletes alone. Every other request is then joined to
the lifecycle that is active at its `seq`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from tillhouse.database import Database
from tillhouse.functions.conditions import is_true
from tillhouse.operators.constraints import DUPLICATE_KEY, OUTCOME, is_not_rejected
from tillhouse.operators.edits import (
    Edits,
    append_edit,
    conform_to_schema,
    delete_edit,
    upsert_or_delete_edit,
    update_where,
)
from tillhouse.operators.orders import (
    DELETED,
    INSERTED,
    NOT_FOUND,
    UPDATED,
    validate_new_orders,
)
from tillhouse.operators.requests import filter_by_kind
from tillhouse.operators.shipping import (
    STATE_COLUMNS,
    compute_final_states,
    state_struct,
)
from tillhouse.plans.id_filter import IdFilter
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.ordered import asof_join, with_next_event_time
from tillhouse.plans.scratch import materialize
from tillhouse.schema import (
    CHANGE_JOURNAL,
    CUSTOMERS,
    DELETE_CUSTOMER,
    DELETE_ORDER,
    INSERT_ORDER,
    ORDERS,
    UPDATE_ORDER,
)

LIFECYCLE_KEY = ("order_id", "born_at")


@dataclass(frozen=True)
class OrderHistory:
    """The effects of a batch of changes on orders and customers.

    `lives` holds each lifecycle of every affected order id with its final status and ship date.
    `gone_customers` holds the deleted customers. `outcomes` holds the `seq` and outcome of each
    request that took effect or violated a constraint.
    """

    lives: DataFrame
    gone_customers: DataFrame
    outcomes: DataFrame


def apply_order_changes(db: Database, changes: DataFrame) -> Edits:
    """Apply the changes to orders and customers only. `replay` also covers lines and stock."""
    history = build_order_history(db, changes)
    return {
        CHANGE_JOURNAL.name: build_journal_entries(changes, history.outcomes),
        CUSTOMERS.name: delete_edit(history.gone_customers),
        ORDERS.name: build_orders_edit(history.lives),
    }


def build_order_history(
    db: Database, changes: DataFrame, also: DataFrame | None = None
) -> OrderHistory:
    """Compute the lifecycles of the orders affected by `changes` or referenced in `also`."""
    deleted_customer_filter = IdFilter.of(
        filter_by_kind(changes, DELETE_CUSTOMER), "customer_id"
    )
    deleted_customers = materialize(
        _find_deleted_customers(
            db.candidates(CUSTOMERS.name, deleted_customer_filter), changes
        )
    )
    inserts = materialize(
        validate_new_orders(db, filter_by_kind(changes, INSERT_ORDER))
    )
    referenced_ids = union_all(
        df.select("order_id") for df in (changes, also) if df is not None
    )

    cascade_ids = db.candidates(ORDERS.name, deleted_customer_filter).select("order_id")
    orders = db.candidates(
        ORDERS.name, IdFilter.of(referenced_ids.union(cascade_ids), "order_id")
    )
    candidates = _build_candidate_lifecycles(
        orders, inserts.where(is_not_rejected()), referenced_ids, deleted_customers
    )
    lifecycles = _select_accepted_lifecycles(
        candidates, filter_by_kind(changes, DELETE_ORDER)
    )

    updates = filter_by_kind(changes, UPDATE_ORDER).select(
        "seq", "order_id", *STATE_COLUMNS
    )
    update_filter = IdFilter.of(updates, "order_id")
    initial_states = update_filter.candidates(lifecycles).withColumn(
        "start", state_struct()
    )
    updates = join_active_lifecycle(updates, initial_states, "start")
    updates = materialize(updates.where(col("start").isNotNull()))
    final_states = compute_final_states(updates, LIFECYCLE_KEY).select(
        *LIFECYCLE_KEY, state_struct().alias("_state")
    )
    updated = update_where(
        update_filter.on_candidates(
            lifecycles,
            lambda df: lookup(df, final_states, LIFECYCLE_KEY, match_nulls=True),
        ),
        col("_state").isNotNull(),
        {name: col("_state")[name] for name in STATE_COLUMNS},
    )

    def build_outcomes(df: DataFrame, seq_column: str, outcome: str) -> DataFrame:
        return df.select(col(seq_column).alias("seq"), lit(outcome).alias(OUTCOME))

    outcomes = [
        inserts.select("seq", OUTCOME),
        build_outcomes(lifecycles, "born_at", INSERTED),
        build_outcomes(updates, "seq", UPDATED),
        build_outcomes(lifecycles, "ended_at", DELETED),
        build_outcomes(deleted_customers, "gone_at", DELETED),
    ]
    return OrderHistory(
        materialize(updated.drop("_state")), deleted_customers, union_all(outcomes)
    )


def join_active_lifecycle(
    events: DataFrame, lifecycles: DataFrame, *columns: str
) -> DataFrame:
    """Add `born_at`, `ended_at` and `columns` from the lifecycle active at each event's `seq`.

    They are null if the order does not exist at that point. A change with the same `seq` as the
    event is applied first.
    """
    lifecycle_columns = ("born_at", "ended_at", *columns)
    start_events = lifecycles.withColumns(
        {"seq": col("born_at"), "_life": struct(*lifecycle_columns)}
    )
    joined = asof_join(events, start_events, ["order_id"], "seq", "_life")
    active_lifecycle = when(~is_true(col("_life.ended_at") <= col("seq")), col("_life"))
    return joined.withColumn("_life", active_lifecycle).select(
        *events.columns, "_life.*"
    )


def build_orders_edit(lifecycles: DataFrame) -> DataFrame:
    """Build the edit that upserts open lifecycles and deletes stored orders that have ended."""
    has_ended = col("ended_at").isNotNull()
    return upsert_or_delete_edit(
        lifecycles.where(~has_ended | col("born_at").isNull()), gone=has_ended
    )


def build_journal_entries(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the journal entries for all changes.

    A change with no outcome defaults to `DUPLICATE_KEY` for an insert and `NOT_FOUND` otherwise.
    """
    default_outcome = when(col("kind") == INSERT_ORDER, DUPLICATE_KEY).otherwise(
        NOT_FOUND
    )
    entries = changes.join(outcomes.dropna().distinct(), "seq", "left")
    return append_edit(entries.withColumn(OUTCOME, coalesce(OUTCOME, default_outcome)))


def _find_deleted_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored customers being deleted, with the first request's `seq` as `gone_at`."""
    requests = filter_by_kind(changes, DELETE_CUSTOMER).groupBy("customer_id")
    first_requests = requests.agg(F.min("seq").alias("gone_at"))
    return customers.select("customer_id").join(first_requests, "customer_id")


def _build_candidate_lifecycles(
    orders: DataFrame,
    inserts: DataFrame,
    referenced_ids: DataFrame,
    deleted_customers: DataFrame,
) -> DataFrame:
    """Union the valid inserts with the affected stored orders.

    `gone_at` is the `seq` at which the customer is deleted, or null if that precedes the insert.
    """
    reference_flags = referenced_ids.distinct().withColumn("_named", lit(True))
    stored_orders = conform_to_schema(orders, ORDERS).join(
        reference_flags, "order_id", "left"
    )
    new_orders = conform_to_schema(inserts, ORDERS, keep=["seq"]).withColumn(
        "_named", lit(True)
    )
    all_orders = lookup(
        union_all([stored_orders, new_orders]), deleted_customers, "customer_id"
    )
    cascade_seq = when(~is_true(col("gone_at") < col("seq")), col("gone_at"))
    affected_orders = all_orders.where(col("_named") | col("gone_at").isNotNull())
    return materialize(
        affected_orders.withColumn("gone_at", cascade_seq).drop("_named")
    )


def _select_accepted_lifecycles(
    candidates: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return the candidates whose order id is not already in use when they start.

    Between two `delete_order` requests for an id, the first candidate is accepted. Another can
    follow only if the first one's customer is deleted in between, which takes an extra iteration.
    A stored order whose id is neither inserted nor deleted cannot conflict, and ends only if its
    customer is deleted.
    """
    inserts = candidates.where(col("seq").isNotNull())
    conflict_filter = IdFilter.of(
        union_all([inserts.select("order_id"), deletions]), "order_id"
    )
    lifecycles = conflict_filter.on_candidates(
        candidates, lambda df: _resolve_id_conflicts(df, deletions)
    )
    ended_at = coalesce("ended_at", "gone_at").alias("ended_at")
    return lifecycles.select(*ORDERS.columns, "born_at", ended_at)


def _resolve_id_conflicts(candidates: DataFrame, deletions: DataFrame) -> DataFrame:
    pending = (
        with_next_event_time(candidates, deletions, ["order_id"], "seq", "deleted_at")
        .withColumnRenamed("seq", "born_at")
        .withColumn("ended_at", least("deleted_at", "gone_at"))
    )
    interval_key = ["order_id", "deleted_at"]
    first_lifecycle = F.min(struct("born_at", "ended_at")).alias("_first")
    accepted_dfs = []
    while True:
        first_per_interval = pending.groupBy(*interval_key).agg(first_lifecycle)
        ranked = materialize(
            lookup(pending, first_per_interval, interval_key, match_nulls=True)
        )
        accepted_dfs.append(
            ranked.where(col("born_at").eqNullSafe(col("_first.born_at")))
        )
        pending = ranked.where(col("born_at") > col("_first.ended_at")).drop("_first")
        if pending.isEmpty():
            return union_all(accepted_dfs).select(
                *ORDERS.columns, "born_at", "ended_at"
            )
