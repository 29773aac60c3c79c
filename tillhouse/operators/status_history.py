"""SCD Type 2 history of each order's status and ship date, with a `seq` range per version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.edits import conform_to_schema, upsert_edit
from tillhouse.operators.shipping import (
    STATE_COLUMNS,
    state_struct,
    compute_states_after_updates,
)
from tillhouse.plans.joins import lookup, semi_join
from tillhouse.plans.ordered import latest, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import STATUS_HISTORY


def build_initial_versions(orders: DataFrame) -> DataFrame:
    """Build version 1 of each order from its stored state."""
    return conform_to_schema(
        orders.select("order_id", lit(1).alias("version_no"), *STATE_COLUMNS),
        STATUS_HISTORY,
    )


def build_history_edit(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the edit that adds a version for each state change and closes the previous version."""
    current_versions = semi_join(
        history.where(col("to_seq").isNull()), updates, "order_id"
    )
    initial_states = current_versions.select(
        "order_id", "version_no", state_struct().alias("start")
    )
    updates = updates.select("seq", "order_id", *STATE_COLUMNS)
    matched_updates = materialize(lookup(updates, initial_states, "order_id", "inner"))

    has_changed = ~col("state").eqNullSafe(coalesce("state_before", "start"))
    numbered_updates = (
        compute_states_after_updates(matched_updates, ["order_id"])
        .before(state_before=latest(col("state")))
        .through(changes_so_far=total(has_changed.cast("int")))
    )
    new_versions = materialize(
        numbered_updates.rows.where(has_changed).select(
            "order_id",
            (col("version_no") + col("changes_so_far")).alias("version_no"),
            "state.*",
            col("seq").alias("from_seq"),
        )
    )
    end_seqs = new_versions.select(
        "order_id",
        (col("version_no") - 1).alias("version_no"),
        col("from_seq").alias("to_seq"),
    )
    join_key = list(STATUS_HISTORY.key)
    closed_versions = current_versions.drop("to_seq").join(end_seqs, join_key)
    return upsert_edit(
        closed_versions.unionByName(new_versions.join(end_seqs, join_key, "left"))
    )
