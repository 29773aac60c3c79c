"""Replay the change and line feeds together, as if every request were applied in `seq` order.

Whether an order exists never depends on stock, so order lifecycles are computed first. Together
with the `delete_line` requests, they determine when each line would be removed. That leaves one
timeline of sales and returns per store and product, in which a return counts only if its sale was
accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from tillhouse.database import Database
from tillhouse.functions.conditions import is_true
from tillhouse.functions.money import loyalty_points, net_amount, round_to_cents
from tillhouse.operators.constraints import OUTCOME
from tillhouse.operators.deletes import with_restocked_flag, build_line_removal_edit
from tillhouse.operators.edits import (
    Edits,
    append_edit,
    delete_edit,
    upsert_edit,
    update_where,
)
from tillhouse.operators.lifecycle import (
    LIFECYCLE_KEY,
    OrderHistory,
    build_journal_entries,
    build_orders_edit,
    build_order_history,
    join_active_lifecycle,
)
from tillhouse.operators.orders import DELETED
from tillhouse.operators.requests import filter_by_kind
from tillhouse.operators.stock import (
    is_accepted,
    build_line_claims,
    line_outcomes,
    apply_stock_movements,
    validate_lines,
)
from tillhouse.operators.stock_claims import resolve_claims
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.id_filter import IdFilter
from tillhouse.plans.joins import Keys, lookup, union_all, anti_join
from tillhouse.plans.ordered import with_next_event_time
from tillhouse.plans.scratch import materialize
from tillhouse.schema import (
    CHANGE_JOURNAL,
    CUSTOMERS,
    DELETE_LINE,
    LINE_JOURNAL,
    ORDER_ITEMS,
    ORDERS,
    STOCK_KEY,
    REMOVED_LINES,
    REMOVED_ORDERS,
)

_OWNER_COLUMNS = ("customer_id", "store_id")


def replay(db: Database, changes: DataFrame, lines: DataFrame) -> Edits:
    """Apply order changes and new lines together. On a `seq` tie, the change is applied first."""
    history = build_order_history(db, changes, also=lines)
    line_deletions = (
        filter_by_kind(changes, DELETE_LINE)
        .select("seq", *ORDER_ITEMS.columns)
        .dropna()
    )
    deletion_filter = IdFilter.of(line_deletions, "order_id")
    stored_lines = materialize(
        _get_stored_lines(db, history.lives, line_deletions, deletion_filter)
    )
    enriched_lines = _assign_new_line_lifecycles(
        lines, history.lives, line_deletions, deletion_filter
    )
    outcomes = materialize(
        _resolve_new_line_outcomes(db, lines, enriched_lines, stored_lines)
    )

    # Every line that belonged to an affected order at any point. `seq` is null for stored lines.
    accepted = outcomes.where(is_accepted())
    all_lines = union_all([stored_lines, accepted.select(*stored_lines.columns, "seq")])
    line_amounts = materialize(_aggregate_line_amounts(all_lines))
    stock_movements = materialize(
        lookup(db.stocks, _compute_net_stock_movements(all_lines), STOCK_KEY, "inner")
    )
    scoped_db = db.with_tables(stocks=stock_movements.drop("units"))
    removed_lines = all_lines.where(_is_removed())
    delete_outcomes = removed_lines.select(
        col("removed_at").alias("seq"), lit(DELETED).alias(OUTCOME)
    )
    removal_edit = build_line_removal_edit(
        stored_lines.where(~_is_removed()), stored_lines.where(_is_removed())
    )
    return {
        CHANGE_JOURNAL.name: build_journal_entries(
            changes, history.outcomes.unionByName(delete_outcomes)
        ),
        LINE_JOURNAL.name: append_edit(outcomes),
        CUSTOMERS.name: _build_customers_edit(db, history, line_amounts),
        ORDERS.name: build_orders_edit(
            _with_refreshed_totals(history.lives, line_amounts)
        ),
        ORDER_ITEMS.name: union_all(
            [removal_edit, append_edit(accepted.where(~_is_removed()))]
        ),
        REMOVED_ORDERS.name: append_edit(
            history.lives.where(col("ended_at").isNotNull())
        ),
        REMOVED_LINES.name: append_edit(with_restocked_flag(scoped_db, removed_lines)),
    } | apply_stock_movements(
        scoped_db, stock_movements.select(*STOCK_KEY, "units").distinct(), col("units")
    )


def _is_removed() -> Column:
    return col("removed_at").isNotNull()


def _get_stored_lines(
    db: Database,
    lifecycles: DataFrame,
    line_deletions: DataFrame,
    deletion_filter: IdFilter,
) -> DataFrame:
    """Return affected orders' stored lines with their lifecycle, customer, store and `removed_at`.

    Stored lines belong to the first lifecycle of their order id. For orphaned lines, that is a
    later insert, if any; a line deleted before that insert has no store to restock.
    `deletion_filter` holds the order ids in `line_deletions`.
    """
    lifecycle = struct("born_at", "ended_at", *_OWNER_COLUMNS).alias("_life")
    affected_orders = union_all(
        [lifecycles.select("order_id", lifecycle), line_deletions.select("order_id")]
    )
    first_lifecycles = affected_orders.groupBy("order_id").agg(
        F.min("_life").alias("_life")
    )
    first_delete_seq = F.min("seq").alias("deleted_at")
    deletions = line_deletions.groupBy(ORDER_ITEMS.columns).agg(first_delete_seq)
    lines = db.candidates(ORDER_ITEMS.name, IdFilter.of(affected_orders, "order_id"))
    lines = deletion_filter.on_candidates(
        lines, lambda df: lookup(df, deletions, ORDER_ITEMS.columns)
    )
    lines = lookup(lines, first_lifecycles, "order_id", "inner")
    in_lifecycle = ~is_true(col("deleted_at") < col("_life.born_at"))
    return lines.select(
        *ORDER_ITEMS.columns,
        "_life.born_at",
        *(
            when(in_lifecycle, col("_life")[name]).alias(name)
            for name in _OWNER_COLUMNS
        ),
        least("deleted_at", "_life.ended_at").alias("removed_at"),
    )


def _assign_new_line_lifecycles(
    lines: DataFrame,
    lifecycles: DataFrame,
    line_deletions: DataFrame,
    deletion_filter: IdFilter,
) -> DataFrame:
    """Return the new lines with their lifecycle, customer, store and `removed_at`."""

    def with_deleted_at(df: DataFrame) -> DataFrame:
        return with_next_event_time(
            df, line_deletions, ORDER_ITEMS.columns, "seq", "deleted_at"
        )

    enriched_lines = join_active_lifecycle(
        deletion_filter.on_candidates(lines, with_deleted_at),
        lifecycles,
        *_OWNER_COLUMNS,
    )
    end_columns = ("deleted_at", "ended_at")
    return enriched_lines.withColumn("removed_at", least(*end_columns)).drop(
        *end_columns
    )


def _resolve_new_line_outcomes(
    db: Database, lines: DataFrame, enriched_lines: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return `enriched_lines` with each line's outcome after validation and stock allocation."""
    validated = materialize(validate_lines(db, lines, enriched_lines))

    def build_returns(sold_lines: DataFrame, *columns: str) -> DataFrame:
        units = (-col("quantity").cast("bigint")).alias("units")
        returned_lines = sold_lines.where(_is_removed() & col("quantity").isNotNull())
        return returned_lines.select(
            *STOCK_KEY, col("removed_at").alias("seq"), units, *columns
        )

    sales = build_line_claims(validated)
    claimed_stock = sales.select(*STOCK_KEY, "stock").distinct()
    returns_per_seq = (
        build_returns(stored_lines)
        .groupBy(*STOCK_KEY, "seq")
        .agg(F.sum("units").alias("units"))
    )
    stored_returns = lookup(returns_per_seq, claimed_stock, STOCK_KEY, "inner")
    claims = union_all(
        [sales, build_returns(sales, "request", "stock"), stored_returns]
    )
    resolved_claims = resolve_claims(claims, STOCK_KEY)
    return line_outcomes(validated, resolved_claims.where(col("need").isNotNull()))


def _compute_net_stock_movements(all_lines: DataFrame) -> DataFrame:
    """Compute net `units` (returned minus sold) per store and product with a sale or removal."""
    is_new_sale = col("seq").isNotNull()
    units = col("quantity") * (
        _is_removed().cast("bigint") - is_new_sale.cast("bigint")
    )
    return (
        all_lines.where(is_new_sale | _is_removed())
        .groupBy(*STOCK_KEY)
        .agg(F.sum(units).alias("units"))
    )


def _aggregate_line_amounts(all_lines: DataFrame) -> DataFrame:
    """Compute the total `amount` and latest `seq` per lifecycle, customer and `removed_at`."""
    return all_lines.groupBy(*LIFECYCLE_KEY, "customer_id", "removed_at").agg(
        F.sum(net_amount()).alias("amount"), F.max("seq").alias("seq")
    )


def _compute_amounts_at_last_sale(line_amounts: DataFrame, keys: Keys) -> DataFrame:
    """For each key with an accepted line, compute the total `amount` as of the last such line.

    Only an accepted line refreshes order totals or loyalty points, so later removals are not
    reflected in them.
    """
    sales = line_amounts.where(col("seq").isNotNull())
    last_sales = sales.groupBy(keys).agg(F.max("seq").alias("sold_at"))
    sold_at = col("sold_at")
    is_inactive = is_true(col("born_at") > sold_at) | is_true(
        col("removed_at") <= sold_at
    )
    active_amounts = lookup(
        line_amounts, last_sales, keys, "inner", match_nulls=True
    ).where(~is_inactive)
    return active_amounts.groupBy(keys).agg(F.sum("amount").alias("amount"))


def _with_refreshed_totals(lifecycles: DataFrame, line_amounts: DataFrame) -> DataFrame:
    order_amounts = _compute_amounts_at_last_sale(
        line_amounts, list(LIFECYCLE_KEY)
    ).withColumn("_sold", lit(True))
    return update_where(
        lookup(lifecycles, order_amounts, LIFECYCLE_KEY, match_nulls=True),
        col("_sold"),
        {"total_amount": round_to_cents("amount")},
    )


def _build_customers_edit(
    db: Database, history: OrderHistory, line_amounts: DataFrame
) -> DataFrame:
    buyer_filter = IdFilter.of(
        line_amounts.where(col("seq").isNotNull()), "customer_id"
    )
    orders = db.candidates(ORDERS.name, buyer_filter).select("order_id", "customer_id")
    affected_ids = history.lives.select("order_id").distinct()
    unaffected_orders = get_orders_with_amount(db.for_joining(orders)).join(
        affected_ids, "order_id", "left_anti"
    )
    amounts_at_last_sale = _compute_amounts_at_last_sale(
        line_amounts, "customer_id"
    ).withColumn("_sold", lit(True))
    points = (
        union_all(
            [unaffected_orders.select("customer_id", "amount"), amounts_at_last_sale]
        )
        .groupBy("customer_id")
        .agg(
            loyalty_points(F.sum("amount")).alias("loyalty_point"),
            F.max("_sold").alias("_sold"),
        )
        .where("_sold")
        .drop("_sold")
    )
    active_customer_points = anti_join(points, history.gone_customers, "customer_id")
    customers = db.candidates(CUSTOMERS.name, buyer_filter).drop("loyalty_point")
    updated_customers = customers.join(active_customer_points, "customer_id")
    return union_all(
        [upsert_edit(updated_customers), delete_edit(history.gone_customers)]
    )
