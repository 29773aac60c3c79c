"""Jobs that apply a batch of requests to a warehouse and return its new state.

A job commits the changed tables together with a journal entry per request, and skips requests
already in the journal. This makes jobs idempotent across redeliveries, reruns and restarts.
Rejected requests are logged in `line_journal` and `change_journal` with the reason in `outcome`.
A job raises `PartiallyAppliedError` if it needs effects that an earlier job skipped for a request.

Each request requires a `seq`, a `kind` if it is a change, and the columns used by that kind.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_join, col, lit, min_by, size, when

from tillhouse.analytics import transfers
from tillhouse.operators import (
    deletes,
    lifecycle,
    master_deletes,
    new_lines,
    order_edits,
    orders,
    replay,
    totals,
)
from tillhouse.operators.constraints import OUTCOME, is_not_rejected
from tillhouse.operators.daily_revenue import build_daily_revenue_table
from tillhouse.operators.edits import Edits, append_edit, conform_to_schema
from tillhouse.operators.requests import (
    split_changes_and_lines,
    filter_journal_to_batch_range,
    filter_by_kind,
    deduplicate_requests,
)
from tillhouse.operators.status_history import (
    build_initial_versions,
    build_history_edit,
)
from tillhouse.operators.stock import (
    INSUFFICIENT_STOCK,
    compute_batch_demand,
    validate_lines,
)
from tillhouse.plans.joins import union_all, anti_join
from tillhouse.plans.scratch import materialize, scratch_scope
from tillhouse.schema import (
    CHANGE_FEED,
    CHANGE_JOURNAL,
    DAILY_REVENUE,
    DELETE_CUSTOMER,
    DELETE_LINE,
    DELETE_ORDER,
    INSERT_ORDER,
    LINE_FEED,
    LINE_JOURNAL,
    ORDER_EDIT_JOURNAL,
    ORDER_EDITS,
    ORDER_ITEMS,
    STATUS_HISTORY,
    STATUS_HISTORY_JOURNAL,
    STOCK_TRANSFERS,
    STOCKS,
    UPDATE_ORDER,
    PENDING_REQUESTS,
    Table,
)
from tillhouse.warehouse import Snapshot, Warehouse

ChangeHandler = Callable[[Snapshot, DataFrame], Edits]


class BatchRejectedError(RuntimeError):
    """An atomic batch was rejected. The message is the rejection reason."""


class InsufficientStockError(BatchRejectedError):
    """The batch was rejected due to insufficient stock."""


class PartiallyAppliedError(RuntimeError):
    """Another job applied a request but skipped effects this job requires. Nothing was written."""


def get_unprocessed_requests(
    db: Snapshot, requests: DataFrame, journal: Table, skips: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated requests that are not yet in the journal.

    Raises `PartiallyAppliedError` if a request was applied without an effect not listed in `skips`.
    """
    if journal.name in db:
        journal_entries = filter_journal_to_batch_range(db[journal.name], requests)
        if "skipped" in journal_entries.columns:
            _raise_if_partially_applied(
                journal_entries.join(requests, "seq", "left_semi"), skips
            )
        requests = requests.join(journal_entries, "seq", "left_anti")
    return materialize(deduplicate_requests(requests))


@scratch_scope()
def apply_once(
    warehouse: Warehouse,
    requests: DataFrame,
    journal: Table,
    rule: ChangeHandler,
    skips: Sequence[str] = (),
) -> Snapshot:
    """Apply `rule` to the unprocessed requests and commit its edits.

    The rule must add the requests to the journal. `skips` lists the effects of a sale or deletion
    that the rule does not apply.
    """
    db = warehouse.snapshot()
    unprocessed = get_unprocessed_requests(db, requests, journal, skips)
    if unprocessed.isEmpty():
        return db
    edits = rule(db, unprocessed)
    if skips:
        is_partial = lit(journal == LINE_JOURNAL) | (col(OUTCOME) == orders.DELETED)
        skipped_effects = when(is_partial, lit(list(skips)))
        edits[journal.name] = edits[journal.name].withColumn("skipped", skipped_effects)
    return warehouse.commit(db, edits)


def insert_orders(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Apply the `insert_order` requests."""
    return _apply_changes(warehouse, changes, [INSERT_ORDER], orders.insert_orders)


def ship_orders(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Apply the `update_order` requests."""
    return _apply_changes(warehouse, changes, [UPDATE_ORDER], orders.ship_orders)


def update_orders(warehouse: Warehouse, updates: DataFrame) -> Snapshot:
    """Update fields of existing orders and log the outcomes in `order_edit_journal`."""
    requests = conform_to_schema(updates, ORDER_EDITS)
    return apply_once(
        warehouse, requests, ORDER_EDIT_JOURNAL, order_edits.update_orders
    )


def delete_customers(
    warehouse: Warehouse, changes: DataFrame, restock: bool = True
) -> Snapshot:
    """Apply the `delete_customer` requests, optionally returning the units to stock."""
    rule = partial(deletes.delete_customers, restock=restock)
    return _apply_changes(
        warehouse, changes, [DELETE_CUSTOMER], rule, _get_skipped_stock_tables(restock)
    )


def delete_orders(
    warehouse: Warehouse, changes: DataFrame, restock: bool = True
) -> Snapshot:
    """Apply the `delete_order` requests, optionally returning the units to stock."""
    rule = partial(deletes.delete_orders, restock=restock)
    return _apply_changes(
        warehouse, changes, [DELETE_ORDER], rule, _get_skipped_stock_tables(restock)
    )


def delete_order_lines(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Apply the `delete_line` requests."""
    return _apply_changes(warehouse, changes, [DELETE_LINE], deletes.delete_order_lines)


@scratch_scope()
def delete_master_records(warehouse: Warehouse, requests: DataFrame) -> Snapshot:
    """Delete the requested rows if unreferenced, and log the outcomes in `master_deletions`."""
    db = warehouse.snapshot()
    return warehouse.commit(db, master_deletes.delete_master_records(db, requests))


def apply_order_changes(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Apply inserts, updates and deletes in order, to the orders and customers tables only."""
    kinds = [INSERT_ORDER, UPDATE_ORDER, DELETE_ORDER, DELETE_CUSTOMER]
    skips = [ORDER_ITEMS.name, STOCKS.name]
    return _apply_changes(
        warehouse, changes, kinds, lifecycle.apply_order_changes, skips
    )


def reserve_stock(warehouse: Warehouse, lines: DataFrame) -> Snapshot:
    """Reserve stock for new lines without adding them to their orders."""
    skips = [ORDER_ITEMS.name, *totals.TOTALS_AND_POINTS]
    return _apply_lines(warehouse, lines, new_lines.reserve_stock, skips)


@scratch_scope()
def transfer_stock(warehouse: Warehouse, moves: DataFrame, plan: str) -> Snapshot:
    """Apply a named transfer plan, unless it is already recorded in `stock_transfers`."""
    db = warehouse.snapshot()
    if not db[STOCK_TRANSFERS.name].where(col("plan") == plan).isEmpty():
        return db
    moves = materialize(moves.withColumn("plan", lit(plan)))
    log_edits = {STOCK_TRANSFERS.name: append_edit(moves)}
    return warehouse.commit(db, transfers.transfer_stock(db, moves) | log_edits)


def insert_order_lines(
    warehouse: Warehouse, lines: DataFrame, whole_orders: bool = False
) -> Snapshot:
    """Insert new lines with all their effects, either per line or atomically per order."""
    rule = partial(new_lines.insert_order_lines, whole_orders=whole_orders)
    return _apply_lines(warehouse, lines, rule)


def insert_all_lines_or_none(
    warehouse: Warehouse, lines: DataFrame, raise_on_shortage: bool = False
) -> DataFrame:
    """Insert a batch of lines atomically. Nothing is written if any line is rejected.

    Returns a row per requested store and product, with a `fits` flag and stock before and after.
    With `raise_on_shortage`, a rejected batch raises `BatchRejectedError` instead.
    """
    db = warehouse.snapshot()
    unprocessed = get_unprocessed_requests(
        db, conform_to_schema(lines, LINE_FEED), LINE_JOURNAL
    )
    demand = materialize(compute_batch_demand(db, unprocessed))
    batch_accepted = demand.where(~col("fits")).isEmpty()
    if batch_accepted:
        warehouse.commit(db, new_lines.insert_in_stock_lines(db, unprocessed))
    elif raise_on_shortage:
        invalid_lines = validate_lines(db, unprocessed).where(~is_not_rejected())
        reason = (
            invalid_lines.agg(min_by(OUTCOME, "seq")).first()[0] or INSUFFICIENT_STOCK
        )
        error_class = (
            InsufficientStockError
            if reason == INSUFFICIENT_STOCK
            else BatchRejectedError
        )
        raise error_class(reason)
    stock_after = col("stock_before") - (col("units") if batch_accepted else 0)
    result_columns = {"batch_accepted": lit(batch_accepted), "stock_after": stock_after}
    return demand.withColumns(result_columns).drop("units")


def add_sold_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    refreshes: Collection[str] = totals.TOTALS_AND_POINTS,
) -> Snapshot:
    """Append late-arriving sales lines and refresh derived columns, leaving stock unchanged."""
    rule = partial(new_lines.add_sold_lines, refreshes=refreshes)
    stale_columns = [
        column for column in totals.TOTALS_AND_POINTS if column not in refreshes
    ]
    return _apply_lines(warehouse, lines, rule, [STOCKS.name, *stale_columns])


@scratch_scope()
def replay_feeds(
    warehouse: Warehouse, changes: DataFrame, lines: DataFrame, complete: bool = True
) -> Snapshot:
    """Update all tables from both feeds, as if the requests were applied sequentially.

    Unless the feeds are `complete`, the lagging feed may still deliver earlier requests. Requests
    beyond its highest `seq` are therefore deferred to `waiting_requests` until a later call.
    """
    db = warehouse.snapshot()
    deferred_changes, deferred_lines = split_changes_and_lines(
        db[PENDING_REQUESTS.name]
    )
    changes = conform_to_schema(changes, CHANGE_FEED).union(deferred_changes)
    lines = conform_to_schema(union_all([lines, deferred_lines]), LINE_FEED)
    feeds = [
        get_unprocessed_requests(db, changes, CHANGE_JOURNAL),
        get_unprocessed_requests(db, lines, LINE_JOURNAL),
    ]
    watermarks = [feed.agg(F.max("seq")).first()[0] for feed in feeds]
    if watermarks == [None, None]:
        return db
    if not complete and None in watermarks:
        return warehouse.commit(db, {PENDING_REQUESTS.name: union_all(feeds)})
    is_ready = lit(True) if complete else col("seq") <= min(watermarks)
    edits = replay.replay(db, *(feed.where(is_ready) for feed in feeds))
    return warehouse.commit(
        db, edits | {PENDING_REQUESTS.name: union_all(feeds).where(~is_ready)}
    )


def apply_deferred_requests(warehouse: Warehouse) -> Snapshot:
    """Apply the requests deferred by `replay_feeds`. Call only after both feeds have ended."""
    return replay_feeds(
        warehouse, *split_changes_and_lines(warehouse.snapshot()[PENDING_REQUESTS.name])
    )


@scratch_scope()
def repair_totals_and_points(warehouse: Warehouse) -> Snapshot:
    """Correct stale order totals and loyalty points, and list them in the `repairs` table."""
    db = warehouse.snapshot()
    return warehouse.commit(db, totals.repair_totals_and_points(db))


def track_daily_revenue(warehouse: Warehouse) -> Snapshot:
    """Write the `daily_revenue` table. Later commits incrementally merge the days they affect."""
    db = warehouse.snapshot()
    return warehouse.commit(db, {DAILY_REVENUE.name: build_daily_revenue_table(db)})


def record_status_history(warehouse: Warehouse, changes: DataFrame) -> Snapshot:
    """Record the `update_order` requests in the `status_history` table.

    An order's history is seeded from its stored state, so run this before `ship_orders`.
    """
    db = warehouse.snapshot()
    untracked_orders = anti_join(db.orders, db[STATUS_HISTORY.name], "order_id")
    warehouse.commit(
        db, {STATUS_HISTORY.name: append_edit(build_initial_versions(untracked_orders))}
    )

    def build_edits(db: Snapshot, updates: DataFrame) -> Edits:
        return {
            STATUS_HISTORY.name: build_history_edit(db[STATUS_HISTORY.name], updates),
            STATUS_HISTORY_JOURNAL.name: append_edit(updates),
        }

    updates = conform_to_schema(filter_by_kind(changes, UPDATE_ORDER), CHANGE_FEED)
    return apply_once(warehouse, updates, STATUS_HISTORY_JOURNAL, build_edits)


def _raise_if_partially_applied(
    journal_entries: DataFrame, skips: Sequence[str]
) -> None:
    missing_effects = array_except("skipped", lit(list(skips)).cast("array<string>"))
    partially_applied = journal_entries.where(
        col("skipped").isNotNull() & (size(missing_effects) > 0)
    )
    if entry := partially_applied.select(
        "seq", array_join(missing_effects, ", ")
    ).first():
        raise PartiallyAppliedError(
            "Request {} was applied without changing {}".format(*entry)
        )


def _get_skipped_stock_tables(restock: bool) -> list[str]:
    return [] if restock else [STOCKS.name]


def _apply_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    kinds: Sequence[str],
    rule: ChangeHandler,
    skips: Sequence[str] = (),
) -> Snapshot:
    requests = conform_to_schema(filter_by_kind(changes, *kinds), CHANGE_FEED)
    return apply_once(warehouse, requests, CHANGE_JOURNAL, rule, skips)


def _apply_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    rule: ChangeHandler,
    skips: Sequence[str] = (),
) -> Snapshot:
    return apply_once(
        warehouse, conform_to_schema(lines, LINE_FEED), LINE_JOURNAL, rule, skips
    )
