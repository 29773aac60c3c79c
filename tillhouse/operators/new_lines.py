"""Rules for new order lines. Each takes lines with a unique `seq` and journals their outcome."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.database import Database
from tillhouse.operators.constraints import accept_remaining, reject_where
from tillhouse.operators.edits import Edits, append_edit
from tillhouse.operators.stock import (
    ACCEPTED,
    UNKNOWN_ORDER,
    admit_lines,
    admit_whole_orders,
    is_accepted,
    decrement_stock,
    with_store_and_customer,
)
from tillhouse.operators.totals import TOTALS_AND_POINTS, refresh_after_sales
from tillhouse.plans.scratch import materialize
from tillhouse.schema import LINE_JOURNAL, ORDER_ITEMS


def reserve_stock(db: Database, lines: DataFrame) -> Edits:
    """Deduct each line's quantity from the stock of its order's store, or reject the line."""
    outcomes = materialize(admit_lines(db, lines))
    return {LINE_JOURNAL.name: append_edit(outcomes)} | decrement_stock(
        db, outcomes.where(is_accepted())
    )


def insert_order_lines(
    db: Database, lines: DataFrame, whole_orders: bool = False
) -> Edits:
    """Validate and append lines, decrement stock, and refresh order totals and loyalty points.

    With `whole_orders`, one failing line rejects all new lines of its order.
    """
    outcomes = materialize(
        (admit_whole_orders if whole_orders else admit_lines)(db, lines)
    )
    return _append_accepted_lines(db, outcomes, TOTALS_AND_POINTS) | decrement_stock(
        db, outcomes.where(is_accepted())
    )


def insert_in_stock_lines(db: Database, lines: DataFrame) -> Edits:
    """Insert a batch that `stock.compute_batch_demand` has shown to be fully in stock.

    Stock, order totals and loyalty points are updated as in `insert_order_lines`.
    """
    accepted = materialize(
        accept_remaining(with_store_and_customer(db, lines), ACCEPTED)
    )
    return _append_accepted_lines(db, accepted, TOTALS_AND_POINTS) | decrement_stock(
        db, accepted
    )


def add_sold_lines(
    db: Database, lines: DataFrame, refreshes: Collection[str] = TOTALS_AND_POINTS
) -> Edits:
    """Append lines whose goods have already left the store, skipping stock and product checks."""
    validated = reject_where(
        with_store_and_customer(db, lines), col("store_id").isNull(), UNKNOWN_ORDER
    )
    return _append_accepted_lines(
        db, materialize(accept_remaining(validated, ACCEPTED)), refreshes
    )


def _append_accepted_lines(
    db: Database, outcomes: DataFrame, refreshes: Collection[str]
) -> Edits:
    accepted = outcomes.where(is_accepted())
    edits = {
        LINE_JOURNAL.name: append_edit(outcomes),
        ORDER_ITEMS.name: append_edit(accepted),
    }
    return edits | refresh_after_sales(db, accepted, refreshes)
