"""Transfer surplus stock to stores that would otherwise reject pending order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.analytics.inventory import get_recent_lines
from tillhouse.database import Database
from tillhouse.operators.edits import Edits, append_edit, upsert_edit
from tillhouse.operators.stock import get_stock_positions, with_store_and_customer
from tillhouse.plans.joins import semi_join, union_all
from tillhouse.plans.ordered import OrderedGroups, latest, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import STOCK_KEY, STOCK_MOVEMENTS, STOCKS

SALES_WINDOW_DAYS = 90


def plan_transfers(
    db: Database, lines: DataFrame, as_of: date, reserve_days: int = 7
) -> DataFrame:
    """Plan stock transfers between stores to cover pending lines, which must have a unique `seq`.

    A source store retains enough stock for its own pending lines plus `reserve_days` of sales at
    its recent rate, so a transfer never causes a rejection there. If a product's surplus cannot
    cover all shortages, the smallest shortages are filled first.

    Each product's surpluses and shortages are mapped to intervals by cumulative sum, and each
    overlap becomes a transfer. This yields fewer transfers than stores and avoids a cross join.
    """
    balances = materialize(_compute_stock_balances(db, lines, as_of, reserve_days))
    # The largest surplus and the smallest shortage come first.
    ordered_balances = OrderedGroups.of(
        balances, ["product_id", "gives"], [desc("balance"), "store_id"]
    )
    with_offsets = ordered_balances.before(start=total(F.abs("balance"))).rows
    interval = struct("store_id", (col("start") + F.abs("balance")).alias("end"))
    interval_starts = with_offsets.groupBy("product_id", "start").agg(
        F.max(when(col("gives"), interval)).alias("next_giver"),
        F.max(when(~col("gives"), interval)).alias("next_taker"),
    )
    overlaps = OrderedGroups.of(
        materialize(interval_starts), ["product_id"], ["start"]
    ).through(giver=latest(col("next_giver")), taker=latest(col("next_taker")))
    transfers = overlaps.rows.dropna(subset=["giver", "taker"]).select(
        "product_id",
        col("giver.store_id").alias("from_store_id"),
        col("taker.store_id").alias("to_store_id"),
        (least("giver.end", "taker.end") - col("start")).alias("units"),
    )
    return transfers.where("units > 0")


def transfer_stock(db: Database, transfers: DataFrame) -> Edits:
    """Return the edits that apply planned transfers, inserting stock rows where none exist."""
    directions = (("from_store_id", -col("units")), ("to_store_id", col("units")))
    deltas = union_all(
        transfers.select(
            col(store_col).alias("store_id"), "product_id", units.alias("units")
        )
        for store_col, units in directions
    )
    movements = deltas.groupBy(*STOCK_KEY).agg(F.sum("units").alias("units"))
    stocks = movements.join(
        semi_join(db.stocks, movements, STOCK_KEY), list(STOCK_KEY), "left"
    )
    updated_stocks = stocks.withColumn(
        "quantity", coalesce("quantity", lit(0)) + col("units")
    )
    return {
        STOCKS.name: upsert_edit(updated_stocks),
        STOCK_MOVEMENTS.name: append_edit(movements),
    }


def _compute_stock_balances(
    db: Database, lines: DataFrame, as_of: date, reserve_days: int
) -> DataFrame:
    """Return the surplus (positive `balance`) or shortage (negative) per known store and product.

    `gives` flags a surplus. Positions with null stock or duplicate stock rows are unreliable and
    are excluded.
    """
    pending_lines = (
        with_store_and_customer(db, lines)
        .select(*STOCK_KEY, "seq", "quantity")
        .dropna()
    )
    ordered_lines = OrderedGroups.of(materialize(pending_lines), STOCK_KEY, ["seq"])
    input_dfs = [
        get_stock_positions(db.stocks),
        ordered_lines.through(demand=total(col("quantity"))).rows.select(
            *STOCK_KEY, "demand"
        ),
        get_recent_lines(db, as_of, SALES_WINDOW_DAYS).select(*STOCK_KEY, "quantity"),
    ]
    zero = lit(0)
    remaining_stock = coalesce(F.max("stock"), zero) - greatest(F.max("demand"), zero)
    safety_stock = ceil(
        greatest(F.sum("quantity"), zero) * reserve_days / SALES_WINDOW_DAYS
    )
    balance = (
        when(count("stock_rows") > count("stock"), 0)
        .when((remaining_stock < 0) & (count("demand") > 0), remaining_stock)
        .otherwise(greatest(remaining_stock - safety_stock, zero))
    )
    balances = union_all(input_dfs).groupBy(*STOCK_KEY).agg(balance.alias("balance"))
    nonzero_balances = semi_join(balances.where("balance != 0"), db.stores, "store_id")
    return nonzero_balances.withColumn("gives", col("balance") > 0)
