"""Stock allocation for new order lines, and stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, when

from tillhouse.database import Database
from tillhouse.functions.conditions import is_true
from tillhouse.operators.constraints import (
    OUTCOME,
    accept_remaining,
    is_not_rejected,
    reject_where,
    reject_missing_parent,
)
from tillhouse.operators.edits import Edits, append_edit, upsert_edit
from tillhouse.operators.stock_claims import has_insufficient_stock, resolve_claims
from tillhouse.plans.joins import lookup, semi_join, union_all
from tillhouse.plans.ordered import OrderedGroups, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import ORDER_ITEMS, STOCK_KEY, STOCK_MOVEMENTS, STOCKS

# Possible outcomes of a new order line.
ACCEPTED = "accepted"
UNKNOWN_ORDER = "unknown_order"
UNKNOWN_PRODUCT = "unknown_product"
DUPLICATE_STOCK = "duplicate_stock"
INSUFFICIENT_STOCK = "Insufficient stock quantity"
ORDER_REJECTED = "order_refused"


def get_stock_positions(stocks: DataFrame) -> DataFrame:
    """Return the `stock_rows` count per store and product, with `stock` set only if it is 1."""
    row_count = count("*")
    return stocks.groupBy(*STOCK_KEY).agg(
        row_count.alias("stock_rows"),
        when(row_count == 1, F.max("quantity")).cast("bigint").alias("stock"),
    )


def with_store_and_customer(db: Database, lines: DataFrame) -> DataFrame:
    """Add the `store_id` and `customer_id` of each line's order; null if there is no such order."""
    orders = db.with_orders_in(lines).orders.select(
        "order_id", "store_id", "customer_id"
    )
    return lookup(lines, orders, "order_id")


def validate_lines(
    db: Database, lines: DataFrame, lines_with_store: DataFrame | None = None
) -> DataFrame:
    """Add `store_id` and `stock`, and reject lines that would fail in any processing order.

    If the lines already have a `store_id`, also pass them as `lines_with_store` to skip the lookup.
    """
    products = semi_join(db.products, lines, "product_id")
    positions = get_stock_positions(semi_join(db.stocks, lines, "product_id"))
    df = (
        with_store_and_customer(db, lines)
        if lines_with_store is None
        else lines_with_store
    )
    df = reject_where(df, col("store_id").isNull(), UNKNOWN_ORDER)
    df = reject_missing_parent(df, ORDER_ITEMS["product_id"], products, UNKNOWN_PRODUCT)
    df = reject_where(
        lookup(df, positions, STOCK_KEY), col("stock_rows") > 1, DUPLICATE_STOCK
    )
    df = reject_where(
        df, col("stock").isNull() | col("quantity").isNull(), INSUFFICIENT_STOCK
    )
    return df.drop("stock_rows")


def build_line_claims(validated: DataFrame) -> DataFrame:
    """Build one claim, with its own request id, for each line that passed validation."""
    quantity = col("quantity").cast("bigint")
    claim_columns = {"request": col("seq"), "need": quantity, "units": quantity}
    return validated.where(is_not_rejected()).withColumns(claim_columns)


def line_outcomes(validated: DataFrame, resolved_claims: DataFrame) -> DataFrame:
    """Return all lines with their final `outcome` and, if accepted, `stock_left`."""
    with_outcome = accept_remaining(
        reject_where(resolved_claims, has_insufficient_stock(), INSUFFICIENT_STOCK),
        ACCEPTED,
    )
    stock_left = when(~has_insufficient_stock(), col("level") - col("units")).alias(
        "stock_left"
    )
    invalid_lines = validated.where(~is_not_rejected())
    return union_all(
        [with_outcome.select(*validated.columns, stock_left), invalid_lines]
    )


def is_accepted() -> Column:
    return col(OUTCOME) == ACCEPTED


def admit_lines(db: Database, lines: DataFrame) -> DataFrame:
    """Accept or reject each new line individually, in order of its unique `seq`."""
    validated = materialize(validate_lines(db, lines))
    return line_outcomes(
        validated, resolve_claims(build_line_claims(validated), STOCK_KEY)
    )


def admit_whole_orders(db: Database, lines: DataFrame) -> DataFrame:
    """Accept or reject new lines atomically per order.

    Orders are processed by their lowest `seq`. In a rejected order, the first failing line has
    the rejection reason as its outcome, and the others have `order_refused`.
    """
    validated = materialize(validate_lines(db, lines))
    lines_with_order_id = validated.where(col("order_id").isNotNull())
    by_product = OrderedGroups.of(
        lines_with_order_id, ["order_id", "product_id"], ["seq"]
    )
    running_demand = by_product.through(wanted=total(col("quantity"))).rows

    resolved_claims = resolve_claims(
        materialize(_build_order_claims(running_demand)), ["store_id"]
    )
    stock_levels = resolved_claims.select("order_id", "product_id", "level")
    checked_lines = lookup(running_demand, stock_levels, ["order_id", "product_id"])
    checked_lines = materialize(
        reject_where(checked_lines, col("wanted") > col("level"), INSUFFICIENT_STOCK)
    )

    first_failures = (
        checked_lines.where(~is_not_rejected())
        .groupBy("order_id")
        .agg(F.min("seq").alias("failed_seq"))
    )
    outcome = (
        when(col("failed_seq").isNull(), ACCEPTED)
        .when(col("failed_seq") == col("seq"), col(OUTCOME))
        .otherwise(ORDER_REJECTED)
    )
    with_outcome = lookup(checked_lines, first_failures, "order_id").withColumn(
        OUTCOME, outcome
    )
    return with_outcome.select(*validated.columns).union(
        validated.where(col("order_id").isNull())
    )


def compute_batch_demand(db: Database, lines: DataFrame) -> DataFrame:
    """Compute a batch's demand per store and product, assuming every line is accepted.

    `peak_demand` is the maximum running total of the quantities and `units` is the final total.
    `fits` is true if all of the position's lines are valid and `stock_before` covers the peak.
    """
    by_position = OrderedGroups.of(
        materialize(validate_lines(db, lines)), STOCK_KEY, ["seq"]
    )
    running_demand = by_position.through(demand=total(col("quantity"))).rows
    peak_demand = F.max(when(col("quantity").isNotNull(), col("demand")))
    return running_demand.groupBy(*STOCK_KEY).agg(
        peak_demand.alias("peak_demand"),
        F.sum("quantity").alias("units"),
        F.max("stock").alias("stock_before"),
        is_true(every(is_not_rejected()) & (F.max("stock") >= peak_demand)).alias(
            "fits"
        ),
    )


def apply_stock_movements(db: Database, df: DataFrame, units: Column) -> Edits:
    """Add each row's `units` to every stock row of its store and product, and log the movements.

    All rows must refer to stocked products. Null stock stays null and null units count as 0.
    """
    movements = (
        df.groupBy(*STOCK_KEY).agg(F.sum(units).alias("units")).where("units != 0")
    )
    affected_stocks = lookup(db.stocks, movements, STOCK_KEY, "inner")
    return {
        STOCKS.name: upsert_edit(
            affected_stocks.withColumn("quantity", col("quantity") + col("units"))
        ),
        STOCK_MOVEMENTS.name: append_edit(movements),
    }


def decrement_stock(db: Database, sold_lines: DataFrame) -> Edits:
    """Subtract the sold quantities from stock. The lines must include `store_id`."""
    return apply_stock_movements(db, sold_lines, -col("quantity").cast("bigint"))


def _build_order_claims(running_demand: DataFrame) -> DataFrame:
    """Build one claim per order and product, whose `need` is the peak running demand.

    An order's invalid lines are collapsed into a single claim that always fails.
    """
    lines_with_store = running_demand.where(col("store_id").isNotNull())
    valid_product_id = when(is_not_rejected(), col("product_id")).alias("product_id")
    claims = lines_with_store.groupBy("store_id", "order_id", valid_product_id).agg(
        F.max(when(is_not_rejected(), col("stock")).otherwise(0)).alias("stock"),
        F.max(when(is_not_rejected(), col("wanted")).otherwise(1)).alias("need"),
        F.sum(when(is_not_rejected(), col("quantity")).otherwise(0)).alias("units"),
    )
    order_seqs = lines_with_store.groupBy("order_id").agg(F.min("seq").alias("seq"))
    return lookup(claims, order_seqs, "order_id", "inner").withColumn(
        "request", col("seq")
    )
