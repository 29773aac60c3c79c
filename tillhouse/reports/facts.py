"""A denormalized fact table of order lines for BI tools, partitioned by order month."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.database import Database
from tillhouse.functions.conditions import any_of
from tillhouse.functions.dates import in_month, format_month
from tillhouse.functions.money import net_amount
from tillhouse.plans.joins import lookup
from tillhouse.sources.versioned import StoredTable, VersionedFolder

SALES_FACTS = "sales_facts"
UNKNOWN_ORDER_LINES = "unknown_order_lines"

# Each month is a `yyyy-MM` string, or None for orders with a null order date.
Months = Collection[str | None]

_UNDATED_PARTITION = "undated"
_ORDER_COLUMNS = (
    "customer_id",
    "store_id",
    "order_status",
    "order_date",
    "shipped_date",
)
_PRODUCT_COLUMNS = ("product_name", "category_name", "brand_name")


def build_sales_facts(db: Database) -> DataFrame:
    """Enrich the lines of known orders with order, store, product, category and brand columns.

    The small dimension tables are joined to orders and products first, so the order lines go
    through only two joins.
    """
    orders = lookup(db.orders, db.stores.select("store_id", "store_name"), "store_id")
    orders = orders.withColumn("order_month", format_month("order_date"))
    products = lookup(
        lookup(db.products, db.categories, "category_id"), db.brands, "brand_id"
    )
    lines = lookup(
        db.order_items, products.select("product_id", *_PRODUCT_COLUMNS), "product_id"
    )
    return lookup(lines, orders, "order_id", "inner").select(
        "order_id",
        "product_id",
        "quantity",
        net_amount().alias("net_amount"),
        *_ORDER_COLUMNS,
        "store_name",
        *_PRODUCT_COLUMNS,
        "order_month",
    )


def publish_sales_facts(db: Database, output: VersionedFolder) -> None:
    """Publish a full refresh of the fact table, writing orphan order lines to a separate table."""
    base = output.latest()
    directory = output.new_directory(base)
    orphan_lines = lookup(
        db.order_items, db.orders.select("order_id"), "order_id", "left_anti"
    )
    tables = {
        SALES_FACTS: _write_month_partitions(
            build_sales_facts(db), output, f"{directory}/{SALES_FACTS}"
        ),
        UNKNOWN_ORDER_LINES: output.write(
            orphan_lines, f"{directory}/{UNKNOWN_ORDER_LINES}"
        ),
    }
    output.publish(base, tables)


def republish_months(db: Database, output: VersionedFolder, months: Months) -> None:
    """Overwrite the given month partitions, leaving the files of other partitions untouched."""
    base = output.latest()
    facts = build_sales_facts(
        db.with_orders(db.orders.where(any_of(map(_is_ordered_in_month, months))))
    )
    written = _write_month_partitions(
        facts, output, f"{output.new_directory(base)}/{SALES_FACTS}"
    )
    unchanged_paths = [
        path
        for path in base.tables[SALES_FACTS].rows
        if _parse_partition_month(path) not in months
    ]
    output.publish(
        base, {SALES_FACTS: replace(written, rows=[*unchanged_paths, *written.rows])}
    )


def read_sales_facts(
    output: VersionedFolder, months: Months | None = None
) -> DataFrame:
    """Read the published fact table, optionally pruned to the given month partitions."""
    table = output.latest().tables[SALES_FACTS]
    selected_paths = [
        path
        for path in table.rows
        if months is None or _parse_partition_month(path) in months
    ]
    return output.read(replace(table, rows=selected_paths))


def _write_month_partitions(
    facts: DataFrame, output: VersionedFolder, directory: str
) -> StoredTable:
    facts_with_month = facts.withColumn(
        "month", coalesce("order_month", lit(_UNDATED_PARTITION))
    )
    # Rebalance so a small partition is written as one file and a large one is split across tasks.
    return output.write(
        facts_with_month.hint("rebalance", "month"), directory, split_by="month"
    )


def _parse_partition_month(path: str) -> str | None:
    month = path.rpartition("=")[2]
    return None if month == _UNDATED_PARTITION else month


def _is_ordered_in_month(month: str | None) -> Column:
    if month is None:
        return col("order_date").isNull()
    return in_month("order_date", *map(int, month.split("-")))
