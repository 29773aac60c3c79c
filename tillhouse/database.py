"""A consistent view of the retail tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame

from tillhouse.operators.edits import (
    EDIT_COLUMN,
    Edits,
    apply_edits,
    conform_to_schema,
    is_edit,
)
from tillhouse.plans.id_filter import IdFilter
from tillhouse.plans.joins import lookup, semi_join
from tillhouse.schema import DECLARED_TABLES, TABLES


def _table_property(name: str) -> property:
    return property(lambda database: database[name], doc=f"The {name} table.")


class Database:
    """An immutable set of named DataFrames. Tables are opened lazily on first access."""

    brands = _table_property("brands")
    categories = _table_property("categories")
    stores = _table_property("stores")
    customers = _table_property("customers")
    staffs = _table_property("staffs")
    products = _table_property("products")
    orders = _table_property("orders")
    stocks = _table_property("stocks")
    order_items = _table_property("order_items")

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Database:
        """Create a database from the given DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def table_names(self) -> list[str]:
        return list(TABLES)

    def lines_with(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Inner join order lines to their orders, adding the given order and derived columns."""
        aliased_columns = (
            column.alias(name) for name, column in derived_columns.items()
        )
        orders = self.orders.select("order_id", *columns, *aliased_columns)
        return self.order_items.join(orders, "order_id")

    def candidates(self, name: str, id_filter: IdFilter) -> DataFrame:
        """Prefilter a table with `id_filter`. The result may include false positives."""
        return id_filter.candidates(self[name])

    def with_tables(self, **tables: DataFrame) -> Database:
        """Return a copy of this database with the given tables replaced."""
        return Database(lambda name: tables[name] if name in tables else self[name])

    def with_orders(self, orders: DataFrame) -> Database:
        """Return this database filtered to the given orders and their lines."""
        lines = lookup(
            self.order_items, orders.select("order_id"), "order_id", "left_semi"
        )
        return self.with_tables(orders=orders, order_items=lines)

    def with_orders_where(self, condition: Column) -> Database:
        """Return this database filtered to orders matching `condition`. See `for_joining`."""
        return self.for_joining(self.orders.where(condition))

    def for_joining(self, orders: DataFrame) -> Database:
        """Return this database filtered to `orders`, with lines prefiltered to reduce join shuffle.

        Some lines of other orders may remain until the join. `orders` is scanned once, eagerly.
        """
        lines = self.candidates("order_items", IdFilter.of(orders, "order_id"))
        return self.with_tables(orders=orders, order_items=lines)

    def near_orders(self, df: DataFrame) -> Database:
        """Prune stored partitions that contain no `order_id` from `df`. A no-op in this class."""
        return self

    def with_orders_in(self, df: DataFrame) -> Database:
        """Return this database filtered to the orders and lines whose `order_id` occurs in `df`."""
        pruned_db = self.near_orders(df)
        return self.with_tables(
            orders=semi_join(pruned_db.orders, df, "order_id"),
            order_items=semi_join(pruned_db.order_items, df, "order_id"),
        )

    def with_edits(self, edits: Edits) -> Database:
        """Return a view of this database with `edits` applied. Nothing is written."""

        def open_table(name: str) -> DataFrame:
            if name not in edits:
                return self[name]
            if not is_edit(edits[name]):
                return edits[name]
            table = DECLARED_TABLES[name]
            return apply_edits(
                self[name],
                conform_to_schema(edits[name], table, [EDIT_COLUMN]),
                table.key,
            )

        return Database(open_table)

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a Spark SQL temporary view."""
        for name in self.table_names():
            self[name].createOrReplaceTempView(prefix + name)
