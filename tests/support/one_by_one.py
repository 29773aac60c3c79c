"""Row-by-row reference implementations of the change rules and the import."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from copy import deepcopy
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from tests.support.tables import Rows
from tillhouse.schema import ORDER_DATE_COLUMNS, ORDER_ITEMS, ORDERS, TABLES, Field

CENT = Decimal("0.01")
INSUFFICIENT_STOCK = "Insufficient stock quantity"


def to_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def deduplicate_and_sort_by_seq(requests: Rows) -> Rows:
    """Return one request per `seq`, in ascending `seq` order."""
    return [request for _, request in sorted({r["seq"]: r for r in requests}.items())]


class ReferenceShop:
    """In-memory model of the tables. Each request kind has a method that applies it and returns its outcome."""

    def __init__(self, tables: dict[str, Rows]):
        tables = deepcopy(tables)
        self.known = {
            name: {row[TABLES[name].primary_key] for row in tables[name]}
            for name in ("stores", "staffs", "products")
        }
        self.customers = {row["customer_id"]: row for row in tables["customers"]}
        self.orders = {row["order_id"]: self._dated(row) for row in tables["orders"]}
        self.lines = defaultdict(list)
        self.stocks = defaultdict(list)
        for row in tables["order_items"]:
            self.lines[row["order_id"]].append(row)
        for row in tables["stocks"]:
            row["before"] = row["quantity"]
            self.stocks[row["store_id"], row["product_id"]].append(row)
        self.ever_ordered = defaultdict(set)
        for order_id, order in self.orders.items():
            self.ever_ordered[order["customer_id"]].add(order_id)
            self._refresh_total(order_id)
        for customer_id in self.customers:
            self._refresh_points(customer_id)
        self.change_outcomes, self.line_outcomes = {}, {}

    def table(self, name: str) -> Rows:
        if name in ("customers", "orders"):
            return list(getattr(self, name).values())
        groups = self.stocks if name == "stocks" else self.lines
        return [row for group in groups.values() for row in group]

    def replay(self, changes: Rows = (), lines: Rows = ()) -> ReferenceShop:
        for request in sorted(
            deduplicate_and_sort_by_seq(changes) + deduplicate_and_sort_by_seq(lines),
            key=lambda r: r["seq"],
        ):
            if "kind" in request:
                self.change_outcomes[request["seq"]] = getattr(self, request["kind"])(
                    request
                )
            else:
                self.line_outcomes[request["seq"]] = self.insert_lines([request])[0]
        return self

    def insert_whole_orders(self, lines: Rows) -> ReferenceShop:
        lines_by_order = defaultdict(list)
        for line in deduplicate_and_sort_by_seq(lines):
            lines_by_order[line["order_id"] or ("alone", line["seq"])].append(line)
        for order_lines in lines_by_order.values():
            for line, outcome in zip(order_lines, self.insert_lines(order_lines)):
                self.line_outcomes[line["seq"]] = outcome
        return self

    def insert_lines(self, lines: Rows) -> list[str]:
        """Atomically insert the lines of one order and return the outcome of each."""
        for index, line in enumerate(lines):
            if error := self._fault(line):
                for applied_line in lines[:index]:
                    self._move_stock(applied_line, +1)
                return [error if other is line else "order_refused" for other in lines]
            self._move_stock(line, -1)
        order_id = lines[0]["order_id"]
        self.lines[order_id] += lines
        self._refresh_total(order_id)
        self._refresh_points(self.orders[order_id]["customer_id"])
        return ["accepted"] * len(lines)

    def insert_order(self, request: dict) -> str:
        if any(request.get(name) is None for name in ORDERS.required_columns):
            return "missing_value"
        if any(
            request[key.name] not in self.known[key.parent]
            for key in ORDERS.foreign_keys
        ):
            return "missing_parent"
        if request["order_id"] in self.orders:
            return "duplicate_key"
        order = self.orders[request["order_id"]] = self._dated(request) | {
            "total_amount": 0
        }
        self.ever_ordered[order["customer_id"]].add(order["order_id"])
        if order["order_status"] in (1, 2, 3, 4):
            order["shipped_date"] = (
                order["required_date"] if order["order_status"] == 4 else None
            )
        return "inserted"

    def update_order(self, request: dict) -> str:
        order = self.orders.get(request["order_id"])
        if order is None:
            return "not_found"
        shipped_date = to_date(request["shipped_date"])
        if shipped_date and not order["shipped_date"] and order["order_status"] != 3:
            order["order_status"] = 4
        elif request["order_status"] is not None:
            order["order_status"] = request["order_status"]
        order["shipped_date"] = shipped_date
        return "updated"

    def edit_order(self, edit: dict) -> dict:
        """Apply a partial update to an order and return its journal entry."""
        edit, editable_columns = self._dated(edit), ORDERS.source_columns[1:]
        columns = edit.get("assigned")
        if columns is None:
            columns = [name for name in editable_columns if edit.get(name) is not None]
        updates = {name: edit.get(name) for name in columns}
        order = self.orders.get(edit["order_id"])
        if order is None:
            order = {"order_id": edit["order_id"]}
            outcome = "not_found"
        elif not set(columns) <= set(editable_columns):
            outcome = "unknown_column"
        elif any(updates[name] is None for name in columns if ORDERS[name].required):
            outcome = "missing_value"
        elif any(
            updates[n] not in self.known[ORDERS[n].parent]
            for n in columns
            if ORDERS[n].parent
        ):
            outcome = "missing_parent"
        else:
            is_newly_shipped = updates.get("shipped_date") and not order["shipped_date"]
            order |= updates | (
                {"order_status": 4}
                if is_newly_shipped and order["order_status"] != 3
                else {}
            )
            outcome = "updated"
        return order | {"seq": edit["seq"], "outcome": outcome}

    def delete_line(self, request: dict) -> str:
        values = [request[name] for name in ORDER_ITEMS.columns]
        order_lines = self.lines[request["order_id"]]
        matches = [
            line
            for line in order_lines
            if [line[name] for name in ORDER_ITEMS.columns] == values
        ]
        if None in values or not matches:
            return "not_found"
        for line in matches:
            self._move_stock(line, +1)
            order_lines.remove(line)
        return "deleted"

    def delete_order(self, request: dict) -> str:
        if request["order_id"] not in self.orders:
            return "not_found"
        for line in self.lines.pop(request["order_id"], []):
            self._move_stock(line, +1)
        del self.orders[request["order_id"]]
        return "deleted"

    def delete_customer(self, request: dict) -> str:
        if self.customers.pop(request["customer_id"], None) is None:
            return "not_found"
        for order in self._orders_of(request["customer_id"]):
            self.delete_order(order)
        return "deleted"

    def _fault(self, line: dict) -> str | None:
        if line["order_id"] not in self.orders:
            return "unknown_order"
        if (
            line["product_id"] is not None
            and line["product_id"] not in self.known["products"]
        ):
            return "unknown_product"
        stock_levels = [row["quantity"] for row in self._stock_rows(line)]
        if len(stock_levels) > 1:
            return "duplicate_stock"
        if (
            not stock_levels
            or None in (stock_levels[0], line["quantity"])
            or stock_levels[0] < line["quantity"]
        ):
            return INSUFFICIENT_STOCK
        return None

    def _stock_rows(self, line: dict) -> Rows:
        store_id = self.orders.get(line["order_id"], {}).get("store_id")
        return self.stocks.get((store_id, line["product_id"]), [])

    def _move_stock(self, line: dict, sign: int) -> None:
        for row in self._stock_rows(line):
            if row["quantity"] is not None:
                row["quantity"] += sign * (line["quantity"] or 0)

    def _orders_of(self, customer_id: int) -> Rows:
        orders = (
            self.orders.get(order_id) for order_id in self.ever_ordered[customer_id]
        )
        return [
            order for order in orders if order and order["customer_id"] == customer_id
        ]

    def _refresh_total(self, order_id: int) -> None:
        amount = self._amount(self.lines[order_id])
        self.orders[order_id]["total_amount"] = amount and amount.quantize(
            CENT, ROUND_HALF_UP
        )

    def _refresh_points(self, customer_id: int) -> None:
        if customer_id in self.customers:
            orders = self._orders_of(customer_id)
            spend = self._amount(
                [line for o in orders for line in self.lines[o["order_id"]]]
            )
            fractional_points = spend and (spend / 10).quantize(CENT, ROUND_HALF_UP)
            points = fractional_points and fractional_points.to_integral(
                ROUND_HALF_EVEN
            )
            self.customers[customer_id]["loyalty_point"] = points

    @staticmethod
    def _amount(lines: Rows) -> Decimal | None:
        factors = [
            (line["quantity"], line["list_price"], line["discount"]) for line in lines
        ]
        non_null_factors = [line for line in factors if None not in line]
        net_amounts = [
            quantity * price * (1 - discount)
            for quantity, price, discount in non_null_factors
        ]
        return None if lines and not net_amounts else sum(net_amounts, Decimal(0))

    @staticmethod
    def _dated(order: dict) -> dict:
        return order | {name: to_date(order.get(name)) for name in ORDER_DATE_COLUMNS}


def expected_import_outcomes(lines: Rows) -> dict[tuple[str, int, int], str]:
    """Return the import outcome of each record, keyed by (table name, file id, line number)."""
    headers = {
        row["file_id"]: _split_csv_line(row["line_text"])
        for row in lines
        if row["line_no"] == 1
    }
    outcomes, loaded_keys = {}, {}
    for name, table in TABLES.items():
        valid_records = {}
        for row in lines:
            if (
                row["table_name"] != name
                or row["line_no"] == 1
                or row["line_text"] in ("", "\r")
            ):
                continue
            location = (name, row["file_id"], row["line_no"])
            header, fields = headers.get(row["file_id"], []), _split_csv_line(
                row["line_text"]
            )
            values = {
                n: None if text in ("", "NULL") else text
                for n, text in zip(header, fields)
            }
            if sorted(header) != sorted(table.source_columns) or len(fields) != len(
                header
            ):
                outcomes[location] = "malformed"
            elif not all(
                _is_valid_for_field(values[field.name], field)
                for field in table.source_fields
            ):
                outcomes[location] = "bad_value"
            elif any(values[column] is None for column in table.required_columns):
                outcomes[location] = "missing_value"
            else:
                valid_records[location] = {
                    n: int(v) for n, v in values.items() if v and n.endswith("_id")
                }
        while True:
            loaded_keys[name] = {
                ids.get(table.primary_key) for ids in valid_records.values()
            } | {None}
            orphans = [
                location
                for location, ids in valid_records.items()
                if any(
                    ids.get(f.name) not in loaded_keys[f.parent]
                    for f in table.foreign_keys
                )
            ]
            if not orphans:
                break
            for location in orphans:
                outcomes[location] = "missing_parent"
                del valid_records[location]
        seen_keys = set()
        for location, ids in sorted(valid_records.items()):
            key = ids[table.primary_key] if table.unique else location
            outcomes[location] = "duplicate_key" if key in seen_keys else "loaded"
            seen_keys.add(key)
    return outcomes


def _split_csv_line(line: str) -> list[str]:
    """Split a CSV line into fields, returning an empty list if its quoting is malformed."""
    line = line.removesuffix("\r").replace("\r", "?")
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)*', line + ","):
        return []
    return next(csv.reader([line]), [])


def _is_valid_for_field(text: str | None, field: Field) -> bool:
    if text is None:
        return True
    if field.length:
        return len(text) <= field.length
    if field.source_type in ("int", "bigint"):
        limit = 2**31 if field.source_type == "int" else 2**63
        return bool(re.fullmatch("-?[0-9]+", text)) and -limit <= int(text) < limit
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return False
    precision, scale = map(int, re.findall("[0-9]+", field.type))
    rounded = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=10_000)
    )
    return abs(rounded) < 10 ** (precision - scale)
