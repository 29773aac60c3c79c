"""A shop dataset small enough to compute expected results by hand. All names are synthetic."""

from __future__ import annotations

from decimal import Decimal

from tillhouse.schema import ORDERS, PRODUCTS, STOCKS


def line(
    order_id, product_id, quantity, list_price="10.00", discount="0", **extra_columns
) -> dict:
    """Build an order line, converting the price and discount from strings to decimals."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "list_price": list_price and Decimal(list_price),
        "discount": discount and Decimal(discount),
        **extra_columns,
    }


def with_seq_numbers(
    requests: list[dict], start: int = 1, **shared_columns
) -> list[dict]:
    """Return the requests with consecutive `seq` values and any shared columns added."""
    return [
        {"seq": seq, **shared_columns, **request}
        for seq, request in enumerate(requests, start)
    ]


def _make_rows(columns: list[str], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]


SMALL_SHOP = {
    "brands": _make_rows(["brand_id", "brand_name"], (1, "Acme")),
    "categories": _make_rows(
        ["category_id", "category_name"], (1, "Road"), (2, "Kids")
    ),
    "stores": _make_rows(["store_id", "store_name"], (1, "North"), (2, "South")),
    "staffs": _make_rows(
        ["staff_id", "store_id", "manager_id"], (1, 1, None), (2, 1, 1), (3, 2, 1)
    ),
    "customers": _make_rows(
        ["customer_id", "first_name", "last_name"],
        (1, "Ada", "Lee"),
        (2, "Bo", "Kim"),
        (3, "Cy", "Roy"),
        (4, "Di", "Fox"),
    ),
    "products": _make_rows(
        PRODUCTS.columns,
        (1, "Alpha", 2016, Decimal("379.99"), 1, 1),
        (2, "Beta", 2016, Decimal("749.99"), 1, 1),
        (3, 'Wheel 16"', 2017, Decimal("10.05"), 2, 1),
        (4, "Alpha", 2018, Decimal("25.00"), 2, 1),
    ),
    "stocks": _make_rows(STOCKS.columns, (1, 1, 27), (1, 2, 5), (1, 3, 0), (2, 1, 14)),
    "orders": _make_rows(
        ORDERS.source_columns,
        (1, 1, 4, "2016-01-01", "2016-01-03", "2016-1-3", 1, 1),
        (2, 2, 4, "2016-01-31", "2016-02-02", "2016-03-01", 2, 1),
        (3, 99, 3, "2016-01-15", "2016-01-17", None, 2, 1),
        (4, 4, 1, "2016-02-01", "2016-02-03", "0000-00-00", 3, 2),
        (5, 1, 2, "2016-02-10", "2016-02-12", None, 1, 1),
    ),
    "order_items": [
        line(1, 1, 2, "379.99", "0.10"),
        line(1, 2, 1, "749.99", "0.10"),
        line(2, 3, 1, "10.05", "0.10"),
        line(2, 3, 1, "10.05", "0.10"),
        line(2, 4, 1, "16.87"),
        line(3, 2, 3, "749.99"),
        line(4, 4, 1, "25.00"),
    ],
}
