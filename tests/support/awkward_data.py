"""Generate a random extract with a high rate of edge cases.

Key cardinality is low, so requests conflict and ids are reused. One hot key holds about a third
of the rows. All names, contact details and malformed CSV lines are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import Rows
from tillhouse.schema import ORDER_DATE_COLUMNS, TABLES, Field, Table

EDGE_CASE_DATES = [
    None,
    "",
    "0000-00-00",
    "0000-1-1",
    "2017-02-29",
    "14/03/2017",
    " 2016-01-03",
    "2016-01-03\n",
    "2016-01-03 10:00:00",
    "2016",
    "٢٠١٦-01-03",
    "0001-1-1",
    "1582-10-10",
    "9999-12-31",
]
NAMES = [
    None,
    "",
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    'Say "hi", twice',
    "back\\slash",
    "null",
    "🙂" * 50,
]
EMAILS = [
    None,
    "",
    "none",
    "a@x.example",
    " A@X.example ",
    "é@x.example",
    "É@x.example",
]
PHONES = [
    None,
    "",
    "12-34",
    "(000) 111-2222",
    "000.111.2222",
    "000 333 4444",
    "٠٠٠١١١٢٢٢٢",
]
EDGE_CASE_NUMBERS = [
    "007",
    "-0",
    "+7",
    " 7",
    "7 ",
    "1e3",
    "7.",
    ".5",
    "7.0",
    "x",
    "٧",
    "2147483648",
    "9.99995",
    "9223372036854775808",
    "0" * 60 + "3",
    "1.005",
    "-1.005",
    "9999999999.995",
    "0." + "4" * 60,
]

MONTHS = [(2016, 1), (2016, 2), (2016, 6), (2017, 6), (2018, 12), (2019, 1)]
ORDER_IDS = [*range(1, 40), 571, 5_000_000_000]
CUSTOMER_IDS = [*range(1, 30), 123]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, Rows]:
        existing_lines = [
            self.line() | {"order_id": self.order_id()} for _ in range(300)
        ]
        new_lines = [self.line() for _ in range(500)]
        changes = [self.change(existing_lines + new_lines) for _ in range(500)]
        stocks = [
            {"store_id": store_id, "product_id": product_id, "quantity": self.stock()}
            for store_id in range(1, 6)
            for product_id in range(1, 10)
            for _ in range(
                1 if store_id == product_id == 1 else self.choice([0, 2] + [1] * 10)
            )
        ]
        stocks[0]["quantity"] = 30
        return {
            "brands": [
                {"brand_id": n, "brand_name": self.choice(NAMES)} for n in range(1, 5)
            ],
            "categories": [
                {"category_id": n, "category_name": self.choice(NAMES[:5])}
                for n in range(1, 5)
            ],
            "stores": [
                {"store_id": n, "store_name": self.choice(NAMES)} for n in range(1, 5)
            ],
            "staffs": [self.staff_member(n) for n in range(1, 60)],
            "customers": [self.customer(n) for n in CUSTOMER_IDS if n % 7],
            "products": [self.product(n) for n in range(1, 9)],
            "stocks": stocks,
            "orders": [self.order() | {"order_id": n} for n in ORDER_IDS if n % 6],
            "order_items": existing_lines,
            "new_order_items": self.feed(new_lines),
            "order_changes": self.feed(changes),
            "import_lines": self.import_lines(),
        }

    def rarely(self, edge_cases: list, default, chance: float = 0.08):
        return self.choice(edge_cases) if self.random() < chance else default

    def skewed(self, values):
        return self.rarely([values[0]], self.choice(values), chance=0.33)

    def order_id(self) -> int:
        return self.skewed(ORDER_IDS)

    def stock(self) -> int | None:
        return self.rarely([None, -2, 2**31 - 1], self.randint(0, 12), chance=0.15)

    def date_text(self) -> str | None:
        year, month = self.choice(MONTHS)
        day = self.choice([1, 3, 15, 29, 30, 31])
        return self.rarely(
            EDGE_CASE_DATES, f"{year}-{month:0{self.choice([1, 2])}}-{day}", chance=0.2
        )

    def staff_member(self, staff_id: int) -> dict:
        manager_id = self.rarely(
            [None, 999, staff_id, staff_id + 3, 1], staff_id - 1, chance=0.25
        )
        return {
            "staff_id": staff_id,
            "first_name": self.choice(NAMES),
            "store_id": self.rarely([None, 9], 1),
            "manager_id": manager_id,
        }

    def customer(self, customer_id: int) -> dict:
        return {
            "customer_id": customer_id,
            "first_name": self.choice(NAMES),
            "email": self.rarely(
                EMAILS, f"{self.randint(1, 14)}@x.example", chance=0.4
            ),
            "phone": self.rarely(PHONES, f"000-000-{self.randint(10, 30)}", chance=0.5),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.choice(NAMES),
            "list_price": self.rarely([None], Decimal("10.05"), chance=0.2),
            "category_id": self.choice([None, 9, 1, 2, 3, 4]),
            "brand_id": self.choice([None, 9, 1, 2, 3, 4]),
        }

    def order(self) -> dict:
        return {
            "order_id": self.order_id(),
            "customer_id": self.skewed(CUSTOMER_IDS[::-1]),
            "order_status": self.choice([1, 2, 3, 3, 4, 4, 4, 9]),
            **{name: self.date_text() for name in ORDER_DATE_COLUMNS},
            "staff_id": self.rarely([999], self.randint(1, 59)),
            "store_id": self.skewed(range(1, 6)),
        }

    def line(self) -> dict:
        price = Decimal(self.choice(["10.05", "16.87", "25.00", "0.01", "34.96"]))
        discount = Decimal(self.choice(["0", "0.1", "0.5", "0.3333"]))
        return {
            "order_id": self.rarely([None], self.order_id(), chance=0.02),
            "product_id": self.rarely([None, 9], self.skewed(range(1, 9)), chance=0.03),
            "quantity": self.rarely(
                [None, 0, -1, -3, 2**31 - 1], self.randint(1, 4), chance=0.12
            ),
            "list_price": self.rarely(
                [None, Decimal("-5.00"), Decimal("99999.99")], price
            ),
            "discount": self.rarely([None, Decimal("1"), Decimal("9.9999")], discount),
        }

    def change(self, lines: Rows) -> dict:
        kind_weights = {
            "insert_order": 30,
            "update_order": 40,
            "delete_order": 6,
            "delete_customer": 5,
            "delete_line": 25,
        }
        [kind] = self.choices(list(kind_weights), kind_weights.values())
        order = {
            name: self.rarely([None], value, 0.02)
            for name, value in self.order().items()
        }
        update = {
            "order_id": order["order_id"],
            "order_status": self.choice([None, None, None, 1, 3, 3, 4]),
            "shipped_date": self.choice([None, order["shipped_date"]]),
        }
        payloads = {
            "insert_order": order,
            "update_order": update,
            "delete_order": {"order_id": order["order_id"]},
            "delete_customer": {"customer_id": self.choice([None, *CUSTOMER_IDS])},
            "delete_line": self.choice(lines),
        }
        return {"kind": kind, **payloads[kind]}

    def feed(self, requests: Rows) -> Rows:
        """Assign `seq` values that often collide across the two feeds, and redeliver some requests."""
        seq_numbers = sorted(
            self.sample(range(2**33, 2**33 + 3 * len(requests)), len(requests))
        )
        delivered = []
        for seq, request in zip(seq_numbers, requests):
            sent_at = datetime(2019, 1, 1) + timedelta(hours=self.randint(0, 72))
            delivered.append(
                {"seq": seq, "sent_at": self.rarely([None], sent_at), **request}
            )
            if self.random() < 0.1:
                delivered.append(self.choice(delivered))
        return delivered

    def import_lines(self) -> Rows:
        files = [
            (name, self.csv_file(table))
            for _ in range(2)
            for name, table in TABLES.items()
        ]
        files += [
            ("gift_cards", ["card_id", "1"]),
            ("brands", ["brand_id,brand_id", "1,1"]),
            ("brands", ["brand_id,Brand_name", "1,x"]),
            ("products", ["product_id", "1"]),
            (
                "order_items",
                [None, ",".join(TABLES["order_items"].columns), "1,1,1,1,0"],
            ),
        ]
        lines = [
            {
                "file_id": file_id,
                "line_no": line_no,
                "table_name": name,
                "line_text": text,
            }
            for file_id, (name, file_lines) in enumerate(files, 1)
            for line_no, text in enumerate(file_lines, 1)
            if text is not None
        ]
        self.shuffle(lines)
        return lines

    def csv_file(self, table: Table) -> list[str]:
        fields = self.sample(table.source_fields, len(table.source_fields))
        header = ",".join(self.quoted(field.name) for field in fields)
        records = [
            ",".join(self.quoted(self.csv_value(field)) for field in fields)
            for _ in range(60)
        ]
        corruptions = [
            "{},",
            '{}"',
            '"{}',
            'a"b{}',
            '"a"b{}',
            "",
            " ",
            "{}\r",
            '"",' * 4000 + "{}",
        ]
        line_ending = self.choice(["", "\r"])
        return [header + line_ending] + [
            self.rarely(corruptions, "{}").format(r) + line_ending for r in records
        ]

    def csv_value(self, field: Field) -> str:
        if self.random() < 0.04:
            return self.choice(["", "NULL"])
        if field.type == "date":
            text = (self.date_text() or "").strip("\n")
            return self.rarely(["2016-01-03" * 3], text, chance=0.03)
        if field.type == "string":
            edge_case_strings = ["x" * (field.length + 1), '"' * 3000, "a\rb"]
            return self.rarely(edge_case_strings, self.choice(NAMES) or "", chance=0.02)
        max_ids = {"staff_id": 40, "manager_id": 42, "order_id": 40, "product_id": 12}
        return self.rarely(
            EDGE_CASE_NUMBERS,
            str(self.randint(1, max_ids.get(field.name, 5))),
            chance=0.06,
        )

    def quoted(self, text: str) -> str:
        if '"' in text or "," in text or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text
