"""Schemas for the nine retail tables, their change feeds and the logs maintained by jobs.

Every reader, check and import is driven by these declarations; schema inference is never used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ID_TYPE = "bigint"
PRICE_TYPE = "decimal(12,2)"
FRACTION_TYPE = "decimal(5,4)"
MONEY_TYPE = "decimal(28,2)"
# Fits any sum of net amounts, with spare precision so that multiplication does not reduce the scale.
EXACT_AMOUNT_TYPE = "decimal(30,6)"

# Order statuses. Other values are valid, but no business rules apply to them.
NOT_SHIPPED_STATUSES = (1, 2, 3)
ON_HOLD = 3
SHIPPED = 4


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `arrives_as` is the source data type, if it differs from the stored type. A `derived` column
    is absent from source data, is initialized to 0 and is maintained by the library.
    """

    name: str
    type: str
    required: bool = False
    length: int | None = None
    parent: str | None = None
    arrives_as: str | None = None
    derived: bool = False

    @property
    def source_type(self) -> str:
        return self.arrives_as or self.type


@dataclass(frozen=True)
class Table:
    """A table's schema and the `key` used to upsert or delete its rows.

    The key is a primary key only if `unique` is set; otherwise multiple rows may share it. Files
    are sorted by the `sorted_by` column, so that a filter on it skips most Parquet pages, and are
    range-partitioned into folders by the `partitioned_by` column.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: bool = False
    sorted_by: str | None = None
    partitioned_by: str | None = None

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def primary_key(self) -> str | None:
        return self.key[0] if self.unique else None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.derived]

    @property
    def source_columns(self) -> list[str]:
        return [field.name for field in self.source_fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return to_ddl((field.name, field.type) for field in self.fields)

    @property
    def source_ddl(self) -> str:
        return to_ddl((field.name, field.source_type) for field in self.source_fields)


def to_ddl(columns: Iterable[tuple[str, str]]) -> str:
    """Format (name, type) pairs as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns)


def _entity_table(name: str, primary_key: str, *fields: Field, **layout: str) -> Table:
    return Table(
        name,
        (Field(primary_key, ID_TYPE, required=True), *fields),
        (primary_key,),
        True,
        **layout,
    )


def _text(name: str, length: int = 50) -> Field:
    return Field(name, "string", length=length)


def _date_field(name: str) -> Field:
    return Field(name, "date", length=20, arrives_as="string")


_NAME_FIELDS = (_text("first_name"), _text("last_name"))
_CONTACT_FIELDS = (_text("phone"), _text("email"))
_ADDRESS_FIELDS = (
    _text("street", 100),
    _text("city"),
    _text("state"),
    Field("zip_code", "int"),
)

ORDER_DATE_COLUMNS = ("order_date", "required_date", "shipped_date")
STOCK_KEY = ("store_id", "product_id")

BRANDS = _entity_table("brands", "brand_id", _text("brand_name"))
CATEGORIES = _entity_table("categories", "category_id", _text("category_name"))
STORES = _entity_table(
    "stores", "store_id", _text("store_name"), *_CONTACT_FIELDS, *_ADDRESS_FIELDS
)
CUSTOMERS = _entity_table(
    "customers",
    "customer_id",
    *_NAME_FIELDS,
    *_CONTACT_FIELDS,
    *_ADDRESS_FIELDS,
    Field("loyalty_point", "bigint", derived=True),
)
STAFFS = _entity_table(
    "staffs",
    "staff_id",
    *_NAME_FIELDS,
    *_CONTACT_FIELDS,
    Field("active", "int"),
    Field("store_id", ID_TYPE, parent="stores"),
    Field("manager_id", ID_TYPE, parent="staffs"),
)
PRODUCTS = _entity_table(
    "products",
    "product_id",
    _text("product_name", 100),
    Field("model_year", "int"),
    Field("list_price", PRICE_TYPE),
    Field("category_id", ID_TYPE, parent="categories"),
    Field("brand_id", ID_TYPE, parent="brands"),
)
ORDERS = _entity_table(
    "orders",
    "order_id",
    Field("customer_id", ID_TYPE, required=True),
    Field("order_status", "int", required=True),
    *map(_date_field, ORDER_DATE_COLUMNS),
    Field("total_amount", MONEY_TYPE, derived=True),
    Field("staff_id", ID_TYPE, required=True, parent="staffs"),
    Field("store_id", ID_TYPE, required=True, parent="stores"),
    sorted_by="order_date",
    partitioned_by="order_id",
)
STOCKS = Table(
    "stocks",
    (
        Field("store_id", ID_TYPE, required=True, parent="stores"),
        Field("product_id", ID_TYPE, required=True, parent="products"),
        Field("quantity", "bigint", arrives_as="int"),
    ),
    key=STOCK_KEY,
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_id", ID_TYPE, required=True, parent="orders"),
        Field("product_id", ID_TYPE, parent="products"),
        Field("quantity", "int"),
        Field("list_price", PRICE_TYPE),
        Field("discount", FRACTION_TYPE),
    ),
    key=("order_id",),
    partitioned_by="order_id",
)

# In dependency order: parent tables precede their children.
TABLES = {
    table.name: table
    for table in (
        BRANDS,
        CATEGORIES,
        STORES,
        CUSTOMERS,
        STAFFS,
        PRODUCTS,
        ORDERS,
        STOCKS,
        ORDER_ITEMS,
    )
}

# Feeds. `seq` is the arrival order; rows with the same `seq` are duplicate deliveries of a request.
_ENVELOPE_FIELDS = (Field("seq", "bigint"), Field("sent_at", "timestamp_ntz"))
LINE_FEED = Table("new_order_items", (*_ENVELOPE_FIELDS, *ORDER_ITEMS.fields))
CHANGE_FEED = Table(
    "order_changes",
    (
        *_ENVELOPE_FIELDS,
        Field("kind", "string"),
        *ORDERS.source_fields,
        *ORDER_ITEMS.fields[1:],
    ),
)
# Partial updates to stored orders. `assigned` lists the columns to set.
ORDER_EDITS = Table(
    "order_edits",
    (*_ENVELOPE_FIELDS, Field("assigned", "array<string>"), *ORDERS.source_fields),
)

# Request types: the values of `kind` in the change feed.
INSERT_ORDER = "insert_order"
UPDATE_ORDER = "update_order"
DELETE_ORDER = "delete_order"
DELETE_CUSTOMER = "delete_customer"
DELETE_LINE = "delete_line"

# Raw CSV files stored as a table, one row per line.
IMPORT_LINES = Table(
    "import_lines",
    (
        Field("file_id", ID_TYPE),
        Field("line_no", "int"),
        Field("table_name", "string"),
        Field("line_text", "string"),
    ),
)

# Logs, committed atomically with the changes they describe. `skipped` lists the tables and derived
# columns that a request would have changed, but that the job which processed it does not update.
_RESULT_FIELDS = (Field("outcome", "string"), Field("skipped", "array<string>"))
LINE_JOURNAL = Table(
    "line_journal", (*LINE_FEED.fields, *_RESULT_FIELDS, Field("stock_left", "bigint"))
)
CHANGE_JOURNAL = Table("change_journal", (*CHANGE_FEED.fields, *_RESULT_FIELDS))
ORDER_EDIT_JOURNAL = Table(
    "order_edit_journal",
    (Field("seq", "bigint"), Field("outcome", "string"), *ORDERS.source_fields),
)
# Requests from one feed, buffered until the other catches up. Line feed requests have a null `kind`.
PENDING_REQUESTS = Table("waiting_requests", CHANGE_FEED.fields)
STOCK_MOVEMENTS = Table(
    "stock_movements",
    (
        Field("store_id", ID_TYPE),
        Field("product_id", ID_TYPE),
        Field("units", "bigint"),
    ),
)
STOCK_TRANSFERS = Table(
    "stock_transfers",
    (
        Field("plan", "string"),
        *(
            Field(name, ID_TYPE)
            for name in ("product_id", "from_store_id", "to_store_id")
        ),
        Field("units", "bigint"),
    ),
)
REMOVED_ORDERS = Table(
    "removed_orders", (Field("order_id", ID_TYPE), Field("customer_id", ID_TYPE))
)
REMOVED_LINES = Table(
    "removed_lines",
    (
        *ORDER_ITEMS.fields,
        Field("customer_id", ID_TYPE),
        Field("store_id", ID_TYPE),
        Field("restocked", "boolean"),
    ),
)
_IMPORT_FILE_FIELDS = (Field("table_name", "string"), Field("file_id", "string"))
IMPORTED_FILES = Table(
    "imported_files",
    (*_IMPORT_FILE_FIELDS, Field("digest", "bigint")),
    key=("table_name", "file_id"),
)
QUARANTINE = Table(
    "quarantine",
    (
        *_IMPORT_FILE_FIELDS,
        Field("line_no", "bigint"),
        Field("line_text", "string"),
        Field("reason", "string"),
    ),
    key=("table_name", "file_id"),
)

# Result tables that jobs update incrementally with each batch.
DAILY_REVENUE = Table(
    "daily_revenue",
    (
        Field("shipped_date", "date"),
        Field("total_revenue", MONEY_TYPE),
        Field("line_count", "bigint"),
        Field("priced_lines", "bigint"),
        Field("amount", EXACT_AMOUNT_TYPE),
    ),
    key=("shipped_date",),
)
STATUS_HISTORY = Table(
    "status_history",
    (
        Field("order_id", ID_TYPE),
        Field("version_no", "int"),
        Field("order_status", "int"),
        Field("shipped_date", "date"),
        Field("from_seq", "bigint"),
        Field("to_seq", "bigint"),
    ),
    key=("order_id", "version_no"),
)
ARRIVED_ORDERS = Table(
    "arrived_orders", (Field("seq", "bigint"), *ORDERS.source_fields)
)
DAILY_DEMAND = Table(
    "daily_demand",
    (
        Field("store_id", ID_TYPE),
        Field("sent_day", "date"),
        Field("line_count", "bigint"),
        Field("units", "bigint"),
        Field("amount", EXACT_AMOUNT_TYPE),
    ),
    key=("store_id", "sent_day"),
)
_HEADER_FIELDS = (
    Field("order_seq", "bigint"),
    Field("store_id", ID_TYPE),
    Field("customer_id", ID_TYPE),
)
ORDER_HEADERS = Table(
    "order_headers", (Field("order_id", ID_TYPE), *_HEADER_FIELDS), key=("order_id",)
)
LINE_MATCHES = Table(
    "line_matches",
    (
        Field("line_seq", "bigint"),
        Field("order_id", ID_TYPE),
        *_HEADER_FIELDS,
        Field("match_state", "string"),
    ),
    key=("line_seq",),
)

# Requests already applied to the result tables above.
STATUS_HISTORY_JOURNAL = Table("status_history_journal", (Field("seq", "bigint"),))
DAILY_DEMAND_JOURNAL = Table("daily_demand_journal", (Field("seq", "bigint"),))

DECLARED_TABLES = TABLES | {
    table.name: table
    for table in (
        LINE_JOURNAL,
        CHANGE_JOURNAL,
        ORDER_EDIT_JOURNAL,
        PENDING_REQUESTS,
        STOCK_MOVEMENTS,
        STOCK_TRANSFERS,
        REMOVED_ORDERS,
        REMOVED_LINES,
        IMPORTED_FILES,
        QUARANTINE,
        DAILY_REVENUE,
        STATUS_HISTORY,
        ARRIVED_ORDERS,
        DAILY_DEMAND,
        ORDER_HEADERS,
        LINE_MATCHES,
        STATUS_HISTORY_JOURNAL,
        DAILY_DEMAND_JOURNAL,
    )
}
