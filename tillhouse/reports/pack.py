"""Run all standard reports, or a named subset, in a single job."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.database import Database
from tillhouse.plans.scratch import scratch_scope
from tillhouse.reports import standard
from tillhouse.sources.versioned import Manifest, VersionedFolder


class MissingArgumentsError(ValueError):
    """Raised when a requested report is missing a required argument."""


@dataclass(frozen=True)
class ReportArguments:
    """Report parameters. Fields named `*_month` accept any date in the month."""

    revenue_day: date | None = None
    sales_start: date | None = None
    sales_end: date | None = None
    revenue_store_id: int | None = None
    best_sellers_store_id: int | None = None
    best_sellers_month: date | None = None
    stock_store_id: int | None = None
    count_store_id: int | None = None
    count_status: int | None = None
    customer_id: int | None = None
    top_customers_month: date | None = None
    top_customers_limit: int | None = None


def _get_best_sellers(db: Database, store_id: int, day: date) -> DataFrame:
    return standard.best_sellers_of_store(db, store_id, day.month, day.year)


def _get_store_stock(db: Database, store_id: int) -> DataFrame:
    return standard.store_profile_and_stock(db, store_id)[1]


# Maps each result set to its report function and the `ReportArguments` fields it requires.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "daily_revenue": (standard.revenue_on, ["revenue_day"]),
    "product_sales": (standard.product_sales, ["sales_start", "sales_end"]),
    "store_monthly_revenue": (standard.monthly_revenue_of_store, ["revenue_store_id"]),
    "best_sellers": (
        _get_best_sellers,
        ["best_sellers_store_id", "best_sellers_month"],
    ),
    "store_profile": (standard.store_profile, ["stock_store_id"]),
    "store_stock": (_get_store_stock, ["stock_store_id"]),
    "order_count": (standard.order_count_of_store, ["count_store_id", "count_status"]),
    "customer_orders": (standard.orders_of_customer, ["customer_id"]),
    "top_customers": (
        standard.top_customers_in_month,
        ["top_customers_month", "top_customers_limit"],
    ),
}


def build_report_pack(
    db: Database, arguments: ReportArguments, names: Collection[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Build the named result sets (all nine by default) from the same database snapshot.

    Only the arguments used by the requested reports are required.
    """
    arg_values = vars(arguments)
    if missing := sorted(
        {key for name in names for key in REPORTS[name][1] if arg_values[key] is None}
    ):
        raise MissingArgumentsError(f"These reports also need: {', '.join(missing)}")
    requested = {name: REPORTS[name] for name in names}
    return {
        name: report_fn(db, *map(arg_values.get, keys))
        for name, (report_fn, keys) in requested.items()
    }


@scratch_scope()
def write_report_pack(
    db: Database,
    arguments: ReportArguments,
    output: VersionedFolder,
    names: Collection[str] = tuple(REPORTS),
) -> Manifest:
    """Write each result set to its own folder, replacing earlier results in a single commit."""
    return output.commit(output.latest(), build_report_pack(db, arguments, names))
