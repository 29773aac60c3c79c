"""Staff sales performance and reporting hierarchy analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    when,
    year,
)

from tillhouse.database import Database
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.graphs import sum_over_descendants, find_roots
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import OrderedGroups, latest, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import SHIPPED


def rank_staff_by_revenue(db: Database) -> DataFrame:
    """Rank staff by shipped revenue within each store and year. Ties share a rank."""
    sales = materialize(
        _get_shipped_orders(db)
        .where(col("shipped_date").isNotNull())
        .groupBy("store_id", year("shipped_date").alias("ship_year"), "staff_id")
        .agg(
            count("*").alias("order_count"),
            round_to_cents(F.sum("amount")).alias("revenue"),
        )
    )
    sort_order = [desc_nulls_last("revenue"), "staff_id"]
    is_new_rank = ~col("above").eqNullSafe(struct("revenue"))
    ranked = (
        OrderedGroups.of(sales, ["store_id", "ship_year"], sort_order)
        .before(ahead=total(lit(1)), above=latest(struct("revenue")))
        .through(sales_rank=latest(when(is_new_rank, col("ahead") + 1)))
    )
    staff_names = db.staffs.select("staff_id", "first_name", "last_name")
    return lookup(ranked.rows, staff_names, "staff_id").select(
        "store_id",
        "ship_year",
        *staff_names.columns,
        "order_count",
        "revenue",
        col("sales_rank").cast("int"),
    )


def resolve_reporting_chains(db: Database) -> DataFrame:
    """Return each staff member's top-level manager, hierarchy depth and reporting chain state."""
    edges = _get_manager_edges(db)
    root_managers = edges.toDF("top", "manager_of_top")
    chain_state = (
        when(col("top").isNull(), "cycle")
        .when(col("manager_of_top").isNull(), "rooted")
        .otherwise("broken")
    )
    return lookup(find_roots(edges), root_managers, "top").select(
        col("node").alias("staff_id"),
        col("top").alias("top_staff_id"),
        col("depth").cast("int"),
        chain_state.alias("chain_state"),
    )


def compute_team_revenue(db: Database) -> DataFrame:
    """Return shipped revenue per staff member, alone and with all direct and indirect reports."""
    orders_by_staff = _get_shipped_orders(db).groupBy(col("staff_id").alias("node"))
    staff_sales = _get_manager_edges(db).join(
        orders_by_staff.agg(F.sum("amount").alias("amount")), "node", "left"
    )
    nodes = materialize(
        staff_sales.withColumns(
            {"amount": coalesce("amount", lit(0)), "team_size": lit(1).cast("bigint")}
        )
    )
    own_revenue = nodes.select("node", round_to_cents("amount").alias("own_revenue"))
    team_totals = sum_over_descendants(nodes, ["team_size", "amount"])
    return team_totals.join(own_revenue, "node").select(
        col("node").alias("staff_id"),
        "team_size",
        "own_revenue",
        round_to_cents("amount").alias("team_revenue"),
    )


def _get_manager_edges(db: Database) -> DataFrame:
    return db.staffs.select("staff_id", "manager_id").toDF("node", "parent")


def _get_shipped_orders(db: Database) -> DataFrame:
    return get_orders_with_amount(db).where(col("order_status") == SHIPPED)
