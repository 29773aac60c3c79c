"""Customer analytics: RFM scoring, cohort retention and duplicate detection."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.dates import from_month_index, to_month_index
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.totals import get_orders_with_amount
from tillhouse.plans.graphs import connected_components
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import OrderedGroups, total
from tillhouse.plans.scratch import materialize
from tillhouse.schema import MONEY_TYPE

SCORE_LEVELS = 5
MIN_PHONE_DIGITS = 7


def build_rfm_profiles(db: Database, as_of: date) -> DataFrame:
    """Return recency, frequency and spend for each known customer with orders up to `as_of`."""
    profiles = (
        get_orders_with_amount(db, "left")
        .where(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            round_to_cents(coalesce(F.sum("amount"), lit(0))).alias("total_spent"),
        )
    )
    return profiles.join(db.customers, "customer_id", "left_semi")


def compute_rfm_scores(db: Database, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers who rank strictly lower.

    Cumulative counts over each measure's distinct values give the exact threshold for each score.
    Customers are then scored against these few thresholds, which avoids a sort or a join.
    """
    profiles = materialize(build_rfm_profiles(db, as_of))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("total_spent"),
    }
    values = profiles.select(
        *(expr.cast(MONEY_TYPE).alias(name) for name, expr in measures.items())
    )
    histogram = values.unpivot([], list(measures), "measure", "merit").groupBy(
        "measure", "merit"
    )
    ranked = OrderedGroups.of(histogram.count(), ["measure"], ["merit"])
    bucket = F.expr(f"worse * {SCORE_LEVELS} div {max(profiles.count(), 1)}")
    thresholds = (
        ranked.before(worse=total(col("count")))
        .rows.groupBy("measure", (bucket + 1).cast("int").alias("score"))
        .agg(F.min("merit").alias("merit"))
        .take(len(measures) * SCORE_LEVELS)
    )

    def build_score_column(measure: str) -> Column:
        candidate_scores = (
            when(measures[measure] >= threshold.merit, threshold.score)
            for threshold in thresholds
            if threshold.measure == measure
        )
        return array_max(array(lit(1), *candidate_scores))

    return profiles.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )


def compute_cohort_retention(db: Database) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month."""
    # collect_set deduplicates months, so its size is bounded regardless of a customer's order count.
    monthly_active = (
        db.orders.where(col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(collect_set(to_month_index("order_date")).alias("months"))
        .join(db.customers, "customer_id", "left_semi")
        .withColumn("cohort", array_min("months"))
        .select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return monthly_active.select(
        from_month_index(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def find_duplicate_customers(db: Database) -> DataFrame:
    """Group customers that share an email address or phone number, directly or transitively.

    Each customer is linked to the lowest customer ID with the same match key. This keeps the edge
    count linear rather than quadratic for hot keys, such as a widely used placeholder value.
    """
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    # Email keys contain "@" and phone keys contain only digits, so the two cannot collide.
    match_keys = array(
        when(col("email").contains("@"), email),
        when(length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = db.customers.select(
        "customer_id", explode(match_keys).alias("key")
    ).dropna()
    duplicate_keys = (
        contacts.groupBy("key")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = lookup(contacts, duplicate_keys, "key", "inner").select(
        "customer_id", "first_id"
    )
    members = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    customer_groups = lookup(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("customer_id", col("group_id"))
    )
    return db.customers.join(customer_groups, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
