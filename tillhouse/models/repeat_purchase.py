"""Predict the probability that a customer orders again within six months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from tillhouse.database import Database
from tillhouse.models.logistic import COEFFICIENTS, Features, LogisticModel
from tillhouse.sources.versioned import VersionedFolder

HORIZON_DAYS = 184


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression on a customer's order recency, frequency and tenure."""

    regression: LogisticModel

    @classmethod
    def train(cls, db: Database, cutoff: date) -> RepeatPurchaseModel:
        """Train on repeat purchases in the six months before `cutoff`. Later orders are ignored."""
        examples = summarize_order_history(db, cutoff - timedelta(days=HORIZON_DAYS))
        return cls(LogisticModel.fit(examples, _build_features(), "ordered_again"))

    @classmethod
    def load(cls, folder: VersionedFolder) -> RepeatPurchaseModel:
        return cls(LogisticModel.from_table(folder.table(COEFFICIENTS)))

    def save(self, folder: VersionedFolder) -> None:
        folder.commit(
            folder.latest(), {COEFFICIENTS: self.regression.to_table(folder.spark)}
        )

    def score(self, db: Database, cutoff: date) -> DataFrame:
        """Return each prior buyer's `repeat_probability` as of `cutoff`, with the true label."""
        probability = self.regression.probability(_build_features()).alias(
            "repeat_probability"
        )
        return summarize_order_history(db, cutoff).select(
            "customer_id", probability, "ordered_again"
        )


def summarize_order_history(db: Database, cutoff: date) -> DataFrame:
    """Summarize each known customer's orders before `cutoff` and label reorders in the horizon."""
    days_ago = col("days_ago")
    prior_order_age = when(days_ago > 0, days_ago)
    order_stats = (
        db.orders.withColumn("days_ago", datediff(lit(cutoff), "order_date"))
        .groupBy("customer_id")
        .agg(
            F.min(prior_order_age).alias("days_since_last"),
            F.max(prior_order_age).alias("days_since_first"),
            count(prior_order_age).alias("orders"),
            count_if(prior_order_age <= HORIZON_DAYS).alias("orders_last_half_year"),
            count_if(prior_order_age <= 365).alias("orders_last_year"),
            (count_if(days_ago.between(1 - HORIZON_DAYS, 0)) > 0).alias(
                "ordered_again"
            ),
        )
    )
    return order_stats.where("orders > 0").join(
        db.customers, "customer_id", "left_semi"
    )


def _build_features() -> Features:
    duration_cols = ("days_since_last", "days_since_first")
    count_cols = ("orders", "orders_last_half_year", "orders_last_year")
    return {f"log_{name}": log1p(name) for name in (*duration_cols, *count_cols)}
