"""Predict whether an order will ship after its required date, from features known at order time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    month,
    signum,
    sin,
    weekday,
)

from tillhouse.models.logistic import COEFFICIENTS, Features, LogisticModel
from tillhouse.plans.joins import lookup
from tillhouse.plans.scratch import materialize
from tillhouse.sources.versioned import VersionedFolder

STORE_EFFECTS = "store_effects"

# Number of pseudo-orders used to smooth a store's late rate toward the chain-wide rate.
PRIOR_ORDERS = 30


@dataclass(frozen=True)
class LateShipmentModel:
    """Logistic regression on lead time, weekday, seasonality and a per-store log-odds effect."""

    regression: LogisticModel
    store_effects: DataFrame

    @classmethod
    def train(cls, shipments: DataFrame) -> LateShipmentModel:
        """Train on orders labeled with `is_late`, from `fulfilment.get_completed_shipments`."""
        store_counts = materialize(
            shipments.groupBy("store_id").agg(
                count_if("is_late").alias("late"),
                count_if(~col("is_late")).alias("punctual"),
            )
        )
        late_rate = store_counts.selectExpr(
            "(sum(late) + 1) / (sum(late + punctual) + 2)"
        ).scalar()
        store_effect = log(col("late") / late_rate + PRIOR_ORDERS) - log(
            col("punctual") / (1 - late_rate) + PRIOR_ORDERS
        )
        store_effects = store_counts.select(
            "store_id", store_effect.alias("store_effect")
        )
        examples = lookup(shipments, store_effects, "store_id")
        return cls(
            LogisticModel.fit(examples, _build_features(), "is_late"), store_effects
        )

    @classmethod
    def load(cls, folder: VersionedFolder) -> LateShipmentModel:
        tables = folder.latest().tables
        regression = LogisticModel.from_table(folder.read(tables[COEFFICIENTS]))
        return cls(regression, folder.read(tables[STORE_EFFECTS]))

    def save(self, folder: VersionedFolder) -> None:
        coefficients = self.regression.to_table(folder.spark)
        tables = {COEFFICIENTS: coefficients, STORE_EFFECTS: self.store_effects}
        folder.commit(folder.latest(), tables)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `late_probability`, null if either date is null. Unseen stores count as average."""
        probability = self.regression.probability(_build_features()).alias(
            "late_probability"
        )
        return lookup(orders, self.store_effects, "store_id").select(
            *orders.columns, probability
        )


def _build_features() -> Features:
    lead_days = datediff("required_date", "order_date")
    month_angle = month("order_date") * (math.tau / 12)
    return {
        "lead_days": lead_days,
        "log_lead_days": signum(lead_days) * log1p(F.abs(lead_days)),
        "season_sine": sin(month_angle),
        "season_cosine": cos(month_angle),
        "store_effect": coalesce("store_effect", lit(0.0)),
        **{f"weekday_{day}": weekday("order_date") == day for day in range(1, 7)},
    }
