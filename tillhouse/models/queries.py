"""Entry points that train the models on one part of the extract in `data_dir` and score the rest."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.customers import build_rfm_profiles
from tillhouse.analytics.fulfilment import get_completed_shipments
from tillhouse.analytics.queries import LAST_DAY
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models import recommendations, segments
from tillhouse.models.demand_forecast import forecast_demand, compute_forecast_errors
from tillhouse.models.late_shipment import LateShipmentModel
from tillhouse.models.product_category import predict_categories
from tillhouse.models.repeat_purchase import RepeatPurchaseModel
from tillhouse.plans.scratch import materialize, create_scratch_folder
from tillhouse.plans.spread import spread_lookup
from tillhouse.sources.extract import open_extract
from tillhouse.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

# Default train/test split date: models are trained on orders placed before it.
CUTOFF = date(2018, 7, 1)
# Products whose id is a multiple of this are held out to evaluate the category model.
HOLD_OUT_EVERY = 5


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return six months of forecast and actual units per category, and log the forecast error."""
    forecast = forecast_demand(open_extract(spark, data_dir), cutoff)
    output = _get_output_folder(spark, output_dir)
    output.commit(
        output.latest(),
        {"forecast": forecast, "errors": compute_forecast_errors(forecast)},
    )
    log.info(
        "Demand forecast from %s: %s", cutoff, output.table("errors").first().asDict()
    )
    return output.table("forecast").drop("baseline_units")


def predict_late_shipment(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the model, then score orders from `cutoff` on, alongside their true labels."""
    shipments = get_completed_shipments(open_extract(spark, data_dir))
    is_before_cutoff = col("order_date") < cutoff
    output = _get_output_folder(spark, output_dir)
    LateShipmentModel.train(shipments.where(is_before_cutoff)).save(output)
    predictions = LateShipmentModel.load(output).score(
        shipments.where(~is_before_cutoff)
    )
    return predictions.select("order_id", "late_probability", "is_late")


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the model, then return each customer's repeat probability and true label."""
    db = open_extract(spark, data_dir)
    output = _get_output_folder(spark, output_dir)
    RepeatPurchaseModel.train(db, cutoff).save(output)
    return RepeatPurchaseModel.load(output).score(db, cutoff)


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and for a holdout set used for evaluation."""
    db = open_extract(spark, data_dir)
    product_names = db.products.select("product_id", "product_name", "category_id")
    known_categories = db.categories.select(
        "category_id", col("category_id").alias("known_category_id")
    )
    products = materialize(
        spread_lookup(product_names, known_categories, ["category_id"])
    )
    is_training = col("known_category_id").isNotNull() & (
        col("product_id") % HOLD_OUT_EVERY != 0
    )
    predictions = predict_categories(
        products.where(~is_training), examples=products.where(is_training)
    )
    return predictions.select(
        "product_id", "known_category_id", "predicted_category_id"
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend up to ten products per customer, excluding those already purchased."""
    return recommendations.recommend_products(open_extract(spark, data_dir), cutoff)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into five RFM segments and write a summary of each segment."""
    customer_segments = segments.segment_customers(
        build_rfm_profiles(open_extract(spark, data_dir), as_of)
    )
    output = _get_output_folder(spark, output_dir)
    tables = {
        "customer_segments": customer_segments,
        "segments": segments.summarize_segments(customer_segments),
    }
    output.commit(output.latest(), tables)
    return cast_decimals_to_double(output.table("customer_segments"))


def _get_output_folder(spark: SparkSession, output_dir: str | None) -> VersionedFolder:
    return VersionedFolder(spark, output_dir or create_scratch_folder(spark))
