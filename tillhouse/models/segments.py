"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.plans.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "total_spent")


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based `segment` to the output of `customers.build_rfm_profiles`.

    The RFM metrics are long-tailed, so they are log-transformed and standardized before clustering.
    """
    profiles = materialize(profiles)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    row_count, means, stddevs = profiles.select(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not row_count:
        return profiles.withColumn("segment", lit(0))
    scaled = (
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def summarize_segments(customer_segments: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM metrics for each segment."""
    means = (
        avg(col(name).cast("double")).alias(f"mean_{name}") for name in RFM_COLUMNS
    )
    return customer_segments.groupBy("segment").agg(
        count("*").alias("customers"), *means
    )
