"""Predict a product's category by weighted voting over the words in its name.

Each word votes for the category it occurs in most often. Its weight is the cube of its smoothed
precision, so one discriminative word such as "helmet" outweighs several generic ones. The model
is a table with one row per word, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    upper,
)

from tillhouse.plans.joins import lookup

# Pseudo-count of occurrences in other categories, used to smooth each word's precision.
PRIOR_MISSES = 2


def predict_categories(products: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted_category_id`, using `examples` as training data.

    Products with no known word get the most common category, or null if `examples` is empty.
    """
    word_counts = (
        _tokenize_product_names(examples)
        .groupBy("word", "category_id")
        .agg(count("*").alias("weight"))
    )
    precision = F.max("weight") / (F.sum("weight") + PRIOR_MISSES)
    word_votes = word_counts.groupBy("word").agg(
        _top_weighted_category(), F.pow(precision, 3).alias("weight")
    )
    top_categories = (
        lookup(
            _tokenize_product_names(products).drop("category_id"),
            word_votes,
            "word",
            "inner",
        )
        .groupBy("product_id", "category_id")
        .agg(F.sum(col("weight").cast("decimal(8,7)")).alias("weight"))
        .groupBy("product_id")
        .agg(_top_weighted_category().alias("winner"))
    )
    category_counts = examples.groupBy("category_id").agg(count("*").alias("weight"))
    prediction = coalesce(
        "winner", category_counts.select(_top_weighted_category()).scalar()
    )
    return products.join(top_categories, "product_id", "left").select(
        *products.columns, prediction.alias("predicted_category_id")
    )


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(upper("product_name")), lit(r"[\p{L}\p{N}]+"), 0)
    word = explode(array_distinct(words)).alias("word")
    return products.select("product_id", "category_id", word)


def _top_weighted_category() -> Column:
    """Return an aggregate for the category with the highest `weight`; ties go to the lowest id."""
    return F.min(struct(-col("weight"), "category_id"))["category_id"].alias(
        "category_id"
    )
