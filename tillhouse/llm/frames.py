"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from tillhouse.plans.scratch import create_scratch_folder

# Composite key for joining results back. The hash distinguishes rows with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key_columns() -> list[Column]:
    """Derive the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def columns_except(df: DataFrame, *excluded: str) -> dict[str, Column]:
    """Return all columns not in `excluded`, keyed by name, with special characters escaped."""
    column_names = (name for name in df.columns if name.lower() not in excluded)
    return {name: col(f"`{name.replace('`', '``')}`") for name in column_names}


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns not in `excluded` into a `row` struct to avoid name collisions."""
    return struct(*columns_except(df, *excluded).values()).alias("row")


def checkpoint_to_disk(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet, clean up its shuffle files, and return a scan of the output.

    A job with several corpus-sized steps then needs only as much disk space as its largest step.
    `path` defaults to a new directory under `spark.checkpoint.dir`.
    """
    spark = df.sparkSession
    path = path or create_scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
