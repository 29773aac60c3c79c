"""Filter and deduplicate requests from a feed that may deliver them more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def filter_by_kind(changes: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests of the given kinds."""
    return changes.where(col("kind").isin(*kinds))


def split_changes_and_lines(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a union of both feeds into changes and lines. Lines have a null `kind`."""
    return requests.where(col("kind").isNotNull()), requests.where(col("kind").isNull())


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per `seq`."""
    return requests.dropDuplicates(["seq"])


def filter_journal_to_batch_range(journal: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the journal entries within the batch's `seq` range.

    Parquet min/max statistics skip the rest, so the cost scales with the batch, not the journal.
    """
    min_seq, max_seq = requests.agg(F.min("seq"), F.max("seq")).first()
    return journal.where(col("seq").between(min_seq, max_seq))
