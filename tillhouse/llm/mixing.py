"""Temperature-based sampling of corpus sources within a token budget.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 keeps the natural distribution and 0 makes it uniform; the exponent is found by bisection. Each
source fills its quota of the budget from its documents, which are hash-partitioned into blocks.
Each epoch visits all blocks in a new random order, so no document is repeated until every other
document from its source has been used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    xxhash64,
)

from tillhouse.llm.frames import columns_except, checkpoint_to_disk
from tillhouse.plans.joins import lookup
from tillhouse.plans.ordered import OrderedGroups, total

_ADDED_COLUMNS = ("weight", "epoch", "position", "n_tokens", "used_tokens")


@dataclass(frozen=True)
class MixingTarget:
    """Size, entropy and repetition constraints for a mixture.

    `budget` is the mixture size in tokens and defaults to the corpus size. The weights stay as
    close to the natural distribution as possible while reaching `entropy_bits`, which defaults to
    three quarters of the way from the natural entropy to that of uniform weights. No source is read
    more than `max_epochs` times; this limit takes precedence over the entropy target.
    """

    budget: int | None = None
    entropy_bits: float | None = None
    max_epochs: float = 4.0

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given that `source_counts[i]` sources have `sizes[i]` tokens each."""
        corpus_tokens = int(sizes @ source_counts)
        budget = corpus_tokens if self.budget is None else self.budget
        if not 0 <= budget <= self.max_epochs * corpus_tokens:
            raise ValueError(
                f"{self.max_epochs} epochs of {corpus_tokens} tokens cannot make {budget}"
            )

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ source_counts)

        def entropy(exponent: float) -> float:
            return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

        def epochs(exponent: float) -> float:
            return (weights(exponent) * budget / sizes).max()

        target_entropy = self.entropy_bits
        if target_entropy is None:
            target_entropy = 0.25 * entropy(1.0) + 0.75 * entropy(0.0)
        # The entropy and the smallest source's epoch count both decrease as the exponent increases.
        return _find_min_exponent(
            lambda x: entropy(x) <= target_entropy and epochs(x) <= self.max_epochs
        )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a cheap approximation of the token count."""
    return regexp_count(text, lit(r"\S+"))


def compute_source_weights(
    sizes: DataFrame, target: MixingTarget = MixingTarget()
) -> DataFrame:
    """Add `weight` and `quota` (in tokens) to `sizes`, one row per source with positive `tokens`."""
    # Safe to collect: T tokens allow fewer than sqrt(2T) distinct sizes, regardless of source count.
    histogram = sizes.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens = histogram["tokens"].to_numpy()
    source_counts = histogram["count"].to_numpy()
    exponent = target.exponent(tokens, source_counts) if len(tokens) else 1.0
    budget = int(tokens @ source_counts) if target.budget is None else target.budget
    weight = try_divide(
        F.pow("tokens", exponent), lit(float(tokens**exponent @ source_counts))
    )
    # The epsilon prevents floating-point error from flooring an exact integer quota down by one.
    return sizes.withColumns(
        {"weight": weight, "quota": floor(weight * budget * (1 + 1e-14))}
    )


def mix_sources(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    token_count: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture from `docs` (doc_id, text, source), with one row per use of a document.

    `token_count` gives a row's size and defaults to its word count. The added columns are the
    source's `weight`, the zero-based `epoch`, `n_tokens`, `used_tokens` and `position`. Only the
    last document of a source may be partially used, so that each quota is met exactly. `position`
    runs from 0 to 1 within each source; sorting by it interleaves the sources by their weights.

    A null source is treated as a separate source. Rows without tokens (null or empty texts) cannot
    fill a quota and are dropped. Duplicate rows and null ids count as separate documents. The result
    depends on `seed` but not on partitioning. A budget exceeding `max_epochs` raises `ValueError`.
    """
    n_tokens = word_count(col("text")) if token_count is None else token_count
    # Positional aliases avoid name collisions and, unlike struct fields, are pruned when unused.
    input_columns = columns_except(docs, *_ADDED_COLUMNS)
    aliases = [f"given_{i}" for i in range(len(input_columns))]
    sized_docs = docs.select(
        *(column.alias(name) for name, column in zip(aliases, input_columns.values())),
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        greatest(n_tokens.cast("bigint"), lit(0)).alias("n_tokens"),
    )
    doc_metadata = checkpoint_to_disk(sized_docs.drop(*aliases)).where("n_tokens > 0")
    source_sizes = doc_metadata.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sources = checkpoint_to_disk(
        compute_source_weights(source_sizes, target).select(
            "*",
            monotonically_increasing_id().alias("source_no"),
            ceil(col("tokens") / block_tokens).alias("blocks"),
        )
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_source = lookup(df, sources, "source", "inner", match_nulls=True)
        return with_source.withColumn("block", pmod("draw", "blocks"))

    cumulative_window = (
        Window.partitionBy("source_no", "block")
        .orderBy("draw", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sampled = (
        assign_blocks(sized_docs)
        .withColumn(
            "start_in_block",
            F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        )
        .join(
            _schedule_blocks(assign_blocks(doc_metadata), seed), ["source_no", "block"]
        )
        .withColumn("start", col("block_start") + col("start_in_block"))
        .withColumn("used_tokens", least("n_tokens", col("quota") - col("start")))
        .where("used_tokens > 0")
        .withColumn("position", col("start") / col("quota"))
    )
    return sampled.select(*aliases, *_ADDED_COLUMNS).toDF(
        *input_columns, *_ADDED_COLUMNS
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies `predicate`; return 1 if none does."""
    low, high = 0.0, 1.0
    if predicate(low):
        return low
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _schedule_blocks(doc_metadata: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and `epoch` within the source's quota, with its starting token offset."""
    last_epoch = expr("greatest(quota - 1, 0) div tokens").cast("int")
    block_epochs = checkpoint_to_disk(
        doc_metadata.groupBy("source_no", "source", "tokens", "quota", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    ordered_blocks = OrderedGroups.of(
        block_epochs, ["source_no"], ["epoch", "turn", "block"]
    )
    scheduled = ordered_blocks.before(block_start=total(col("size"))).rows.where(
        "block_start < quota"
    )
    return scheduled.select("source_no", "block", "epoch", "block_start")
