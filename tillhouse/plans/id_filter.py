"""Bitmap pre-filter that excludes rows with no possible join match before the shuffle.

Spark only detects that one side of a join is small after shuffling both. A bitmap of that side's
ids has a bounded size, so it can always be broadcast and applied in the scan stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import materialize

# At most 2^20 64-bit words. Prime, so that ids with a common stride are also evenly distributed.
NUM_BITS = 2**26 - 5


@dataclass(frozen=True)
class IdFilter:
    """A bitmap of the ids in a `key` column, indexed by id modulo `NUM_BITS`. Null counts as 0.

    Collisions can cause false positives, so an exact join must follow. There are no false negatives.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> IdFilter:
        """Build a filter from the ids in `df`, which is evaluated eagerly."""
        word_index, bit_mask = _bit_position_exprs(key)
        words = df.groupBy(expr(word_index).alias("_word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
        return cls(key, materialize(words))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the filter, plus any false positives."""
        return self._join(df, "left_semi")

    def on_candidates(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the candidates only, and pad the other rows with nulls.

        The transform must be one that would only add nulls to those other rows. `df` is read
        twice, so it should be materialized.
        """
        return union_all([transform(self.candidates(df)), self._join(df, "left_anti")])

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = _bit_position_exprs(self.key)
        is_set = expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
        return df.join(broadcast(self.words), is_set, how)


def _bit_position_exprs(key: str) -> tuple[str, str]:
    bit_index = f"pmod(coalesce(cast({key} AS bigint), 0), {NUM_BITS})"
    return (
        f"shiftright({bit_index}, 6)",
        f"shiftleft(1L, cast({bit_index} & 63 AS int))",
    )
