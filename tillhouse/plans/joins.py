"""Many-to-one joins, structured so that Spark can apply its skew join optimization.

None of them forces a broadcast. Spark broadcasts a side that it finds to be below the broadcast
threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Keys = str | Sequence[str]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Keys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `other`, which has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step relies on their partitioning. That does not hold next to an
    aggregation or another join on the same key. Adding a hash of the key and join type to the
    condition forces separate shuffles for this join.
    """
    key_names = _normalize_keys(keys)
    dtypes = dict(rows.dtypes)
    aliases = [f"_other_{name}" for name in key_names]
    aligned = other.selectExpr(
        *(
            f"cast({name} AS {dtypes[name]}) AS {alias}"
            for name, alias in zip(key_names, aliases)
        ),
        *(f"`{name}`" for name in other.columns if name not in key_names),
    )
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{name} {equality_op} {alias}" for name, alias in zip(key_names, aliases)
    ]
    salt = _JOIN_TYPES.index(how)
    conditions.append(
        f"hash({', '.join(key_names)}, {salt}) = hash({', '.join(aliases)}, {salt})"
    )
    return rows.join(aligned, expr(" AND ".join(conditions)), how).drop(*aliases)


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Keys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in `other`. Both sides may be skewed."""
    return lookup(
        rows,
        other.select(*_normalize_keys(keys)).distinct(),
        keys,
        "left_semi",
        match_nulls,
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Keys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key does not occur in `other`. Both sides may be skewed."""
    return lookup(
        rows,
        other.select(*_normalize_keys(keys)).distinct(),
        keys,
        "left_anti",
        match_nulls,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
