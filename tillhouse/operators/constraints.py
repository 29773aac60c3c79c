"""Validate the schema constraints that Parquet does not enforce.

The `check_*` functions take a stored table or an incoming batch and return the violating rows
with the `rule` they violate. The `reject_*` functions validate rows before insertion: each sets
the `outcome` column of the rows it rejects, unless an earlier check has already set it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.database import Database
from tillhouse.functions.conditions import any_of
from tillhouse.functions.csv_fields import get_cast_failure_reason, cast_field
from tillhouse.plans.joins import lookup, union_all
from tillhouse.schema import TABLES, Field, Table

OUTCOME = "outcome"

MISSING_VALUE = "missing_value"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a null in a required column, once per violating `column_name`."""
    rules = {
        name: when(col(name).isNull(), MISSING_VALUE) for name in table.required_columns
    }
    return _find_violations(df, rules)


def check_domains(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return rows with an overlong value or an invalid number or date, once per `column_name`."""
    raw_values = {
        f: col(f.name).cast("string")
        for f in table.source_fields
        if f.name in raw_df.columns
    }
    rules = {
        f.name: get_cast_failure_reason(text, cast_field(text, f), f)
        for f, text in raw_values.items()
    }
    return _find_violations(raw_df, rules)


def check_primary_key(
    df: DataFrame, table: Table, stored: DataFrame | None = None
) -> DataFrame:
    """Return rows with a duplicate primary key, with the occurrence count in `copies`.

    For an incoming batch, pass the `stored` table to count its rows as well.
    """
    if not table.unique:
        raise ValueError(f"{table.name} has no primary key")
    return repeated_keys(df, table.key, stored).withColumn("rule", lit(DUPLICATE_KEY))


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], other_df: DataFrame | None = None
) -> DataFrame:
    """Return rows of `df` whose non-null key repeats across `df` and `other_df`, with `copies`."""
    keys = union_all(
        source.select(*key_cols) for source in (df, other_df) if source is not None
    )
    key_counts = keys.dropna().groupBy(*key_cols).agg(count("*").alias("copies"))
    return lookup(df, key_counts.where("copies > 1"), key_cols, "inner")


def check_foreign_keys(
    db: Database, table: Table, batch: DataFrame | None = None
) -> DataFrame:
    """Return rows with an orphaned foreign key, once per `column_name`. Null keys are allowed.

    Checks the stored table, or an incoming `batch`, whose rows may also reference each other.
    """
    df = db[table.name] if batch is None else batch
    columns = df.columns
    rules = {}
    for field in table.foreign_keys:
        parents = db[field.parent]
        if batch is not None and field.parent == table.name:
            parents = (
                parents.select(*table.key).union(batch.select(*table.key)).distinct()
            )
        df = _with_parent_flag(df, field, parents)
        rules[field.name] = when(_is_parent_missing(field), MISSING_PARENT)
    return _find_violations(df, rules).select(*columns, "column_name", "rule")


def check_delete_restrict(db: Database, table: Table, keys: DataFrame) -> DataFrame:
    """Check whether each distinct key could be deleted under ON DELETE RESTRICT semantics.

    `child_rows` counts the rows in all tables that reference the key. `verdict` is `not_found`,
    `blocked` or `allowed`.
    """
    primary_key = table.primary_key
    if primary_key is None:
        raise ValueError(f"{table.name} has no primary key")
    requested_keys = keys.select(primary_key).dropna().distinct()
    parent_keys = db[table.name].select(primary_key, lit(False).alias("is_child"))
    child_references = (
        db[child.name].select(
            col(field.name).alias(primary_key), lit(True).alias("is_child")
        )
        for child in TABLES.values()
        for field in child.foreign_keys
        if field.parent == table.name
    )
    # Aggregate before joining, so even a key with a billion child rows contributes only one row.
    grouped = union_all([parent_keys, *child_references]).groupBy(primary_key)
    child_counts = grouped.agg(
        count_if("is_child").alias("children"), F.min("is_child").alias("absent")
    )
    verdict = (
        when(coalesce("absent", lit(True)), "not_found")
        .when(col("children") > 0, "blocked")
        .otherwise("allowed")
    )
    return requested_keys.join(child_counts, primary_key, "left").select(
        primary_key,
        coalesce("children", lit(0)).alias("child_rows"),
        verdict.alias("verdict"),
    )


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the outcome to `reason` for rows that match `condition` and have no outcome yet."""
    outcome = when(condition, reason)
    if OUTCOME in df.columns:
        outcome = coalesce(col(OUTCOME), outcome)
    return df.withColumn(OUTCOME, outcome)


def accept_remaining(df: DataFrame, outcome: str) -> DataFrame:
    """Assign `outcome` to all rows that have not been rejected."""
    return reject_where(df, lit(True), outcome)


def is_not_rejected() -> Column:
    """Return a predicate for rows that have passed all checks so far."""
    return col(OUTCOME).isNull()


def reject_missing_values(df: DataFrame, table: Table) -> DataFrame:
    """Reject rows with a null in a required column."""
    return reject_where(
        df, any_of(col(c).isNull() for c in table.required_columns), MISSING_VALUE
    )


def reject_missing_parent(
    df: DataFrame, field: Field, parents: DataFrame, reason: str = MISSING_PARENT
) -> DataFrame:
    """Reject rows whose foreign key `field` is not null and has no match in `parents`."""
    flagged_df = _with_parent_flag(df, field, parents)
    return reject_where(flagged_df, _is_parent_missing(field), reason).drop(
        _parent_flag_name(field)
    )


def reject_later_duplicates(
    df: DataFrame, key: str, arrival_order: Column
) -> DataFrame:
    """Among rows not yet rejected, reject all but the first per key by `arrival_order`."""
    duplicate_keys = (
        df.where(is_not_rejected())
        .groupBy(key)
        .agg(F.min(arrival_order).alias("_first"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return reject_where(
        lookup(df, duplicate_keys, key), arrival_order > col("_first"), DUPLICATE_KEY
    ).drop("_first")


def _find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and column whose rule is not null, in a single pass."""
    rule_results = array(*(struct(lit(name), rule) for name, rule in rules.items()))
    named_results = rule_results.cast(
        "array<struct<column_name: string, rule: string>>"
    )
    return df.select("*", inline(named_results)).where(col("rule").isNotNull())


def _parent_flag_name(field: Field) -> str:
    return f"_has_{field.name}"


def _with_parent_flag(df: DataFrame, field: Field, parents: DataFrame) -> DataFrame:
    parent_key = col(TABLES[field.parent].primary_key).alias(field.name)
    parent_flags = parents.select(parent_key, lit(True).alias(_parent_flag_name(field)))
    return lookup(df, parent_flags, field.name)


def _is_parent_missing(field: Field) -> Column:
    return col(field.name).isNotNull() & col(_parent_flag_name(field)).isNull()
