"""Result tables that streaming jobs maintain incrementally, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, to_date, when

from tillhouse.database import Database
from tillhouse.functions.money import net_amount
from tillhouse.operators.edits import Edits, append_edit, upsert_edit
from tillhouse.operators.stock import with_store_and_customer
from tillhouse.plans.joins import lookup, semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import (
    DAILY_DEMAND,
    DAILY_DEMAND_JOURNAL,
    LINE_MATCHES,
    ORDER_HEADERS,
)


def daily_demand_edits(db: Database, lines: DataFrame) -> Edits:
    """Build edits that add unprocessed lines to the daily store totals. Amounts are not rounded."""
    lines_with_store = with_store_and_customer(db, lines).where(
        col("store_id").isNotNull()
    )
    batch_totals = materialize(
        lines_with_store.groupBy("store_id", to_date("sent_at").alias("sent_day")).agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(net_amount()).alias("amount"),
        )
    )
    key = DAILY_DEMAND.key
    existing_totals = semi_join(
        db[DAILY_DEMAND.name], batch_totals, key, match_nulls=True
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in DAILY_DEMAND.columns if name not in key
    )
    return {
        DAILY_DEMAND.name: upsert_edit(
            existing_totals.unionByName(batch_totals).groupBy(*key).agg(*sum_exprs)
        ),
        DAILY_DEMAND_JOURNAL.name: append_edit(lines),
    }


def build_line_match_edits(db: Database, lines: DataFrame, headers: DataFrame) -> Edits:
    """Build edits that join lines to their order's earliest header by `seq`.

    This covers new lines, and existing lines whose order appears in `headers`. Both tables are
    upserted by key, so reprocessing a row is idempotent.
    """
    new_lines = with_store_and_customer(db, lines.select("seq", "order_id")).where(
        col("store_id").isNull()
    )
    new_lines = new_lines.select(col("seq").alias("line_seq"), "order_id")
    existing_lines = semi_join(db[LINE_MATCHES.name], headers, "order_id").select(
        *new_lines.columns
    )

    existing_headers = semi_join(
        db[ORDER_HEADERS.name], union_all([lines, headers]), "order_id"
    )
    candidate_headers = union_all(
        [existing_headers, headers.withColumnRenamed("seq", "order_seq")]
    )
    first_headers = candidate_headers.groupBy("order_id").agg(
        *(min_by(name, "order_seq").alias(name) for name in ORDER_HEADERS.columns[1:])
    )
    match_state = (
        when(col("order_seq").isNull(), "waiting")
        .when(col("line_seq") < col("order_seq"), "early")
        .otherwise("in_order")
    )
    matches = lookup(
        new_lines.union(existing_lines).distinct(), first_headers, "order_id"
    )
    return {
        ORDER_HEADERS.name: upsert_edit(first_headers),
        LINE_MATCHES.name: upsert_edit(matches.withColumn("match_state", match_state)),
    }
