"""Track imported files and their rejected records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from tillhouse.database import Database
from tillhouse.operators.constraints import OUTCOME, is_not_rejected
from tillhouse.operators.edits import Edits, append_edit, conform_to_schema, delete_edit
from tillhouse.plans.joins import semi_join, union_all
from tillhouse.plans.scratch import materialize
from tillhouse.schema import IMPORTED_FILES, QUARANTINE


def compute_file_digests(lines: DataFrame, table_names: Collection[str]) -> DataFrame:
    """Compute a content digest for each file of the given tables."""
    digest = bit_xor(xxhash64(col("line_no").cast("bigint"), "line_text")).alias(
        "digest"
    )
    table_lines = lines.where(col("table_name").isin(*table_names))
    return conform_to_schema(
        table_lines.groupBy(*IMPORTED_FILES.key).agg(digest), IMPORTED_FILES
    )


def find_new_files(
    db: Database, lines: DataFrame, table_names: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the files not yet imported and their lines. A file whose content changed counts as new."""
    files = compute_file_digests(lines, table_names)
    files = materialize(
        files.join(db[IMPORTED_FILES.name], IMPORTED_FILES.columns, "left_anti")
    )
    return files, semi_join(lines, files, IMPORTED_FILES.key)


def refused_records(records: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine table's schema."""
    return conform_to_schema(
        records.where(~is_not_rejected()).withColumnRenamed(OUTCOME, "reason"),
        QUARANTINE,
    )


def build_import_log_edits(
    files: DataFrame, records: DataFrame, forget: DataFrame | None = None
) -> Edits:
    """Build edits that log files and their rejected records, deleting old entries for `forget` files."""
    entries = {IMPORTED_FILES.name: files, QUARANTINE.name: refused_records(records)}
    deletes = [] if forget is None else [delete_edit(forget)]
    return {
        name: union_all([append_edit(df), *deletes]) for name, df in entries.items()
    }
