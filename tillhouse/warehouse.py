"""A file-based retail database in which each job's changes are committed atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright

from tillhouse.database import Database
from tillhouse.operators.daily_revenue import (
    SOURCE_TABLES,
    build_daily_revenue_edit,
    build_daily_revenue_table,
)
from tillhouse.operators.edits import (
    DELETE,
    EDIT_COLUMN,
    REPLACE,
    append_edit,
    conform_to_schema,
    delete_edit,
    is_edit,
)
from tillhouse.operators.totals import with_totals_and_points
from tillhouse.plans.id_filter import IdFilter
from tillhouse.plans.joins import union_all
from tillhouse.plans.scratch import create_scratch_folder, scratch_scope
from tillhouse.schema import DAILY_REVENUE, DECLARED_TABLES, ORDER_ITEMS, ORDERS, TABLES
from tillhouse.sources.extract import open_extract
from tillhouse.sources.versioned import (
    PARTITION_COLUMN,
    Manifest,
    StoredTable,
    VersionedFolder,
)

# Partition by ranges of 2^20 ids, modulo _MAX_PARTITIONS to cap the partition count.
_RANGE_BITS = 20
_MAX_PARTITIONS = 4096


class Snapshot(Database):
    """A view of a warehouse at one version, isolated from later commits.

    A declared table that was never written reads as empty.
    """

    def __init__(self, folder: VersionedFolder, manifest: Manifest):
        super().__init__(lambda name: self._read(name).drop(PARTITION_COLUMN))
        self.manifest = manifest
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        """Return whether the table has been written."""
        return name in self.manifest.tables

    def table_names(self) -> list[str]:
        """List the nine retail tables, plus any log and result tables that have been written."""
        return list({**TABLES, **self.manifest.tables})

    def near_orders(self, df: DataFrame) -> Database:
        names = [
            name
            for name, table in self.manifest.tables.items()
            if PARTITION_COLUMN in table.ddl
        ]
        if not names:
            return self
        partitions = [
            n for (n,) in df.select(_partition_expr("order_id")).distinct().collect()
        ]
        pruned = {
            name: self._read(name).where(col(PARTITION_COLUMN).isin(partitions))
            for name in names
        }
        return self.with_tables(
            **{
                name: table_df.drop(PARTITION_COLUMN)
                for name, table_df in pruned.items()
            }
        )

    def candidates(self, name: str, id_filter: IdFilter) -> DataFrame:
        return self._read(name, id_filter).drop(PARTITION_COLUMN)

    def _read(self, name: str, id_filter: IdFilter | None = None) -> DataFrame:
        """Read a table, filtering first because edits and backfills may each require a shuffle."""
        prefilter = id_filter.candidates if id_filter else lambda df: df
        stored = self.manifest.tables.get(name) or _empty_stored_table(name)
        properties = self.manifest.properties
        if "extract" not in properties or name not in TABLES or stored.rows:
            return self._folder.read(stored, narrow=prefilter)
        extract = open_extract(self._folder.spark, properties["extract"])
        filter_order_items = (
            id_filter and name == ORDERS.name and id_filter.key == "order_id"
        )
        sources = [name, ORDER_ITEMS.name] if filter_order_items else [name]
        extract = extract.with_tables(
            **{source: prefilter(extract[source]) for source in sources}
        )
        if properties["backfilled"]:
            extract = with_totals_and_points(extract)
        return self._folder.read(
            stored, conform_to_schema(extract[name], TABLES[name]), prefilter
        )


class Warehouse:
    """The nine retail tables, their logs and any published results. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """An empty warehouse in a new folder under `spark.checkpoint.dir`."""
        return cls(spark, create_scratch_folder(spark))

    @classmethod
    def over_extract(
        cls,
        spark: SparkSession,
        extract_dir: str,
        path: str | None = None,
        backfilled: bool = True,
    ) -> Warehouse:
        """Create a warehouse backed by a Parquet extract, without copying the data.

        Jobs write only their changes to `path` (a new scratch folder by default), which makes it
        cheap to test a feed. Order totals and loyalty points are computed on read, or start at 0
        if `backfilled` is false.
        """
        warehouse = cls(spark, path) if path else cls.in_scratch(spark)
        properties = {"extract": str(extract_dir), "backfilled": backfilled}
        base_manifest = replace(
            warehouse.folder.latest().emptied(), properties=properties
        )
        warehouse.folder.publish(base_manifest, {})
        return warehouse

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version."""
        return Snapshot(self.folder, self.folder.latest())

    def reset(self, tables: Mapping[str, DataFrame] | None = None) -> Snapshot:
        """Overwrite the database with the nine typed tables. Those not in `tables` are empty."""
        empty_manifest = replace(
            self.folder.latest().emptied(),
            tables={n: _empty_stored_table(n) for n in TABLES},
        )
        return self.commit(Snapshot(self.folder, empty_manifest), tables or {})

    @scratch_scope()
    def commit(self, base: Snapshot, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Commit edits and full tables computed from `base` as the next version."""
        if DAILY_REVENUE.name in base:
            tables = _with_daily_revenue(base, tables)
        return self._store(base, tables)

    def compact(self, min_edits: int = 1) -> Snapshot:
        """Rewrite tables that have accumulated at least `min_edits` edits, to speed up reads."""
        db = self.snapshot()
        to_compact = [
            name
            for name, table in db.manifest.tables.items()
            if len(table.edits) >= min_edits
        ]
        return (
            self._store(db, {name: db[name] for name in to_compact})
            if to_compact
            else db
        )

    def merge_recent_edits(self, min_edits: int) -> Snapshot:
        """Merge each table's edits since its last merge into one, if it has at least `min_edits`.

        Unlike `compact`, this reads and writes only those edits, regardless of table size.
        """
        db = self.snapshot()
        tables = dict(db.manifest.tables)
        properties = dict(db.manifest.properties)
        merged_edits = {}
        for name, table in db.manifest.tables.items():
            last_merge_version = properties.get(f"{name} merged in", 0)
            recent = replace(
                table, rows=(), edits=table.edits_after(last_merge_version)
            )
            if len(recent.edits) >= min_edits:
                merged_edits[name] = self._as_one_edit(recent)
                tables[name] = replace(table, edits=table.edits[: -len(recent.edits)])
                properties[f"{name} merged in"] = db.manifest.version + 1
        base_snapshot = Snapshot(
            self.folder, Manifest(db.manifest.version, tables, properties)
        )
        return self._store(base_snapshot, merged_edits) if merged_edits else db

    def _as_one_edit(self, table: StoredTable) -> DataFrame:
        edit_dfs = [append_edit(self.folder.read(table))]
        if removal_dirs := table.edits_of(REPLACE, DELETE):
            removed_df = self.folder.read(StoredTable(table.ddl, rows=removal_dirs))
            edit_dfs.append(delete_edit(removed_df.select(*table.key).distinct()))
        return union_all(edit_dfs)

    def _store(self, base: Snapshot, tables: Mapping[str, DataFrame]) -> Snapshot:
        stored = base.manifest.tables
        conformed = {
            name: _to_storage_format(name, df, stored.get(name))
            for name, df in tables.items()
        }
        keys = {name: table.key for name, table in DECLARED_TABLES.items()}
        return Snapshot(self.folder, self.folder.commit(base.manifest, conformed, keys))


def _empty_stored_table(name: str) -> StoredTable:
    return StoredTable(DECLARED_TABLES[name].ddl, DECLARED_TABLES[name].key)


def _partition_expr(key: str) -> Column:
    return pmod(shiftright(key, _RANGE_BITS), lit(_MAX_PARTITIONS)).cast("int")


def _to_storage_format(
    name: str, df: DataFrame, stored: StoredTable | None
) -> DataFrame:
    """Apply a declared table's schema and storage layout to its rows or to an edit of `stored`."""
    table = DECLARED_TABLES.get(name)
    if table is None:
        return df
    if is_edit(df):
        df = conform_to_schema(df, table, keep=[EDIT_COLUMN])
        if stored and PARTITION_COLUMN in stored.ddl:
            return df.withColumn(
                PARTITION_COLUMN, _partition_expr(table.partitioned_by)
            )
        return df
    df = conform_to_schema(df, table)
    sort_columns = [table.sorted_by] if table.sorted_by else []
    if table.partitioned_by:
        df = df.withColumn(PARTITION_COLUMN, _partition_expr(table.partitioned_by))
        df = df.hint("rebalance", PARTITION_COLUMN)
        sort_columns = [PARTITION_COLUMN, *sort_columns]
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def _with_daily_revenue(
    base: Snapshot, tables: Mapping[str, DataFrame]
) -> Mapping[str, DataFrame]:
    """Return `tables` plus the daily revenue update derived from any order or line changes."""
    sources = {name: tables[name] for name in SOURCE_TABLES if name in tables}
    if not sources:
        return tables
    if all(map(is_edit, sources.values())):
        revenue = build_daily_revenue_edit(base, sources)
    else:
        revenue = build_daily_revenue_table(base.with_edits(sources))
    return {**tables, DAILY_REVENUE.name: revenue}
