"""Atomic commits across multiple Parquet tables.

Each commit writes its tables to a new directory and then creates one small manifest that lists
the directories of every table::

    <folder>/data/<version>-<random>/<table>/*.parquet
    <folder>/versions/<version>.json

Readers use the latest manifest, so they never see a partial commit. Files are never overwritten
or deleted, so a job that fails midway leaves the previous version intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.conditions import is_true
from tillhouse.operators.edits import APPEND, DELETE, EDIT_COLUMN, REPLACE, is_edit
from tillhouse.plans.joins import lookup
from tillhouse.plans.scratch import run_concurrently
from tillhouse.schema import to_ddl
from tillhouse.sources.filesystem import Folder, escape_glob

# Tables that contain this column are partitioned by it on write.
PARTITION_COLUMN = "partition_no"

_VERSION_COLUMN = "_version"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was published, so the job is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema, key, base data directories and subsequent edit directories."""

    ddl: str
    key: Sequence[str] = ()
    rows: Sequence[str] = ()
    edits: Sequence[str] = ()

    def edits_of(self, *kinds: str) -> list[str]:
        return [
            directory
            for directory in self.edits
            if directory.rpartition("=")[2] in kinds
        ]

    def edits_after(self, version: int) -> list[str]:
        return [
            directory
            for directory in self.edits
            if directory >= f"data/{version + 1:010d}"
        ]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a folder. Version 0 is the state before the first commit."""

    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    properties: Mapping[str, str | int] = field(default_factory=dict)

    def emptied(self) -> Manifest:
        """Return an empty manifest at the same version, as the base for a full overwrite."""
        return Manifest(self.version)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT cast(NULL AS STRUCT<{ddl}>) AS r) LIMIT 0"
    )


class VersionedFolder:
    """A folder of tables that are committed together atomically. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")

    def latest(self) -> Manifest:
        file_name = self._versions.last_name("*.json")
        if file_name is None:
            return Manifest()
        content = json.loads(self._versions.read_text(file_name))
        tables = {
            name: StoredTable(**table) for name, table in content["tables"].items()
        }
        return Manifest(content["version"], tables, content["properties"])

    def table(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.read(self.latest().tables[name])

    def read(
        self,
        table: StoredTable,
        base_df: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a table with its edits applied. `base_df` supplies externally stored base rows.

        Regardless of the number of edits, the base rows are joined at most once, against the
        deleted and replaced keys. `narrow` filters the rows read from this folder before that join.
        """
        df = narrow(self._scan(table.rows, table.ddl)) if base_df is None else base_df
        if not table.edits:
            return df
        ddl = f"{table.ddl}, {_VERSION_COLUMN} bigint"
        added_df = narrow(self._scan(table.edits_of(APPEND, REPLACE), ddl))
        if removal_dirs := table.edits_of(REPLACE, DELETE):
            by_key = self._scan(removal_dirs, ddl).groupBy(*table.key)
            tombstones = by_key.agg(F.max(_VERSION_COLUMN).alias("_removed_in"))
            df = lookup(df, tombstones, table.key, "left_anti", match_nulls=True)
            added_df = lookup(added_df, tombstones, table.key, match_nulls=True).where(
                ~is_true(col("_removed_in") > col(_VERSION_COLUMN))
            )
        return df.unionByName(added_df.select(*df.columns))

    def commit(
        self,
        base: Manifest,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> Manifest:
        """Write `tables` and publish them as the version after `base`.

        A DataFrame built by `operators.edits` is stored as an edit of its table, matched on the
        table's key columns in `keys`. Any other DataFrame overwrites its table. Tables not in
        `tables` are unchanged.
        """
        directory = self.new_directory(base)

        def write_table(name: str) -> StoredTable:
            df = tables[name]
            table_dir = f"{directory}/{name}"
            key = (keys or {}).get(name, ())
            if not is_edit(df):
                return replace(self.write(df, table_dir), key=key)
            stored = base.tables.get(name) or StoredTable(
                to_ddl(df.drop(EDIT_COLUMN).dtypes), key
            )
            edit_df = df.withColumn(
                _VERSION_COLUMN, lit(base.version + 1).cast("bigint")
            )
            return replace(
                stored,
                edits=[
                    *stored.edits,
                    *self.write(edit_df, table_dir, EDIT_COLUMN).rows,
                ],
            )

        return self.publish(
            base, dict(zip(tables, run_concurrently(self.spark, write_table, tables)))
        )

    def write(
        self, df: DataFrame, directory: str, split_by: str | None = None
    ) -> StoredTable:
        """Write a table under a `new_directory` path. Readers cannot see it until it is published.

        If `split_by` is given, the output is partitioned by that column, which is left out of the
        stored schema.
        """
        target = Folder(self.spark, f"{self.path}/{directory}")
        if split_by is None:
            df.write.partitionBy(*{PARTITION_COLUMN} & set(df.columns)).parquet(
                target.path
            )
            return StoredTable(to_ddl(df.dtypes), rows=[directory])
        df.write.partitionBy(split_by).parquet(target.path)
        partition_dirs = [
            f"{directory}/{name}" for name in target.names(f"{split_by}=*")
        ]
        return StoredTable(to_ddl(df.drop(split_by).dtypes), rows=partition_dirs)

    def new_directory(self, base: Manifest) -> str:
        """Return a unique relative path for the data files of the version after `base`."""
        return f"data/{base.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def publish(self, base: Manifest, tables: Mapping[str, StoredTable]) -> Manifest:
        """Create the manifest for the version after `base`, making the written tables visible."""
        manifest = Manifest(
            base.version + 1, {**base.tables, **tables}, base.properties
        )
        file_name = f"{manifest.version:010d}.json"
        try:
            self._versions.create_text(
                file_name, json.dumps(asdict(manifest), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} changed while the job ran"
            ) from error
        return manifest

    def unused_directories(self) -> list[str]:
        """List the table directories that the latest manifest does not reference.

        A retention policy may delete them once readers of older versions have finished.
        Directories of commits that may still be in progress are excluded.
        """
        manifest = self.latest()
        paths = (
            path
            for table in manifest.tables.values()
            for path in (*table.rows, *table.edits)
        )
        referenced = {tuple(path.split("/")[1:3]) for path in paths}
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{commit_dir}/{name}"
            for commit_dir in data_folder.names("[0-9]*-*")
            if int(commit_dir.partition("-")[0]) <= manifest.version
            for name in data_folder.names(f"{commit_dir}/*")
            if (commit_dir, name) not in referenced
        ]

    def _scan(self, directories: Iterable[str], ddl: str) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{directory}") for directory in directories]
        if not paths:
            return create_empty_df(self.spark, ddl)
        return self.spark.read.schema(ddl).parquet(*paths)
