"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also
gives the planner accurate size statistics, so that a small batch joined to a large table is
broadcast instead of both sides being shuffled.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new folder under the scratch root."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Jobs wrap their work in this so that a long-running stream does not accumulate temporary files.
    """
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage as Parquet and return a DataFrame that reads it back."""
    path = create_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
