from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support.awkward_data import generate_edge_case_tables
from tests.support.shuffles import PADDED_SHOP, ShuffleMetrics, collect_shuffle_metrics
from tests.support.small_shop import SMALL_SHOP
from tests.support.tables import write_extract
from tillhouse import Database, Warehouse, build_session
from tillhouse.loading.jobs import build_database
from tillhouse.plans.ordered import MAX_GROUP_ROWS

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The tests run thousands of tiny stages. The settings below only reduce per-stage overhead.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(configure) -> None:
    """Lower the skew threshold so that groups of a few dozen rows count as hot keys."""
    configure({MAX_GROUP_ROWS: 25})


@pytest.fixture
def shuffles(configure, monkeypatch) -> list[ShuffleMetrics]:
    """Record shuffle metrics for every table the test writes.

    Automatic broadcast joins and AQE are disabled so that joins run as they would on large tables.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    metrics = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
        metrics.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return metrics


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def shop_data(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("shop"), SMALL_SHOP)


@pytest.fixture(scope="session")
def crowded_data(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("crowded"), PADDED_SHOP)


@pytest.fixture(scope="session")
def shop(spark, shop_data, tmp_path_factory) -> Database:
    """Shared database built from the small shop dataset. Tests must treat it as read-only."""
    return build_database(Warehouse(spark, tmp_path_factory.mktemp("built")), shop_data)


@pytest.fixture
def warehouse(spark, shop_data, tmp_path) -> Warehouse:
    """Isolated per-test warehouse over the small shop dataset."""
    return Warehouse.over_extract(spark, shop_data, tmp_path / "warehouse")
