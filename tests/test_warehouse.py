from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support.tables import assert_same_rows, create_df, collect_tuples
from tillhouse import Warehouse
from tillhouse.loading import jobs
from tillhouse.operators.edits import append_edit, delete_edit, upsert_edit
from tillhouse.plans.scratch import materialize, scratch_scope, get_scratch_root
from tillhouse.schema import BRANDS, ORDERS, TABLES
from tillhouse.sources.extract import read_table
from tillhouse.sources.versioned import ConcurrentCommitError


@pytest.fixture
def brands(spark):
    return lambda *rows: create_df(
        spark, BRANDS, [dict(zip(BRANDS.columns, row)) for row in rows]
    )


def test_reset_creates_empty_tables_with_expected_schemas(shop, warehouse):
    warehouse.reset()
    db = warehouse.snapshot()
    for name in TABLES:
        assert db[name].isEmpty()
        assert db[name].dtypes == shop[name].dtypes


def test_edits_apply_in_order_and_survive_compaction(warehouse, brands):
    edits = [
        append_edit(brands((2, "b"), (3, "c"))),
        delete_edit(brands((1,), (2,))),
        append_edit(brands((2, "again"))),
        upsert_edit(brands((3, "new"))),
    ]
    versions = [
        warehouse.commit(warehouse.snapshot(), {"brands": edit}) for edit in edits
    ]
    assert_same_rows(versions[-1].brands, [(2, "again"), (3, "new")])

    compacted = warehouse.compact()
    assert_same_rows(compacted.brands, [(2, "again"), (3, "new")])
    assert not compacted.manifest.tables["brands"].edits
    assert len(warehouse.folder.unused_directories()) == 4
    assert_same_rows(versions[0].brands, [(1, "Acme"), (2, "b"), (3, "c")])


def test_merging_edits_preserves_base_files_and_earlier_merges(warehouse, brands):
    base = warehouse.reset({"brands": brands((1, "a"), (2, "b"))}).manifest.tables[
        "brands"
    ]

    def commit_and_merge(*edits):
        for edit in edits:
            warehouse.commit(warehouse.snapshot(), {"brands": edit})
        return warehouse.merge_recent_edits(min_edits=3).manifest.tables["brands"]

    first = commit_and_merge(*(append_edit(brands((key, "new"))) for key in (3, 4, 5)))
    second = commit_and_merge(
        delete_edit(brands((1,), (3,))),
        append_edit(brands((1, "again"))),
        upsert_edit(brands((4, "other"))),
    )
    assert (second.rows, second.edits[:1], len(second.edits)) == (
        base.rows,
        first.edits,
        3,
    )
    expected = [(1, "again"), (2, "b"), (4, "other"), (5, "new")]
    assert_same_rows(warehouse.snapshot().brands, expected)


def test_only_replaced_tables_are_listed_as_unused(warehouse, shop, brands):
    first = warehouse.reset({"brands": shop.brands, "stores": shop.stores})
    second = warehouse.commit(first, {"brands": brands((2, "b"))})
    folder = warehouse.folder
    folder.write(shop.stores, f"{folder.new_directory(second.manifest)}/stores")

    [replaced_dir] = first.manifest.tables["brands"].rows
    assert folder.unused_directories() == [f"{folder.path}/{replaced_dir}"]


def test_failed_commit_exposes_no_partial_writes(warehouse, brands):
    db = warehouse.snapshot()
    failing_df = db.stocks.withColumn("quantity", raise_error("stopped"))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.commit(db, {"brands": brands((2, "b")), "stocks": failing_df})
    assert collect_tuples(warehouse.snapshot().brands) == [(1, "Acme")]
    assert collect_tuples(
        warehouse.commit(db, {"brands": brands((2, "b"))}).brands
    ) == [(2, "b")]


def test_commit_from_stale_snapshot_is_rejected(warehouse, brands):
    stale_snapshot = warehouse.snapshot()
    warehouse.commit(stale_snapshot, {"brands": brands((2, "first"))})
    with pytest.raises(ConcurrentCommitError):
        warehouse.commit(stale_snapshot, {"brands": brands((2, "second"))})
    assert collect_tuples(warehouse.snapshot().brands) == [(2, "first")]


def test_build_database_replaces_existing_database(spark, shop_data, tmp_path, brands):
    warehouse = Warehouse(spark, tmp_path / "odd [name] {1}")
    warehouse.reset({"brands": brands((2, "old")), "notes": brands((3, "old"))})
    db = jobs.build_database(warehouse, shop_data)

    assert "notes" not in db
    db.create_views("built_")
    assert collect_tuples(spark.sql("SELECT brand_name FROM built_brands")) == [
        ("Acme",)
    ]


def test_unparseable_dates_are_reported(spark, shop_data, tmp_path):
    orders = read_table(spark, shop_data, ORDERS)
    db = jobs.store_orders_with_parsed_dates(Warehouse(spark, tmp_path), orders)
    assert collect_tuples(db[jobs.UNPARSED_DATES]) == [
        (4, "shipped_date", "0000-00-00")
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
        for path in scoped_paths
    )
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert unscoped_paths and all(path.exists() for path in unscoped_paths)
