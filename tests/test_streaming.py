"""Streaming jobs must produce the same tables regardless of batch boundaries or restarts."""

import os
import time
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.one_by_one import ReferenceShop
from tests.support.small_shop import line
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    read_extract,
    run_duckdb_query,
    to_tuples,
)
from tillhouse import Warehouse
from tillhouse.changes.jobs import apply_deferred_requests, replay_feeds
from tillhouse.functions.money import round_to_cents
from tillhouse.plain_sql import get_plain_sql
from tillhouse.schema import CHANGE_FEED, LINE_FEED, ORDER_ITEMS, TABLES
from tillhouse.sources.csv_files import stream_csv_files
from tillhouse.streaming import jobs, queries


def backdate_file(path, days):
    mtime = time.time() - days * 86_400
    os.utime(path, (mtime, mtime))


class LandingZone:
    """Input folder for a feed. Each new file is backdated 30 days more than the previous one."""

    def __init__(self, spark, parent, feed):
        self.folder = parent / feed.name
        self.feed = feed
        self.numbers = count()
        self.folder.mkdir()
        self.stream = jobs.read_feed(spark, self.folder, feed)

    def deliver(self, rows):
        file_index = next(self.numbers)
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(self.feed, rows), path)
        backdate_file(path, days=30 * file_index)


class FailAfterCommit(Warehouse):
    """Warehouse that fails after committing but before Spark does, forcing a batch replay."""

    def commit(self, base, tables):
        super().commit(base, tables)
        raise RuntimeError("stopped on purpose")


@pytest.fixture
def tables(awkward_data):
    return read_extract(awkward_data)


@pytest.fixture
def warehouse(spark, awkward_data, tmp_path):
    return Warehouse.over_extract(spark, awkward_data, tmp_path / "warehouse")


@pytest.fixture
def run_with_a_stop(spark, warehouse, tmp_path):
    """Return a runner that fails a job after its first commit, adds input and restarts it."""

    def run(job, deliver_first, deliver_second):
        deliver_first()
        failing_warehouse = FailAfterCommit(spark, warehouse.folder.path)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            jobs.run(job(failing_warehouse), tmp_path / "checkpoint").awaitTermination()
        deliver_second()
        jobs.run(job(warehouse), tmp_path / "checkpoint").awaitTermination()
        return warehouse.snapshot()

    return run


@pytest.fixture
def run_in_two_batches(spark, run_with_a_stop, tmp_path):
    def run(job, feed, rows):
        landing = LandingZone(spark, tmp_path, feed)
        midpoint = len(rows) // 2
        return run_with_a_stop(
            partial(job, landing.stream),
            partial(landing.deliver, rows[:midpoint]),
            partial(landing.deliver, rows[midpoint - 20 :]),
        )

    return run


def assert_same_tables(
    db, reference, names=("customers", "orders", "order_items", "stocks")
):
    for name in names:
        assert_same_rows(
            db[name], to_tuples(reference.table(name), TABLES[name].columns)
        )


def test_order_lines_match_reference(tables, run_in_two_batches):
    lines = tables[LINE_FEED.name]
    db = run_in_two_batches(jobs.stream_order_lines, LINE_FEED, lines)
    expected = ReferenceShop(tables).replay(lines=lines)
    assert_same_tables(db, expected)
    assert_same_rows(
        db["line_journal"].select("seq", "outcome"), expected.line_outcomes.items()
    )


@pytest.mark.parametrize("kind", jobs.JOBS_BY_KIND)
def test_single_kind_changes_match_reference(tables, run_in_two_batches, kind):
    changes = tables[CHANGE_FEED.name]
    db = run_in_two_batches(
        partial(jobs.stream_changes, kind=kind), CHANGE_FEED, changes
    )
    expected = ReferenceShop(tables).replay(
        [change for change in changes if change["kind"] == kind]
    )
    assert_same_tables(db, expected)
    outcomes_df = db["change_journal"].select("seq", "outcome")
    assert_same_rows(outcomes_df, expected.change_outcomes.items())


def test_mixed_order_changes_match_reference(tables, run_in_two_batches):
    changes = tables[CHANGE_FEED.name]
    db = run_in_two_batches(jobs.stream_order_changes, CHANGE_FEED, changes)
    assert_same_tables(
        db, ReferenceShop(tables).replay(changes), ["customers", "orders"]
    )


def test_faster_feed_is_buffered_until_slower_feed_catches_up(
    spark, tables, warehouse, run_with_a_stop, tmp_path
):
    all_changes = tables[CHANGE_FEED.name]
    all_lines = tables[LINE_FEED.name]
    changes, lines = (
        LandingZone(spark, tmp_path, feed) for feed in (CHANGE_FEED, LINE_FEED)
    )

    db = run_with_a_stop(
        partial(jobs.stream_all_changes, changes.stream, lines.stream),
        partial(lines.deliver, all_lines),
        partial(changes.deliver, all_changes[:250]),
    )
    watermark = max(change["seq"] for change in all_changes[:250])
    deferred_seqs = {(line["seq"],) for line in all_lines if line["seq"] > watermark}
    assert_same_rows(db["waiting_requests"].select("seq"), deferred_seqs)

    empty_lines_df = create_df(spark, LINE_FEED, [])
    db = replay_feeds(
        warehouse, create_df(spark, CHANGE_FEED, all_changes), empty_lines_df
    )
    assert db["waiting_requests"].isEmpty()
    assert_same_tables(db, ReferenceShop(tables).replay(all_changes, all_lines))


def test_heartbeat_and_end_of_input_flush_deferred_lines(spark, shop_data, tmp_path):
    warehouse = Warehouse.over_extract(spark, shop_data, tmp_path / "shop")
    changes, lines = (
        LandingZone(spark, tmp_path, feed) for feed in (CHANGE_FEED, LINE_FEED)
    )

    def ingest_and_count_accepted(landing, rows):
        landing.deliver(rows)
        writer = jobs.stream_all_changes(changes.stream, lines.stream, warehouse)
        jobs.run(writer, tmp_path / "checkpoint").awaitTermination()
        return (
            warehouse.snapshot()["line_journal"].where("outcome = 'accepted'").count()
        )

    assert (
        ingest_and_count_accepted(lines, [line(5, 1, 1, seq=seq) for seq in (1, 2, 4)])
        == 0
    )
    assert ingest_and_count_accepted(changes, [{"seq": 3, "kind": "heartbeat"}]) == 2
    db = apply_deferred_requests(warehouse)
    assert (
        db.order_items.where("order_id = 5").count() == 3
        and db["waiting_requests"].isEmpty()
    )


def test_stream_compacts_edits_without_rewriting_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "MERGE_AFTER_EDITS", 2)
    landing = LandingZone(spark, tmp_path, CHANGE_FEED)
    for seq in range(3):
        landing.deliver([{"seq": seq, "kind": "insert_order"}])
    stream_df = jobs.read_feed(spark, landing.folder, CHANGE_FEED, files_per_batch=1)

    writer = jobs.stream_new_orders(stream_df, warehouse)
    jobs.run(writer, tmp_path / "checkpoint").awaitTermination()

    db = warehouse.snapshot()
    assert_same_rows(db["arrived_orders"].select("seq"), [(0,), (1,), (2,)])
    table_entry = db.manifest.tables["arrived_orders"]
    assert (len(table_entry.rows), len(table_entry.edits)) == (0, 2)


def test_new_orders_with_reversed_input(tables, awkward_data, run_in_two_batches):
    db = run_in_two_batches(
        jobs.stream_new_orders, CHANGE_FEED, tables[CHANGE_FEED.name][::-1]
    )
    expected = run_duckdb_query(awkward_data, get_plain_sql(queries.stream_new_orders))
    assert_same_rows(db["arrived_orders"], expected.fetchall())


def test_daily_demand_with_reversed_input(tables, awkward_data, run_in_two_batches):
    db = run_in_two_batches(
        jobs.stream_daily_demand, LINE_FEED, tables[LINE_FEED.name][::-1]
    )
    demand_df = db["daily_demand"].withColumn(
        "amount", round_to_cents("amount").cast("double")
    )
    expected = run_duckdb_query(
        awkward_data, get_plain_sql(queries.stream_daily_store_demand)
    )
    assert_same_rows(demand_df, expected.fetchall())


def test_unmatched_lines_join_order_headers_after_restart(
    spark, tables, awkward_data, run_with_a_stop, tmp_path
):
    lines, changes = (
        LandingZone(spark, tmp_path, feed) for feed in (LINE_FEED, CHANGE_FEED)
    )

    def deliver(line_slice, change_slice):
        lines.deliver(tables[LINE_FEED.name][line_slice])
        changes.deliver(tables[CHANGE_FEED.name][change_slice])

    db = run_with_a_stop(
        partial(jobs.stream_line_matches, lines.stream, changes.stream),
        partial(deliver, slice(0, 400), slice(400, None)),
        partial(deliver, slice(350, None), slice(0, 400)),
    )
    expected = run_duckdb_query(
        awkward_data, get_plain_sql(queries.stream_match_lines_to_orders)
    )
    assert_same_rows(db["line_matches"], expected.fetchall())


def test_each_csv_file_is_loaded_exactly_once(
    spark, warehouse, run_with_a_stop, tmp_path
):
    warehouse.reset()
    folder = tmp_path / "landing"
    folder.mkdir()
    # The last record is intentionally malformed.
    csv_text = (
        "product_id,order_id,quantity,list_price,discount\n2,1,3,4,0\n2,1,3,4,0\n2,1\n"
    )
    stream_df = stream_csv_files(spark, str(folder), ORDER_ITEMS)

    def deliver_backdated_file():
        (folder / "b.csv").write_text(csv_text)
        backdate_file(folder / "b.csv", days=30)

    db = run_with_a_stop(
        partial(jobs.stream_csv_import, stream_df, table=ORDER_ITEMS),
        partial((folder / "a.csv").write_text, csv_text),
        deliver_backdated_file,
    )
    assert_same_rows(db.order_items, [(1, 2, 3, 4, 0)] * 4)
    assert_same_rows(db["quarantine"].select("line_no", "line_text"), [(4, "2,1")] * 2)
