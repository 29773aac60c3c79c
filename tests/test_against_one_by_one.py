"""Check jobs that cannot be expressed in SQL against the row-by-row reference implementation."""

from collections import Counter

import pytest

from tests.support.one_by_one import (
    ReferenceShop,
    expected_import_outcomes,
    deduplicate_and_sort_by_seq,
)
from tests.support.tables import (
    assert_same_rows,
    read_extract,
    collect_tuples,
    to_tuples,
)
from tillhouse import Warehouse
from tillhouse.changes import effects, jobs
from tillhouse.changes.queries import insert_lines_whole_order, replay_totals_and_points
from tillhouse.loading.jobs import import_database
from tillhouse.loading.queries import import_database as import_counts
from tillhouse.schema import CHANGE_FEED, IMPORT_LINES, LINE_FEED, ORDERS, TABLES
from tillhouse.sources.extract import read_table
from tillhouse.streaming.queries import stream_all_changes, stream_order_changes


@pytest.fixture(params=["sample tables", "awkward rows with hot groups"])
def data(request) -> str:
    if request.param == "sample tables":
        return request.getfixturevalue("small_data")
    request.getfixturevalue("small_slices")
    return request.getfixturevalue("awkward_data")


def test_replay_feeds_matches_reference(spark, data):
    tables = read_extract(data)
    expected = ReferenceShop(tables).replay(
        tables[CHANGE_FEED.name], tables[LINE_FEED.name]
    )
    warehouse = Warehouse.over_extract(spark, data)
    feeds = [read_table(spark, data, feed) for feed in (CHANGE_FEED, LINE_FEED)]

    db = jobs.replay_feeds(warehouse, *feeds)

    assert (
        dict(collect_tuples(db["change_journal"], "seq", "outcome"))
        == expected.change_outcomes
    )
    assert (
        dict(collect_tuples(db["line_journal"], "seq", "outcome"))
        == expected.line_outcomes
    )
    for name in ("customers", "orders", "order_items"):
        assert_same_rows(
            db[name], to_tuples(expected.table(name), TABLES[name].columns)
        )
    expected_stocks = to_tuples(
        expected.table("stocks"), ["store_id", "product_id", "before", "quantity"]
    )
    assert_same_rows(effects.compare_stock_levels(db), expected_stocks)
    assert jobs.replay_feeds(warehouse, *feeds).manifest.version == db.manifest.version


def test_replay_totals_and_points_match_reference(spark, small_data):
    tables = read_extract(small_data)
    reference = ReferenceShop(tables).replay(
        tables[CHANGE_FEED.name], tables[LINE_FEED.name]
    )
    totals = to_tuples(reference.table("orders"), ["order_id", "total_amount"])
    points = to_tuples(reference.table("customers"), ["customer_id", "loyalty_point"])
    assert_same_rows(
        replay_totals_and_points(spark, small_data),
        [
            ("order", key, None if total is None else float(total), None)
            for key, total in totals
        ]
        + [("customer", key, None, value) for key, value in points],
    )


def test_atomic_order_inserts_match_reference(spark, data):
    tables = read_extract(data)
    lines = deduplicate_and_sort_by_seq(tables[LINE_FEED.name])
    outcomes = ReferenceShop(tables).insert_whole_orders(lines).line_outcomes
    line_counts = Counter(
        line["order_id"] for line in lines if line["order_id"] is not None
    )
    failures = {
        line["order_id"]: line["seq"]
        for line in lines
        if outcomes[line["seq"]] not in ("accepted", "order_refused")
    }
    expected = [
        (key, n, key not in failures, failures.get(key))
        for key, n in line_counts.items()
    ]
    assert_same_rows(insert_lines_whole_order(spark, data), expected)


def test_stream_order_changes_matches_reference(spark, data):
    tables = read_extract(data)
    expected = ReferenceShop(tables).replay(tables[CHANGE_FEED.name]).table("orders")
    assert_same_rows(
        stream_order_changes(spark, data), to_tuples(expected, ORDERS.source_columns)
    )


def test_stream_all_changes_matches_reference(spark, small_data):
    tables = read_extract(small_data)
    changes, lines = (
        deduplicate_and_sort_by_seq(tables[feed.name])
        for feed in (CHANGE_FEED, LINE_FEED)
    )
    reference = ReferenceShop(tables).replay(changes, lines)
    expected = [
        (seq, request.get("kind", "insert_line"), outcomes[seq])
        for requests, outcomes in (
            (changes, reference.change_outcomes),
            (lines, reference.line_outcomes),
        )
        for seq, request in zip(outcomes, requests)
    ]
    assert_same_rows(stream_all_changes(spark, small_data).drop("order_id"), expected)


def test_import_counts_match_reference(spark, medium_data):
    outcomes = expected_import_outcomes(read_extract(medium_data)[IMPORT_LINES.name])
    counts = Counter((table, outcome) for (table, _, _), outcome in outcomes.items())
    assert_same_rows(
        import_counts(spark, medium_data), [(*key, n) for key, n in counts.items()]
    )


def test_import_quarantines_rejected_records(spark, awkward_data, tmp_path):
    lines = read_extract(awkward_data)[IMPORT_LINES.name]
    line_texts = {
        (line["file_id"], line["line_no"]): line["line_text"] for line in lines
    }
    outcomes = expected_import_outcomes(lines)

    db = import_database(
        Warehouse(spark, tmp_path), read_table(spark, awkward_data, IMPORT_LINES)
    )

    rejected_rows = [
        (table, str(file_id), line_no, line_texts[file_id, line_no], outcome)
        for (table, file_id, line_no), outcome in outcomes.items()
        if outcome != "loaded"
    ]
    assert_same_rows(db["quarantine"], rejected_rows)
    loaded_counts = Counter(
        table for (table, _, _), outcome in outcomes.items() if outcome == "loaded"
    )
    assert {name: db[name].count() for name in TABLES} == loaded_counts
