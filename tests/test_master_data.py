"""Tests for validated inserts, restricted deletes and CSV export. All records are synthetic."""

import random
from pathlib import Path

from tests.support.small_shop import SMALL_SHOP
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_tuples,
    write_extract,
)
from tillhouse import Warehouse
from tillhouse.changes.jobs import delete_master_records
from tillhouse.loading import export, jobs, queries
from tillhouse.schema import IMPORT_LINES, TABLES
from tillhouse.sources.csv_files import read_csv_export
from tillhouse.sources.versioned import VersionedFolder


def create_import_lines_df(spark, **records):
    rows = [
        dict(zip(IMPORT_LINES.columns, (file_id, line_no, name, text)))
        for file_id, (name, csv_lines) in enumerate(records.items())
        for line_no, text in enumerate(
            [",".join(TABLES[name].source_columns), *csv_lines], 1
        )
    ]
    return create_df(spark, IMPORT_LINES, rows)


def test_inserts_match_sequential_execution_and_are_idempotent(spark, warehouse):
    rng = random.Random(1)
    staff = [(n, n - 1) for n in range(4, 12)] + [(50, 51), (51, 51), (50, 51), (1, 99)]
    staff += [(rng.randrange(1, 40), rng.randrange(1, 45)) for _ in range(120)]
    existing_ids, rejected = {1, 2, 3}, []
    for line_no, (staff_id, manager_id) in enumerate(staff, 2):
        if manager_id not in existing_ids | {staff_id}:
            rejected.append(("staffs", line_no, "missing_parent"))
        elif staff_id in existing_ids:
            rejected.append(("staffs", line_no, "duplicate_key"))
        else:
            existing_ids.add(staff_id)
    lines_df = create_import_lines_df(
        spark,
        staffs=[f"{staff_id},,,,,1,7,{manager_id}" for staff_id, manager_id in staff],
        products=["9,Orphan,,,1,8", "9,Fine,,,1,2"],
        brands=["1,Taken", "2,New", "2,Again", "x,Bad", ",Keyless", '3,"Open'],
        stores=["7,West,,,,,,"],
        customers=["8,Eve,,,,,,,"],
    )
    reasons = {
        2: "duplicate_key",
        4: "duplicate_key",
        5: "bad_value",
        6: "missing_value",
    }
    rejected += [("brands", *entry) for entry in (reasons | {7: "malformed"}).items()]

    jobs.insert_master_records(warehouse, lines_df)
    db = jobs.insert_master_records(warehouse, lines_df)

    quarantined_df = db["quarantine"].select("table_name", "line_no", "reason")
    assert_same_rows(quarantined_df, [*rejected, ("products", 2, "missing_parent")])
    assert_same_rows(db.staffs.select("staff_id"), zip(existing_ids))
    assert_same_rows(db.brands, [(1, "Acme"), (2, "New")])
    assert collect_tuples(db.products.where("product_id = 9"), "product_name") == [
        ("Fine",)
    ]
    assert collect_tuples(db.customers.where("customer_id = 8"), "loyalty_point") == [
        (0,)
    ]


def test_deletes_unblock_parents_recursively_except_in_cycles(spark, tmp_path):
    managers = {
        10: 1,
        11: 10,
        12: 11,
        20: 20,
        21: 22,
        22: 21,
        23: 21,
        30: 99,
        31: 30,
        40: 99,
    }
    stores = {12: 3, 21: 4}
    extra_rows = {
        "staffs": [
            {"staff_id": n, "manager_id": manager, "store_id": stores.get(n)}
            for n, manager in managers.items()
        ],
        "stores": [{"store_id": 3}, {"store_id": 4}],
        "brands": [{"brand_id": 2}, {"brand_id": 3}],
        "products": [
            {"product_id": 5, "brand_id": 2},
            {"product_id": 6, "brand_id": 3},
        ],
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in SMALL_SHOP.items()
    }
    warehouse = Warehouse.over_extract(spark, write_extract(tmp_path, tables))
    child_counts = {
        "staffs": {1: 4, 10: 0, 11: 0, 12: 0, 20: 1, 21: 1, 22: 1, 23: 0, 30: 1, 40: 0},
        "stores": {3: 0, 4: 1},
        "brands": {2: 0, 3: 1},
        "products": {3: 3, 5: 0},
    }
    expected = [
        (name, row_id, count, "blocked" if count else "deleted")
        for name, counts in child_counts.items()
        for row_id, count in counts.items()
    ] + [("categories", 77, 0, "not_found")]
    request_rows = [row[:2] for row in expected * 2] + [("brands", None)]
    requests_df = spark.createDataFrame(request_rows, "table_name string, row_id long")

    db = delete_master_records(warehouse, requests_df)

    assert_same_rows(db["master_deletions"], expected)
    assert_same_rows(db.staffs.select("staff_id"), zip([1, 2, 3, 20, 21, 22, 30, 31]))
    assert_same_rows(db.brands.select("brand_id"), zip([1, 3]))


def test_export_import_round_trip_preserves_tables(spark, shop, warehouse, tmp_path):
    folder = export.export_database(shop, VersionedFolder(spark, tmp_path / "export"))
    db = jobs.import_database(warehouse, read_csv_export(spark, folder))
    for name, table in TABLES.items():
        columns = table.source_columns
        assert_same_rows(
            db[name].select(*columns), collect_tuples(shop[name], *columns)
        )


def test_export_flags_lossy_rows_and_replaces_previous_export(
    spark, shop_data, tmp_path
):
    names = ["a b", "a\nb", "NULL", None, "", 'x,"y"\\']
    tables = {"brands": [{"brand_id": 1, "brand_name": name} for name in names]}
    data_dir = write_extract(
        tmp_path / "data", tables | {"order_items": SMALL_SHOP["order_items"][:1]}
    )
    queries.export_database(spark, shop_data, tmp_path / "export")
    records_df = queries.export_database(spark, data_dir, tmp_path / "export")

    lossless = ["1,a b", "1,NULL", '1,"x,""y""\\"']
    lossy = ["1,a b", "1,NULL", "1,"]
    expected = [("brands", text, False) for text in lossless] + [
        ("brands", t, True) for t in lossy
    ]
    assert_same_rows(
        records_df, [*expected, ("order_items", "1,1,2,379.99,0.1000", False)]
    )
    folder = Path(
        export.get_latest_export_folder(VersionedFolder(spark, tmp_path / "export"))
    )
    for name, table in TABLES.items():
        headers = {
            file.read_text().split("\n")[0] for file in (folder / name).glob("part-*")
        }
        assert headers == {",".join(table.source_columns)}
