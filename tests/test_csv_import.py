"""Tests for importing CSV files from disk. All data, including malformed lines, is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.loading import jobs
from tillhouse.schema import BRANDS, ORDERS, PRODUCTS, STOCKS
from tillhouse.sources.csv_files import read_csv_export, read_csv_files


@pytest.fixture
def files(tmp_path):
    def write_csv_files(**contents: str) -> str:
        folder = tmp_path / "csv"
        folder.mkdir(exist_ok=True)
        for name, text in contents.items():
            (folder / f"{name}.csv").write_bytes(text.encode())
        return str(folder)

    return write_csv_files


def test_line_numbers_are_continuous_across_file_splits(spark, files, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    text = "".join(f"{number}\n" for number in range(1, 1500))
    lines = read_csv_files(spark, files(first=text, second=text, short="1\n2"), BRANDS)
    assert lines.count() == 3000
    assert lines.where("line_no != cast(line_text AS int)").isEmpty()


def test_columns_are_mapped_by_per_file_header(spark, files, warehouse):
    folder = files(
        a="product_id,product_name,brand_id,category_id,model_year,list_price\r\n"
        '1,"Wheel 16"", red\\",9,6,2016,1549\r\n\r\n'
        '2,Wheel 20",9,6,2016,1\r\n',
        b="list_price,model_year,category_id,brand_id,product_name,product_id\n"
        '0.005,NULL,"",,  a\rb ,003\n'
        "1e3,2016,1,1,x,4\n"
        "1,2016,1,1,x,NULL",
    )
    for _ in range(2):
        db = jobs.replace_from_csv(
            warehouse, PRODUCTS, read_csv_files(spark, folder, PRODUCTS)
        )

    assert_same_rows(
        db.products,
        [
            (1, 'Wheel 16", red\\', 2016, 1549, 6, 9),
            (3, "  a\rb ", None, Decimal("0.01"), None, None),
        ],
    )
    assert_same_rows(
        db["quarantine"].select("line_no", "line_text", "reason"),
        [
            (4, '2,Wheel 20",9,6,2016,1\r', "malformed"),
            (3, "1e3,2016,1,1,x,4", "bad_value"),
            (4, "1,2016,1,1,x,NULL", "missing_value"),
        ],
    )


def test_file_is_appended_once_with_defaults_for_omitted_columns(
    spark, files, warehouse
):
    header = ",".join(ORDERS.source_columns)
    for name, order_id in (("first", 11), ("second", 12)):
        folder = files(**{name: f"{header}\n{order_id},1,1,2016-1-3,soon,NULL,1,1\n"})
        db = jobs.append_from_csv(
            warehouse, ORDERS, read_csv_files(spark, folder, ORDERS)
        )

    assert db.orders.count() == 7
    assert_same_rows(
        db.orders.where("order_id > 10"),
        [
            (order_id, 1, 1, date(2016, 1, 3), None, None, 0, 1, 1)
            for order_id in (11, 12)
        ],
    )


def test_overwritten_file_with_new_content_is_loaded_once(spark, files, warehouse):
    for record in ("2,Monday", "3,Tuesday", "3,Tuesday"):
        folder = files(daily=f"brand_id,brand_name\n{record}\n")
        db = jobs.append_from_csv(
            warehouse, BRANDS, read_csv_files(spark, folder, BRANDS)
        )
    assert_same_rows(db.brands, [(1, "Acme"), (2, "Monday"), (3, "Tuesday")])


def test_replacing_table_resets_its_load_history(spark, files, warehouse):
    folder = files(
        old="brand_id,brand_name\n2,Old\nx,Bad\n", new="brand_id,brand_name\n3,New\n"
    )
    old_lines, new_lines = (
        read_csv_files(spark, f"{folder}/{name}.csv", BRANDS) for name in ("old", "new")
    )
    jobs.append_from_csv(warehouse, BRANDS, old_lines)

    assert jobs.replace_from_csv(warehouse, BRANDS, new_lines)["quarantine"].isEmpty()
    assert_same_rows(
        jobs.append_from_csv(warehouse, BRANDS, old_lines).brands,
        [(2, "Old"), (3, "New")],
    )


def test_rejections_cascade_down_manager_hierarchy_but_cycles_are_kept(
    spark, files, warehouse
):
    managers = {1: "NULL", 2: 3, 3: 2, 4: 99} | {key: key - 1 for key in range(5, 40)}
    folder = files(
        stores="store_id,store_name,phone,email,street,city,state,zip_code\n1,,,,,,,\n",
        staffs="staff_id,first_name,last_name,email,phone,active,store_id,manager_id\n"
        + "".join(
            f"{staff_id},,,,,1,1,{manager}\n" for staff_id, manager in managers.items()
        ),
        orders=",".join(ORDERS.source_columns)
        + "\n1,7,1,,,,39,1\n1,8,1,,,,2,1\n1,9,1,,,,1,1\n",
        notes="not,a,table\n",
    )
    db = jobs.import_database(warehouse, read_csv_export(spark, folder))

    assert_same_rows(db.staffs.select("staff_id"), [(1,), (2,), (3,)])
    assert collect_tuples(db.orders, "customer_id") == [(8,)]
    assert db.products.isEmpty()
    assert_same_rows(
        db["quarantine"].groupBy("table_name", "reason").count(),
        [
            ("staffs", "missing_parent", 36),
            ("orders", "missing_parent", 1),
            ("orders", "duplicate_key", 1),
        ],
    )


def test_export_without_tables_raises(spark, files):
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, files(notes="a\n"))


def test_merge_product_catalog_is_idempotent(spark, files, warehouse):
    header = ",".join(PRODUCTS.columns)
    folder = files(
        a=f"{header}\n1,Early,,,,\n5,New,,,1,1\n",
        b=f"{header}\n1,Late,,,,\n1,Bad,,,7,\n",
    )
    lines = read_csv_files(spark, folder, PRODUCTS)

    first_run, second_run = (
        jobs.merge_product_catalog(warehouse, lines) for _ in range(2)
    )

    changes = first_run[jobs.CATALOGUE_CHANGES].select("product_name", "action")
    assert_same_rows(changes, [("Late", "updated"), ("New", "inserted")])
    assert (
        collect_tuples(second_run[jobs.CATALOGUE_CHANGES], "action")
        == [("unchanged",)] * 2
    )
    assert_same_rows(second_run.products, collect_tuples(first_run.products))
    assert collect_tuples(second_run["quarantine"], "reason") == [("missing_parent",)]


def test_merge_stock_counts_upserts_by_store_and_product(spark, files, warehouse):
    folder = files(counts="product_id,store_id,quantity\n1,1,3\n1,1,NULL\n4,2,8\n")
    for _ in range(2):
        db = jobs.merge_stock_counts(warehouse, read_csv_files(spark, folder, STOCKS))
    assert_same_rows(
        db.stocks, [(1, 1, None), (1, 2, 5), (1, 3, 0), (2, 1, 14), (2, 4, 8)]
    )
