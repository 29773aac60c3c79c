from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from tests.support.small_shop import line, with_seq_numbers
from tests.support.tables import create_arrow_table, assert_same_rows, collect_tuples
from tillhouse import Warehouse
from tillhouse.cli import main
from tillhouse.reports.facts import read_sales_facts
from tillhouse.reports.queries import EXAMPLE_ARGUMENTS
from tillhouse.schema import LINE_FEED
from tillhouse.sources.versioned import VersionedFolder


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, *args: main([command, str(tmp_path / "db"), *map(str, args)])


def test_build_stream_and_report_end_to_end(spark, run, shop_data, tmp_path, capsys):
    pq.write_table(
        create_arrow_table(LINE_FEED, with_seq_numbers([line(5, 1, 7)])),
        tmp_path / "lines.parquet",
    )
    options = [
        f"--{k.replace('_', '-')}={value}"
        for k, value in asdict(EXAMPLE_ARGUMENTS).items()
    ]

    run("build", shop_data)
    run("stream", "order_lines", tmp_path / "lines.parquet", tmp_path / "checkpoint")
    run("repair")
    run("compact")
    run("report", tmp_path / "out", *options)
    run("facts", tmp_path / "out")
    run("sql", "SELECT total_amount FROM orders JOIN line_journal USING (order_id)")
    run("check", tmp_path / "out")

    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("70.00", "orphan_orders: 1", "missing_parents: 0")
    )
    output = VersionedFolder(spark, tmp_path / "out")
    assert_same_rows(output.table("store_stock"), [(1, "Road", 25), (1, "Kids", 0)])
    assert read_sales_facts(output).count() == 8


def test_single_report_requires_only_its_own_arguments(spark, run, shop_data, tmp_path):
    Warehouse.over_extract(spark, shop_data, tmp_path / "db")
    run("report", tmp_path / "out", "--only", "customer_orders", "--customer-id", 2)
    with pytest.raises(SystemExit, match="sales_end, sales_start"):
        run("report", tmp_path / "out", "--only", "product_sales")

    output = VersionedFolder(spark, tmp_path / "out")
    assert list(output.latest().tables) == ["customer_orders"]
    assert collect_tuples(output.table("customer_orders"), "order_id") == [(2,)]


def test_nonexistent_warehouse_exits_with_error(run):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("repair")


def test_csv_import_commands(spark, run, tmp_path):
    (tmp_path / "export" / "brands").mkdir(parents=True)
    (tmp_path / "export" / "brands" / "a.csv").write_text(
        "brand_id,brand_name\n1,Acme\n"
    )
    run("import-all", tmp_path / "export")
    (tmp_path / "export" / "brands" / "b.csv").write_text(
        "brand_name,brand_id\nBolt,2\n"
    )
    run("import-table", "brands", tmp_path / "export" / "brands", "--append")
    (tmp_path / "export" / "brands" / "c.csv").write_text(
        "brand_id,brand_name\n3,Cog\n"
    )
    run("watch", "brands", tmp_path / "export" / "brands", tmp_path / "checkpoint")

    brands = Warehouse(spark, tmp_path / "db").snapshot().brands
    assert sorted(collect_tuples(brands)) == [(1, "Acme"), (2, "Bolt"), (3, "Cog")]
