from tests.support.shuffles import NUM_FILLER_ROWS
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse import open_extract
from tillhouse.reports.pack import build_report_pack, write_report_pack
from tillhouse.reports.queries import EXAMPLE_ARGUMENTS
from tillhouse.sources.versioned import VersionedFolder


def test_reports_do_not_shuffle_unrelated_order_lines(
    spark, shop_data, crowded_data, shuffles, tmp_path
):
    small_db = open_extract(spark, shop_data)
    large_db = open_extract(spark, crowded_data).with_tables(
        customers=small_db.customers
    )
    output = VersionedFolder(spark, tmp_path)
    write_report_pack(large_db, EXAMPLE_ARGUMENTS, output)
    assert max(shuffles).rows < NUM_FILLER_ROWS
    for name, expected_df in build_report_pack(small_db, EXAMPLE_ARGUMENTS).items():
        assert_same_rows(output.table(name), collect_tuples(expected_df))
