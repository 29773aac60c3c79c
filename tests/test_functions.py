from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform

from tests.support.one_by_one import CENT, to_date
from tests.support.tables import collect_tuples
from tillhouse.functions.csv_fields import split_fields, text_or_null
from tillhouse.functions.dates import (
    from_month_index,
    format_month,
    to_month_index,
    parse_date,
)
from tillhouse.functions.money import loyalty_points, percentage

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
amounts = st.decimals(-(10**15), 10**15, places=6)
date_like_strings = st.from_regex(
    r" ?[0-9]{3,5}-[01]?[0-9]-[0-3]?[0-9][ T\n]?", fullmatch=True
)


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in collect_tuples(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


@fast_settings
@given(st.lists(date_like_strings, min_size=50))
@example(["2016-1-3", "2016-02-29", "2017-02-29", "0000-01-01", "0001-01-01", "", None])
def test_parse_date_matches_reference_implementation(spark, date_strings):
    parsed = evaluate_expression(
        spark, "text string", [(t,) for t in date_strings], parse_date(col("text"))
    )
    assert parsed == [to_date(text) for text in date_strings]


def test_month_functions_are_time_zone_independent(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    month_struct = struct(format_month("day"), from_month_index(to_month_index("day")))
    days = [(date(1994, 12, 31),), (date(1, 1, 1),)]
    expected = [("1994-12", date(1994, 12, 1)), ("0001-01", date(1, 1, 1))]
    assert evaluate_expression(spark, "day date", days, month_struct) == expected


@fast_settings
@given(st.lists(amounts, min_size=50))
@example([Decimal(text) for text in ("34.96", "34.949995", "25.00", "35.00", "-34.96")])
def test_loyalty_points_round_to_cents_then_half_even(spark, spends):
    points = evaluate_expression(
        spark, "spend decimal(38,6)", [(s,) for s in spends], loyalty_points("spend")
    )
    fractional_points = [(spend / 10).quantize(CENT, ROUND_HALF_UP) for spend in spends]
    assert points == [value.to_integral(ROUND_HALF_EVEN) for value in fractional_points]


@fast_settings
@given(st.lists(st.tuples(amounts, amounts), min_size=50))
@example(
    [(Decimal("10049999.999999"), Decimal(10**9)), (Decimal("-1.005"), Decimal(100))]
)
@example([(Decimal(1), Decimal(0))])
def test_percentage_avoids_double_rounding(spark, pairs):
    percentage_expr = percentage(col("part"), col("whole"))
    actual = evaluate_expression(
        spark, "part decimal(38,6), whole decimal(38,6)", pairs, percentage_expr
    )
    with localcontext() as context:
        context.prec = 80
        expected = [
            (100 * a / b).quantize(CENT, ROUND_HALF_UP) if b else None for a, b in pairs
        ]
    assert actual == expected


@fast_settings
@given(st.lists(st.lists(st.text('ab,"\\ é\r', min_size=1), min_size=1), min_size=20))
@example([['"' * 20_000, "x"], ["a,b"] * 10_000])
def test_quoted_fields_round_trip(spark, records):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    lines = [(",".join(map(quote_field, record)),) for record in records]
    assert (
        evaluate_expression(spark, "line string", lines, split_fields(col("line")))
        == records
    )


def test_malformed_quotes_and_null_markers_parse_as_null(spark):
    lines = [('a"b,c',), ('"a"b,c',), ('"a,c',), (' "a",c',), (',NULL,"","NULL",null',)]
    fields = transform(split_fields(col("line")), text_or_null)
    assert evaluate_expression(spark, "line string", lines, fields) == [None] * 4 + [
        [None] * 4 + ["null"]
    ]
