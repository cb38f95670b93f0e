"""SQL expression helpers match exact arithmetic and Python's csv module."""

import csv
import io
import math
from datetime import date
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from shelfcast.frames import aggregate, create_literal_table
from shelfcast.functions.csv_text import split_fields, records_of, unquote_field
from shelfcast.functions.metrics import Errors
from shelfcast.functions.months import parse_iso_date, month_of_year, year_of
from shelfcast.functions.numeric import double_literal, finite_or_null, floor_divide
from tests.tables import INF, NAN


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_literal_table(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def parse_csv_texts(spark, texts):
    fields_expr = (
        f"transform({split_fields('record')}, field -> {unquote_field('field')})"
    )
    records_expr = f"transform({records_of('text')}, record -> {fields_expr})"
    return evaluate(spark, records_expr, "text STRING", [(text,) for text in texts])


def test_floor_divide_rounds_the_exact_quotient_down(spark):
    values = [1.0, 0.1, 0.3, 0.25, 3.0, 19.75, 1249.99, 399999.99]
    cases = [
        (a * sign_a, b * sign_b)
        for a in values
        for b in values
        for sign_a in (1, -1)
        for sign_b in (1, -1)
    ]
    expected = [math.floor(Fraction(a) / Fraction(b)) for a, b in cases]
    assert (
        evaluate(spark, floor_divide("a", "b"), "a DOUBLE, b DOUBLE", cases) == expected
    )


def test_floor_divide_by_zero(spark):
    cases = [(0.0, 0.0), (5.0, 0.0), (-5.0, 0.0), (-INF, 2.0), (None, 1.0)]
    quotients = evaluate(spark, floor_divide("a", "b"), "a DOUBLE, b DOUBLE", cases)
    assert quotients == [0, INF, -INF, -INF, None]


def test_double_literal_round_trip(spark):
    values = [0.1 + 0.2, -1e-300, 1e300, INF, -INF, None]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, values)).first()) == values
    )


def test_finite_or_null(spark):
    cases = [(1.5,), (NAN,), (INF,), (-INF,), (None,)]
    assert evaluate(spark, finite_or_null("x"), "x DOUBLE", cases) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_month_index_starts_at_january_of_base_year(spark):
    year_month_expr = f"array({year_of('n', 2013)}, {month_of_year('n')})"
    year_months = evaluate(
        spark, year_month_expr, "n BIGINT", [(0,), (11,), (33,), (-1,)]
    )
    assert year_months == [[2013, 0], [2013, 11], [2015, 9], [2012, 11]]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2016-02-29",
        "2015-02-29",
        "2015-2-3",
        "2015-02-03 ",
        "2015-02-03T00",
        "0000-01-01",
    ]
    dates = evaluate(
        spark, parse_iso_date("text"), "text STRING", [(text,) for text in texts]
    )
    assert dates == [date(2016, 2, 29), None, None, None, None, None]


def test_error_metrics(spark):
    def compute_metrics(*rows):
        df = create_literal_table(spark, rows, "prediction DOUBLE, label BIGINT")
        return tuple(aggregate(df, [], **Errors().figures()).first())

    assert compute_metrics((1, 0), (1, 4), (None, 99)) == approx(
        (2, math.sqrt(5), 2, -0.25)
    )
    assert compute_metrics((3, 3), (3, 3)) == (2, 0, 0, 1)
    assert compute_metrics((4, 3), (2, 3)) == (2, 1, 1, 0)
    assert compute_metrics((None, 3)) == (0, None, None, None)


def test_weighted_metrics_match_repeated_rows(spark):
    rows = [(1, 0, 3), (3, 7, 1), (2.5, 2, 5), (None, 9, 50)]
    df = create_literal_table(spark, rows, "prediction DOUBLE, label BIGINT, n BIGINT")
    weighted_df = aggregate(df, [], **Errors(weight="n").figures())
    repeated_df = aggregate(
        df.selectExpr("*", "explode(sequence(1, n))"), [], **Errors().figures()
    )
    assert tuple(weighted_df.first()) == approx(tuple(repeated_df.first()))


FIELDS = st.text(alphabet='ab ,"\\\n\r\té🎁', max_size=6)
FILES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=5)


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(
    files=st.lists(FILES, min_size=5, max_size=20),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_fields(spark, files, line_end, quoting):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    assert (
        parse_csv_texts(
            spark, ["".join(map(serialize_record, records)) for records in files]
        )
        == files
    )


def test_long_fields_and_records_are_not_truncated(spark):
    long_field, n_fields = 'a"\n,' * 100_000, 50_000
    escaped = long_field.replace('"', '""')
    assert parse_csv_texts(spark, [f'"{escaped}"' + ",1" * n_fields]) == [
        [[long_field] + ["1"] * n_fields]
    ]


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    assert parse_csv_texts(spark, ['12" disk,1\n7" disk,2\n']) == [
        [['12" disk', "1"], ['7" disk', "2"]]
    ]
