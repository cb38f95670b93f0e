"""Input audits match hand-computed results on synthetic data with each kind of quality issue."""

from datetime import datetime

import pytest

from shelfcast.frames import with_columns
from shelfcast.operators import sales as sales_operators
from shelfcast.plans.audit import inputs
from shelfcast.plans.ingest.deliveries import infer_csv_types
from shelfcast.plans.prepare.sales import enrich_sales
from shelfcast.sources.tables import read_table
from tests.tables import NAN, collect_sorted_rows, write_tables

RECEIVED_AT = datetime(2015, 11, 1)

SALES = [
    ("2013-01-05", 0, 1, 10, 5.0, 1.0, RECEIVED_AT),
    ("2013-01-05", 0, 1, 10, 5.0, 1.0, datetime(2015, 11, 2)),
    ("2013-02-30", 1, 2, 11, NAN, None, RECEIVED_AT),
    ("2013-03-01", 40, 9, 12, 0.0, 2.0, RECEIVED_AT),
    ("", None, None, 99, 7.0, NAN, RECEIVED_AT),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        daily_sales=SALES,
        item_catalog=[(12, None, None), (11, " Tea ", 8), (10, "Mug", 3)],
        shops=[(2, "North"), (1, "South")],
        item_categories=[(3, "Kitchen")],
        forecast_requests=[(0, 1, 11), (1, 1, 11), (2, 5, 10)],
        submission_template=[(request_id, 0.5) for request_id in (9, 4, 8, 1, 7, 3)],
        csv_files=[
            (
                1,
                "shops",
                RECEIVED_AT,
                "shop_name,shop_id,size,note\nA,1,1.0,NA\n7,2,3,\nB,3\n",
            )
        ],
    )


def test_input_profile_and_table_shapes(spark, data_dir):
    profile_df = inputs.input_profile(spark, data_dir)
    assert collect_sorted_rows(
        profile_df.filter("table_name = 'daily_sales'").drop("table_name")
    ) == [
        ("date_block_num", 2, "bigint", 5, 4),
        ("item_cnt_day", 6, "double", 5, 3),
        ("item_id", 4, "bigint", 5, 5),
        ("item_price", 5, "double", 5, 4),
        ("received_at", 7, "timestamp", 5, 5),
        ("sale_date", 1, "string", 5, 5),
        ("shop_id", 3, "bigint", 5, 4),
    ]
    assert profile_df.count() == 7 + 3 + 2 + 2
    assert collect_sorted_rows(inputs.table_shapes(spark, data_dir)) == [
        ("daily_sales", 5, 7),
        ("forecast_requests", 3, 3),
        ("item_catalog", 3, 3),
        ("item_categories", 1, 2),
        ("shops", 2, 2),
        ("submission_template", 6, 2),
    ]


def test_input_summary_and_table_previews(spark, data_dir):
    assert collect_sorted_rows(inputs.input_summary(spark, data_dir)) == [
        (5, 7, 2, 1, 3, 9, 40, 99, 8)
    ]
    assert collect_sorted_rows(inputs.table_previews(spark, data_dir)) == [
        ("item_categories", 1, 3, None, "Kitchen"),
        *(
            ("submission_template", *rank_and_id, 0.5, None)
            for rank_and_id in enumerate([1, 3, 4, 7, 8], start=1)
        ),
    ]


def test_validate_inputs_counts_violations_per_expectation(spark, data_dir):
    assert collect_sorted_rows(inputs.validate_inputs(spark, data_dir)) == [
        ("bad_category", 3, 2),
        ("bad_date", 5, 2),
        ("bad_price", 5, 2),
        ("missing_units", 5, 2),
        ("month_mismatch", 5, 1),
        ("month_out_of_range", 5, 1),
        ("null_key", 5, 1),
        ("repeated_pair", 3, 1),
        ("repeated_sale", 5, 1),
        ("unknown_item", 5, 1),
        ("unknown_request_key", 3, 1),
        ("unknown_shop", 5, 1),
    ]


def test_enrich_sales_joins_on_id_and_keeps_unmatched_rows(spark, data_dir):
    assert collect_sorted_rows(enrich_sales(spark, data_dir)) == [
        ("", None, None, 99, 7, None, None, None, None, None),
        *[("2013-01-05", 0, 1, 10, 5, 1, "Mug", 3, "South", "Kitchen")] * 2,
        ("2013-02-30", 1, 2, 11, None, None, " Tea ", 8, "North", None),
        ("2013-03-01", 40, 9, 12, 0, 2, None, None, None, None),
    ]


def test_duplicate_column_names_get_underscore_suffixes(spark, data_dir):
    table_names = ("daily_sales", "item_catalog", "shops", "item_categories")
    tables = (
        with_columns(read_table(spark, data_dir, name), note=f"'{name}'")
        for name in table_names
    )
    enriched_df = sales_operators.enrich_sales(*tables).filter("item_id = 10")
    assert (
        collect_sorted_rows(enriched_df, "note", "note_", "note__", "note___")
        == [table_names] * 2
    )


def test_infer_csv_types(spark, data_dir):
    assert collect_sorted_rows(infer_csv_types(spark, data_dir)) == [
        (1, 1, "shop_name", "string", 2, 0),
        (1, 2, "shop_id", "bigint", 2, 0),
        (1, 3, "size", "double", 2, 0),
        (1, 4, "note", "double", 0, 2),
    ]
