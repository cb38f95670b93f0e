"""The CSV reader resolves columns by header name and preserves string and numeric values."""

from dataclasses import replace
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.folders import Location
from shelfcast.frames import create_literal_table
from shelfcast.plans.ingest.inferred import load_with_inferred_schema
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sources.csv_files import restore_header_names, scan_csv, scan_requests
from shelfcast.sources.layouts import ITEMS, LAYOUTS, SALES, SHOPS
from tests.tables import INF, collect_sorted_rows


@pytest.fixture
def file_with(tmp_path):
    def write_csv(text):
        path = tmp_path / "file.csv"
        path.write_bytes(text.encode())
        return str(path)

    return write_csv


@pytest.mark.parametrize("note", ["plain", '"two\r\nlines"'])
def test_header_allows_bom_quotes_and_reordered_or_extra_columns(
    spark, file_with, note
):
    text = f'\N{BYTE ORDER MARK}"item_id",note,ID,shop_id\r\n5,{note},1,NA\r\n\r\n"",x,2,NaN'
    assert collect_sorted_rows(scan_requests(spark, file_with(text))) == [
        (1, None, 5),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("layout", "rows"),
    [
        (
            ITEMS,
            [(1, ' a, "b"\\', 2), (2**62, "line\nbreak 🎁", None), (3, "#hash", 0)],
        ),
        (SALES, [(" 1.2.2013", 0, 1, 2, 0.1 + 0.2, -1e-9), ("x", -1, 1, 2, 1e22, INF)]),
        (SALES, [(None,) * 6]),
        (SALES, []),
    ],
)
def test_round_trip_preserves_rows(spark, tmp_path, layout, rows):
    df = create_literal_table(spark, rows, layout.schema)
    output_dir = OutputStore(Location(spark, tmp_path)).csv(
        layout.file_name, restore_header_names(df, layout)
    )
    assert collect_sorted_rows(
        scan_csv(spark, output_dir.path, layout)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("alphabet", ['a ,"\\#\t\0é', 'a ,"\\\n', 'a ,"\r', 'a ,"\r\n'])
def test_round_trip_preserves_special_characters(spark, tmp_path, alphabet):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    shops_df = create_literal_table(spark, enumerate(names), SHOPS.schema).coalesce(1)
    output_dir = OutputStore(Location(spark, tmp_path)).csv(
        SHOPS.file_name, restore_header_names(shops_df, SHOPS)
    )
    assert collect_sorted_rows(scan_csv(spark, output_dir.path, SHOPS)) == list(
        enumerate(names)
    )


def test_sales_file_with_unmatched_quote_is_split_into_partitions(
    spark, file_with, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    records = (
        '"x",0,1,2,3.5,1\n' * 500 + '5" disc,0,1,2,3.5,1\n' + "x,0,1,2,3.5,1\n" * 500
    )
    sales_df = scan_csv(
        spark, file_with(f"{','.join(SALES.headers)}\n{records}"), SALES
    )
    assert sales_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert collect_sorted_rows(sales_df.groupBy("sale_date").count()) == [
        ('5" disc', 1),
        ("x", 1000),
    ]


def test_multiline_record_makes_only_its_own_file_unsplittable(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    header = f"{','.join(SALES.headers)}\n"
    (tmp_path / "large [1].csv").write_text(header + '"a,""b",0,1,2,3.5,1\n' * 1000)
    (tmp_path / "odd 2%.csv").write_text(header + '"c,""\nd",0,1,2,3.5,1\n')
    sales_df = scan_csv(spark, str(tmp_path), SALES)
    assert sales_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert collect_sorted_rows(sales_df.groupBy("sale_date").count()) == [
        ('a,"b', 1000),
        ('c,"\nd', 1),
    ]


# Synthetic files with irregular line endings or blank lines.
@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "text",
    [
        "shop_id,shop_name\n1,a\r\n2,b\r\n",
        "shop_id,shop_name\r\n1,a\n2,b\n",
        "shop_id,shop_name\n1,a\n   \n2,b\n",
        "shop_id,shop_name\n1,a\rb\n",
    ],
)
def test_parsing_is_independent_of_file_count(spark, tmp_path, text, multi_line):
    def write_and_scan(n_files):
        (input_dir := tmp_path / str(n_files)).mkdir()
        for i in range(n_files):
            (input_dir / f"{i}.csv").write_bytes(text.encode())
        try:
            return set(
                collect_sorted_rows(
                    scan_csv(
                        spark, str(input_dir), replace(SHOPS, multi_line=multi_line)
                    )
                )
            )
        except Py4JJavaError:
            return "malformed"

    assert write_and_scan(1) == write_and_scan(
        2 * spark.sparkContext.defaultParallelism
    )


def test_schema_is_inferred_without_layout(spark, file_with):
    text = f'day,id,a.b,huge,none,text\n2013-01-02,+1,NaN,{2**63},NA,1d\n"NA",-2,-Infinity,1e3,"",2\n'
    df = scan_csv(spark, file_with(text))
    assert [
        dtype for _, dtype in df.dtypes
    ] == "string bigint double double double string".split()
    assert collect_sorted_rows(df) == [
        (None, -2, -INF, 1000, None, "2"),
        ("2013-01-02", 1, None, 2.0**63, None, "1d"),
    ]


def test_tables_with_inferred_schema_are_written_and_profiled(spark, tmp_path):
    for layout in LAYOUTS:
        (input_dir := tmp_path / "in" / layout.file_name).mkdir(parents=True)
        (input_dir / "1.csv").write_text("n,it's\n1,x\nNaN,\n")
        (input_dir / "2.csv").write_text("n,it's\n2.5,7\n")
    profile_df = load_with_inferred_schema(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    column_stats = [("it's", "string", 3, 2, None, None), ("n", "double", 3, 2, 1, 2.5)]
    assert collect_sorted_rows(profile_df) == sorted(
        (csv_layout.table, *stats) for csv_layout in LAYOUTS for stats in column_stats
    )
    shops_df = spark.read.parquet(f"{tmp_path}/out/tables/shops.parquet")
    assert collect_sorted_rows(shops_df) == [(None, None), (1, "x"), (2.5, "7")]


# These records are deliberately malformed.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("1,2.5,3", "shop_id is not a BIGINT: 2.5"),
        ("1,2", "MALFORMED|FAILED_READ_FILE"),
    ],
)
def test_malformed_record_raises_on_read(spark, file_with, record, complaint):
    with pytest.raises(Exception, match=complaint):
        scan_requests(spark, file_with(f"ID,shop_id,item_id\n{record}\n")).collect()
