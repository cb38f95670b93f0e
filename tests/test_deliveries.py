"""CSV ingestion is lossless and idempotent, and quarantines rejected data with a reason."""

from collections import Counter
from datetime import datetime

from shelfcast.folders import Location
from shelfcast.plans.ingest.catalog import catalog_upsert, open_catalog_table
from shelfcast.plans.ingest.deliveries import (
    load_dimensions_csv,
    load_requests_csv,
    load_sales_csv,
)
from shelfcast.sinks.delivery_store import DeliveryStore
from shelfcast.sources.deliveries import split_records
from shelfcast.sources.layouts import SALES
from shelfcast.sources.tables import read_table
from tests.awkward import SALES_HEADER, make_edge_case_tables
from tests.tables import (
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_statement,
    write_tables,
)


def test_rejected_files_and_records_are_quarantined_with_a_reason(
    spark, awkward_dir, tmp_path
):
    load_sales_csv(spark, awkward_dir, str(tmp_path))
    quarantine_df = DeliveryStore(Location(spark, tmp_path), [SALES]).quarantine()
    assert collect_sorted_rows(
        quarantine_df.filter("record_no IS NULL"), "file_id", "reason"
    ) == [
        *((file_id, "empty") for file_id in (3, 4, 5)),
        *((file_id, "bad_header") for file_id in (7, 8, 9)),
    ]
    reason_by_record = dict(
        collect_sorted_rows(quarantine_df.filter("file_id = 10"), "record", "reason")
    )
    assert reason_by_record["1,c,x,1e3,2,1,0"] == "malformed_item_price"
    assert Counter(reason_by_record.values()) == {
        "malformed_item_price": 2,
        "malformed_item_id": 4,
        "malformed_date_block_num": 1,
        "field_count": 3,
    }


def test_incremental_load_ingests_only_new_files(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    initial_rows = collect_sorted_rows(load_sales_csv(spark, awkward_dir, output_dir))
    assert (
        collect_sorted_rows(load_sales_csv(spark, awkward_dir, output_dir))
        == initial_rows
    )

    new_file = (500, "sales", datetime(2015, 11, 9), f"{SALES_HEADER}\nday,1,2,3,4,5")
    new_dir = write_tables(
        tmp_path / "more", csv_files=[*make_edge_case_tables()["csv_files"], new_file]
    )
    assert collect_sorted_rows(load_sales_csv(spark, new_dir, output_dir)) == [
        *initial_rows,
        (500, "day", 1, 2, 3, 4, 5),
    ]


def test_dimension_names_are_loaded_verbatim(spark, awkward_dir):
    names = {
        name
        for (name,) in collect_sorted_rows(
            load_dimensions_csv(spark, awkward_dir), "entity_name"
        )
    }
    assert names >= {
        'Two\r\n\r\nlines, "quoted"',
        "ends in \\",
        '"',
        "lone\rreturn",
        " Café ",
    }


def test_chunking_does_not_drop_or_duplicate_records(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "csv_files")
    columns = ("file_id", "record_no", "record")
    expected = collect_sorted_rows(split_records(files_df), *columns)
    for chunk_size in (1, 2, 3):
        assert (
            collect_sorted_rows(
                split_records(files_df, records_per_chunk=chunk_size), *columns
            )
            == expected
        )


def test_incomplete_and_conflicting_requests_are_quarantined(
    spark, awkward_dir, tmp_path
):
    requests_df = load_requests_csv(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(requests_df) == [
        (1, 0, 1, 3),
        (2, 0, 1, 1),
        (4, 0, 2, 1),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/after-1-loads/quarantine")
    assert collect_sorted_rows(quarantine_df, "request_id", "record", "reason") == [
        (None, None, "incomplete"),
        (None, "5,0,x", "malformed_item_id"),
        (3, None, "conflicting_pair"),
        (3, None, "conflicting_pair"),
        (4, None, "incomplete"),
    ]


def test_catalog_upsert_keeps_latest_record_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    merged_df = catalog_upsert(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(merged_df.filter("item_id IN (3, 4, 50, 52, 53)")) == [
        (3, None, 7, "unchanged"),
        (4, None, None, "updated"),
        (50, "tie won by file id", 9, "inserted"),
        (52, "lone\rreturn", 8, "inserted"),
        (53, "second", 2, "inserted"),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = catalog_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_table(rerun_df, run_statement(awkward_dir, "catalog_upsert"))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_table(
        open_catalog_table(Location(spark, tmp_path)).read(), merged_df.drop("outcome")
    )
