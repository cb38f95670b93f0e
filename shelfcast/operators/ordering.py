"""Global sorting and row numbering for tables of any size, with order preserved by file name."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.operators.lookup import Lookup
from shelfcast.session import estimate_task_count

# Spark pads part numbers to five digits, so only this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000

# (min, max) rows per output file.
ROWS_PER_FILE_RANGE = (20_000, 10_000_000)


def sort_rows(
    df: DataFrame,
    columns: Sequence[str],
    rows_per_file: tuple[int, int] = ROWS_PER_FILE_RANGE,
) -> DataFrame:
    """Sort ascending with nulls last, so that output file names follow the sort order.

    The input partition id is the final sort key. It only breaks ties, but lets a long run of equal
    keys span several output files.
    """
    sort_keys = [*(F.asc_nulls_last(name) for name in columns), F.col("origin")]
    # Size by row count: duplicates compress so well that Spark would coalesce them into one task.
    n_files = min(
        estimate_task_count(df.sparkSession, df.count(), *rows_per_file),
        MAX_ORDERED_FILES,
    )
    partitioned_df = with_columns(df, origin="spark_partition_id()").repartitionByRange(
        n_files, *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("origin")


def add_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``row_no`` column to a Parquet scan, ordering files by name.

    The row number is the index within the file plus the file's starting offset, so no shuffle is
    needed. Only one count per file is collected, and the driver already holds the file list.
    """
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
    )
    file_counts = sorted(aggregate(indexed_df, ["file"], n_rows="count(*)").collect())
    offsets = accumulate((row.n_rows for row in file_counts), initial=1)
    offsets_df = create_literal_table(
        scan_df.sparkSession,
        zip((row.file for row in file_counts), offsets, strict=False),
        "file STRING, first_row_no BIGINT",
    )
    joined_df = Lookup.stored(offsets_df, "file").attach(indexed_df)
    return joined_df.selectExpr("first_row_no + place AS row_no", *scan_df.columns)
