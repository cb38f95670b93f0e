"""Read CSV files from a file system by header name, with a declared or inferred schema."""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import aggregate
from shelfcast.functions.csv_text import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    null_if_missing,
)
from shelfcast.functions.numeric import nan_to_null
from shelfcast.sources.layouts import HEADER_TYPES, REQUESTS, Layout, column_name

READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Ordered from narrowest to widest. A column gets the narrowest type that fits all its values.
INFERRED_TYPES = ("BIGINT", "DOUBLE", "STRING")

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"


def scan_csv(spark: SparkSession, path: str, layout: Layout | None = None) -> DataFrame:
    """Read a UTF-8 CSV file with a header, or a folder of such files with identical headers.

    With a ``layout``, its columns may appear in any order, extra columns are ignored, and a
    malformed number fails the read. Without one, types are inferred. Empty, NA and NaN fields are
    read as null. Quoted fields may contain line breaks.
    """
    if layout is None:
        return with_inferred_types(read_csv_as_strings(spark, path, multi_line=True))
    raw_df = read_csv_as_strings(spark, path, layout.multi_line)
    if missing := [name for name in layout.headers if name not in raw_df.columns]:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing)}")
    return raw_df.selectExpr(
        *(_cast_column_sql(name, layout) for name in layout.headers)
    )


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the shop-item pairs to forecast, renaming ``ID`` to ``request_id``."""
    return scan_csv(spark, path, REQUESTS)


def read_csv_as_strings(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all fields as strings, using the header for column names.

    If ``multi_line`` is set, each file is read by a single task. Otherwise files are split across
    tasks by line, except those with a line break inside a quoted field, where splitting would
    corrupt the record. The read mode depends on a file's content, never its size or other files.
    """
    if not Location(spark, path).exists():
        raise InputError(f"missing input file {path}")

    def read_files(paths: list[str], whole_files: bool) -> DataFrame:
        raw_df = spark.read.options(multiLine=whole_files, **READ_OPTIONS).csv(paths)
        names = (
            name.removeprefix(BYTE_ORDER_MARK).strip('"') for name in raw_df.columns
        )
        return raw_df.toDF(*names)

    if multi_line:
        return read_files([path], whole_files=True)
    lines_df = spark.read.text(path)
    multi_line_df = lines_df.filter(ends_inside_quotes("value")).selectExpr(
        "input_file_name() AS uri"
    )
    if not (multi_line_uris := {row.uri for row in multi_line_df.distinct().collect()}):
        return read_files([path], whole_files=False)
    uris_by_mode = {
        True: multi_line_uris,
        False: set(lines_df.inputFiles()) - multi_line_uris,
    }
    dfs = (
        read_files(list(map(_escape_glob_path, uris)), mode)
        for mode, uris in uris_by_mode.items()
        if uris
    )
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits, or double if it has no values."""
    indexed_df = df.toDF(*(f"field{index}" for index in range(len(df.columns))))
    value_exprs = {name: null_if_missing(name) for name in indexed_df.columns}
    type_rank_exprs = {name: f"""max(CASE
            WHEN {value_sql} IS NULL THEN NULL
            WHEN {name} RLIKE r'{INTEGER_PATTERN}' AND try_cast({name} AS BIGINT) IS NOT NULL THEN 0
            WHEN {name} RLIKE r'{NUMBER_PATTERN}' THEN 1
            ELSE 2
        END)""" for name, value_sql in value_exprs.items()}
    type_ranks = aggregate(indexed_df, [], **type_rank_exprs).first()
    types = ("DOUBLE" if rank is None else INFERRED_TYPES[rank] for rank in type_ranks)
    cast_exprs = (
        f"CAST({value_sql} AS {sql_type})"
        for value_sql, sql_type in zip(value_exprs.values(), types, strict=True)
    )
    return indexed_df.selectExpr(*cast_exprs).toDF(*df.columns)


def restore_header_names(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename columns to their CSV header names so that ``scan_csv`` can read the written file."""
    return df.selectExpr(
        *(f"{column_name(name)} AS `{name}`" for name in layout.headers)
    )


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _cast_column_sql(header: str, layout: Layout) -> str:
    value_sql = null_if_missing(f"`{header}`")
    sql_type = HEADER_TYPES[header]
    if sql_type != "STRING":
        error_sql = f"raise_error('{layout.file_name}: {header} is not a {sql_type}: ' || {value_sql})"
        cast_sql = f"coalesce(try_cast(`{header}` AS {sql_type}), {error_sql})"
        value_sql = f"IF({value_sql} IS NULL, NULL, {cast_sql})"
    return f"{nan_to_null(value_sql) if sql_type == 'DOUBLE' else value_sql} AS {column_name(header)}"
