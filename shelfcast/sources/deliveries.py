"""Parse downloaded CSV files stored as text in a table, one row per file.

Each file has its own header, which Spark's CSV reader does not support for a string column, so the
files are parsed with SQL functions instead. A file's ``status`` is

* ``empty``: it has no text or no records;
* ``bad_header``: its kind is unknown, a declared column is missing, or a name is duplicated;
* ``ok`` otherwise.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from shelfcast.frames import aggregate
from shelfcast.functions.csv_text import (
    NUMBER_PATTERNS,
    split_fields,
    matches_numeric_type,
    null_if_missing,
    records_of,
    unquote_field,
)
from shelfcast.sources.layouts import HEADER_TYPES, LAYOUTS, Layout, column_name

FILE_COLUMNS = ("file_id", "file_kind", "fetched_at")

RECORDS_PER_CHUNK = 2000


def filter_by_kind(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the files whose kind matches one of ``layouts``."""
    return files_df.filter(
        f"file_kind IN ({_to_sql_list(layout.kind for layout in layouts)})"
    )


def split_records(
    files_df: DataFrame, records_per_chunk: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Return one row per data record, with its unquoted ``fields`` and rejection ``reason``.

    ``reason`` is null, ``field_count`` or ``malformed_<header>``. An invalid or header-only file
    yields one row with a null ``record``; an invalid file's ``reason`` is its status.
    Records are repartitioned in chunks, so a large file is parsed by many tasks in parallel.
    """
    last_start_sql = "IF(status = 'ok', greatest(size(records) - 1, 1), 1)"
    chunk_sql = (
        f"IF(status = 'ok', slice(records, first_no + 1, {records_per_chunk}), NULL)"
    )
    fields_sql = (
        f"transform({split_fields('record')}, field -> {unquote_field('field')})"
    )
    malformed_cases = " ".join(
        f"WHEN '{sql_type}' THEN NOT {matches_numeric_type('fields[place]', sql_type)}"
        for sql_type in NUMBER_PATTERNS
    )
    malformed_columns_sql = f"filter(header, (name, place) -> CASE types[place] {malformed_cases} ELSE false END)"
    reason_sql = f"""CASE
        WHEN status <> 'ok' THEN status
        WHEN record IS NULL THEN NULL
        WHEN size(fields) <> size(header) THEN 'field_count'
        ELSE 'malformed_' || get({malformed_columns_sql}, 0)
    END"""
    metadata_columns = (*FILE_COLUMNS, "status", "header", "types")
    return (
        _parse_headers(files_df)
        .selectExpr(
            "*",
            f"explode(sequence(1, {last_start_sql}, {records_per_chunk})) AS first_no",
        )
        .selectExpr(*metadata_columns, "first_no", f"{chunk_sql} AS chunk")
        .repartition("file_id", "first_no")
        .selectExpr(
            *metadata_columns, "first_no", "posexplode_outer(chunk) AS (offset, record)"
        )
        .selectExpr(*metadata_columns, "first_no + offset AS record_no", "record")
        .selectExpr(
            "*", f"transform({fields_sql}, text -> {null_if_missing('text')}) AS fields"
        )
        .selectExpr("*", f"{reason_sql} AS reason")
    )


def cast_records(records_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Cast ``fields`` to the typed columns declared in ``layouts``, matching by header name."""

    def build_cast_sql(header: str) -> str:
        field_sql = f"get(fields, int(array_position(header, '{header}')) - 1)"
        return (
            f"try_cast({field_sql} AS {HEADER_TYPES[header]}) AS {column_name(header)}"
        )

    headers = dict.fromkeys(header for layout in layouts for header in layout.headers)
    return records_df.selectExpr(
        *FILE_COLUMNS, "record_no", "record", "reason", *map(build_cast_sql, headers)
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected records."""
    return aggregate(
        split_records(files_df),
        ["file_id", "file_kind", "status"],
        n_accepted="count_if(record_no IS NOT NULL AND reason IS NULL)",
        n_rejected="count_if(record_no IS NOT NULL AND reason IS NOT NULL)",
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each valid file.

    Records with the wrong number of fields are ignored. A column with no values defaults to double.
    """
    values_df = (
        split_records(files_df)
        .selectExpr("*", "IF(size(fields) = size(header), fields, NULL) AS aligned")
        .selectExpr(
            "*", "posexplode(IF(status = 'ok', header, NULL)) AS (place, column_name)"
        )
        .selectExpr("*", "place + 1 AS column_no", "get(aligned, place) AS value")
    )
    type_rank_sql = f"""max(CASE
        WHEN {matches_numeric_type("value", "BIGINT")} THEN 1
        WHEN {matches_numeric_type("value", "DOUBLE")} THEN 2
        WHEN value IS NOT NULL THEN 3
    END)"""
    return aggregate(
        values_df,
        ["file_id", "column_no", "column_name"],
        inferred_type=f"CASE {type_rank_sql} WHEN 1 THEN 'bigint' WHEN 3 THEN 'string' ELSE 'double' END",
        n_values="count(value)",
        n_nulls="count(aligned) - count(value)",
    )


def _parse_headers(files_df: DataFrame) -> DataFrame:
    """Split each file into ``records``; add ``header``, its declared ``types``, and ``status``."""
    is_declared_cases = " ".join(
        f"WHEN '{layout.kind}' THEN name IN ({_to_sql_list(layout.headers)})"
        for layout in LAYOUTS
    )
    column_count_cases = " ".join(
        f"WHEN '{layout.kind}' THEN {len(layout.headers)}" for layout in LAYOUTS
    )
    type_map_sql = f"map({_to_sql_list(chain.from_iterable(HEADER_TYPES.items()))})"
    declared_type_sql = (
        f"IF(CASE file_kind {is_declared_cases} END, {type_map_sql}[name], NULL)"
    )
    status_sql = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN array_distinct(header) = header
            AND size(array_compact(types)) = CASE file_kind {column_count_cases} END THEN 'ok'
        ELSE 'bad_header'
    END"""
    header_sql = (
        f"transform({split_fields('get(records, 0)')}, name -> {unquote_field('name')})"
    )
    return (
        files_df.selectExpr(*FILE_COLUMNS, f"{records_of('csv_text')} AS records")
        .selectExpr("*", f"{header_sql} AS header")
        .selectExpr("*", f"transform(header, name -> {declared_type_sql}) AS types")
        .selectExpr("*", f"{status_sql} AS status")
    )


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)
