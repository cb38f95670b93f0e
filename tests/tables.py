"""Helpers for writing small input tables and comparing results against reference SQL."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.sources.tables import SCHEMAS, get_table_path
from shelfcast.statements import build_statement

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

NAN, INF = math.nan, math.inf


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the named input table's schema."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])),
            get_table_path(str(data_dir), name),
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def run_sql(
    data_dir: str, sql: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run a DuckDB query over a data directory, with optional per-table row filters."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            condition = (filters or {}).get(name, "true")
            path = get_table_path(data_dir, name)
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}' WHERE {condition}")
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, build_statement(name))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        left = actual[field.name]
        right = expected[field.name]
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), err_msg=field.name
        )
        if field.type == pa.float64():
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert left.equals(right), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
