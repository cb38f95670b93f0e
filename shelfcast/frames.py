"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate(df: DataFrame, keys: Iterable[str], /, **aggs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, aggregate globally."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggs.items())
    )


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_aggs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute several rows of aggregates with the same column names per group, in one pass.

    The aggregates are computed in wide format and then unpivoted, so input rows are not duplicated.
    """
    structs = (
        ", ".join(f"{sql} AS `{name}`" for name, sql in aggs.items())
        for aggs in row_aggs
    )
    array_expr = f"array({', '.join(f'struct({fields})' for fields in structs)})"
    return aggregate(df, keys, stacked=array_expr).selectExpr(*keys, "inline(stacked)")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows (e.g. model parameters) without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
