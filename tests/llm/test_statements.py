"""Queries with a plain SQL equivalent return the same results as that SQL in DuckDB."""

import duckdb
import pytest

from shelfcast.llm import queries
from shelfcast.statements import build_statement
from tests.tables import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.repeated_passages]
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(build_statement(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, sample_dir), expected)
