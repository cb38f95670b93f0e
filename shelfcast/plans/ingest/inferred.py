"""Load the six CSV inputs with schema inference, for initial profiling of a new delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.frames import union_all
from shelfcast.session import map_concurrently
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sources.csv_files import read_csv_as_strings, with_inferred_types
from shelfcast.sources.layouts import LAYOUTS, Layout
from shelfcast.sources.tables import get_table_path


def load_with_inferred_schema(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each input as a table with a schema inferred from its files, and profile the columns.

    Returns one row per column with its type, row count, non-null count and numeric min and max.
    """
    outputs = OutputStore.open(spark, input_dir, output_dir)

    def load_and_profile(layout: Layout) -> DataFrame:
        raw_df = read_csv_as_strings(
            spark, f"{input_dir}/{layout.file_name}", layout.multi_line
        )
        table_path = get_table_path("tables", layout.table)
        return _describe_columns(
            layout.table, outputs.table(table_path, lambda: with_inferred_types(raw_df))
        )

    return union_all(map_concurrently(spark, LAYOUTS, load_and_profile).values())


def _describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile each column. Header names are untrusted, so they are never interpolated into SQL."""
    renamed_df = df.toDF(*(f"field{index}" for index in range(len(df.columns))))
    column_stats = []
    for field, (name, dtype) in zip(renamed_df.columns, df.dtypes, strict=True):
        numeric_value = (F.lit(None) if dtype == "string" else F.col(field)).cast(
            "double"
        )
        column_stats.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count(field).alias("n_non_null"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )
    return renamed_df.agg(F.array(*column_stats).alias("columns")).selectExpr(
        "inline(columns)"
    )
