"""Helpers for reading corpus tables and building their join keys."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import estimate_task_count
from shelfcast.sinks.scratch import materialize

# Join key of a document. It is never null, and distinguishes texts that share an id.
ROW_KEY = ("id_key", "text_key")

# Most operators define a word as a run of characters other than ASCII whitespace.
WORD_PATTERN = r"\S+"

NULL_ID_SENTINEL = 2**63 - 1

# Minimum and maximum rows per task for tables with only a few numeric columns.
NARROW_ROWS_PER_TASK = (50_000, 1_000_000)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return wrap_with_row_key(docs).select("doc_id", "text")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, a non-null ``text`` and a ``row`` struct of input columns.

    ``ROW_KEY`` sorts by id, with null ids last. Nesting in ``row`` avoids column name collisions.
    """
    doc_id = "CAST(doc_id AS BIGINT)"
    text = "coalesce(CAST(text AS STRING), '')"
    return docs.selectExpr(
        f"coalesce({doc_id}, {NULL_ID_SENTINEL}L) AS id_key",
        f"xxhash64({text}) AS text_key",
        f"{doc_id} AS doc_id",
        f"{text} AS text",
        "struct(*) AS row",
    )


def unwrap_rows(df: DataFrame, /, **columns: str) -> DataFrame:
    """Undo ``wrap_with_row_key``, preserving column order and adding or replacing ``columns``."""
    row = F.col("row")
    for name, sql in columns.items():
        row = row.withField(name, F.expr(sql))
    return df.select(row.alias("row")).select("row.*")


def materialize_narrow(df: DataFrame, name: str, max_rows: int) -> DataFrame:
    """Materialize a narrow numeric table, coalesced to a file count based on ``max_rows``."""
    n_files = estimate_task_count(df.sparkSession, max_rows, *NARROW_ROWS_PER_TASK)
    return materialize(df.coalesce(n_files), name)


def materialize_and_count(
    df: DataFrame, name: str, max_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count rows in one job, via ``materialize_narrow`` if ``max_rows`` is set."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("n_rows"))
    if max_rows is None:
        return materialize(observed_df, name), observation.get["n_rows"]
    return materialize_narrow(observed_df, name, max_rows), observation.get["n_rows"]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``doc_id``.

    Rows are pre-filtered before the limit; otherwise each partition would send ``max_rows`` rows.
    """
    id_hash = F.xxhash64("doc_id").bitwiseAND(2**62 - 1)
    fraction = min(1.1 * max_rows / max(df.count(), 1), 1)
    return (
        df.filter(id_hash < int(fraction * 2**62))
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )


def with_columns_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Spark inlines an ordinary column's expression into downstream filters, even into the body of a
    lambda function, where it would be evaluated once per element.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def sql_let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, even if ``body`` uses it in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
