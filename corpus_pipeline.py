"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also holds the ``labels`` and
``benchmark`` tables. Every stage except the last returns the retained rows with the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import strip_repeated_lines
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.queries import MIN_TOXICITY, checksummed_pieces, toxicity_model
from shelfcast.sinks.scratch import materialize

# A task holds one bucket of chunks in memory at a time, which is 16 MiB of token ids.
WINDOWS_PER_BUCKET = 1024


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs, MIN_TOXICITY)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, drop documents this leaves empty and update ``n_chars`` if present."""
    deduped_df = strip_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack the chunks into sequences of at most 4096 tokens.

    Chunks keep their token ids, so ``assemble_sequences`` can turn the result into training rows.
    """
    packed_df = pack_pieces(
        checksummed_pieces(docs), windows_per_lot=WINDOWS_PER_BUCKET
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
