"""Run each operator with production settings on a data directory's full ``documents`` table.

The results are reports that contain checksums instead of token ids and text, which is enough to
audit a run or compare two runs.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import measure_contamination
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.near_dedup import near_duplicate_groups
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.quality_classifier import fit_quality_model, quality_features
from shelfcast.llm.quality_rules import assess_quality
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.token_blocks import read_token_blocks, write_token_blocks
from shelfcast.llm.tokenizing import Vocabulary
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from shelfcast.sinks.scratch import new_scratch_folder

END_ID = 2

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3

# Hold out a quarter of the labels from training to evaluate the classifiers.
HELD_OUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token blocks and report each document's position and checksum."""
    blocks_path = new_scratch_folder(spark, "token-blocks").path
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", END_ID)
    write_token_blocks(
        read_table(spark, data_dir, "documents"), blocks_path, vocabulary
    )
    tokenized_df = read_token_blocks(spark, blocks_path)
    return tokenized_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on those labelled good and treating the rest as unlabelled."""
    features = quality_features(read_table(spark, data_dir, "documents"))
    trusted_docs = read_table(spark, data_dir, "labels").filter(
        f"quality = 1 AND NOT {HELD_OUT_CONDITION}"
    )
    return _select_predictions(
        fit_quality_model(features, trusted_docs).score(features), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = toxicity_model(docs, data_dir).score(docs, MIN_TOXICITY)
    return _select_predictions(scored_df, MIN_TOXICITY, "offending_sentences")


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the model used by ``toxicity_scores`` on ``docs``, with the labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(f"NOT {HELD_OUT_CONDITION}"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group at Hamming distance <= 4."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and report each document's word counts and checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into the pieces used by ``packed_pieces``, with token ids and checksums."""
    pieces = split_into_pieces(
        docs, Vocabulary.load(docs.sparkSession, "word_bpe_49k.json", END_ID)
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id", "start", "length", checksum_expr, "doc_tokens", "ids"
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    prediction_expr = f"CAST(score >= {threshold}D AS INT) AS predicted"
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT_CONDITION} AS held_out",
        "score",
        prediction_expr,
        *extra_columns,
    )
