"""Tests for invariants shared by all operators: empty input, extra columns and Python worker use."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.frames import create_literal_table
from shelfcast.llm import queries
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import drop_repeated_lines
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.quality_classifier import quality_features
from shelfcast.llm.quality_rules import assess_quality
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.token_blocks import read_token_blocks, write_token_blocks
from shelfcast.llm.tokenizing import Vocabulary
from shelfcast.llm.toxicity import fit_toxicity_model
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import new_scratch_folder
from tests.llm.corpora import EDGE_CASE_ROWS, PASSAGE, make_docs_df, generate_text

CONFLICTING_COLUMNS = """row id_key text_key words lines block shard fingerprint removed starts ends verdict
    salt Score secrets n_words n_removed kept start length ids a.b""".split()


def round_trip(docs):
    store_path = new_scratch_folder(docs.sparkSession, "store").path
    write_token_blocks(
        docs, store_path, Vocabulary.load(docs.sparkSession, "byte_bpe_50k.json", 2)
    )
    return read_token_blocks(docs.sparkSession, store_path)


def packed(docs):
    return pack_pieces(queries.checksummed_pieces(docs))


def decontaminated(docs, item="absent"):
    benchmark_df = create_literal_table(
        docs.sparkSession, [(1, item, 0)], "item_id INT, text STRING, window INT"
    )
    return drop_contaminated(docs, benchmark_df)


def without_passage(docs):
    return decontaminated(docs, PASSAGE)


def toxicity(docs):
    return fit_toxicity_model(docs, docs.selectExpr("*", "0 AS toxic")).score(docs)


@pytest.fixture
def wide_docs(spark):
    docs = make_docs_df(spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40))])
    return docs.select(
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS), "*"
    )


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (assess_quality, {"n_words", "kept"}),
        (drop_near_duplicates, set()),
        (decontaminated, set()),
        (drop_repeated_lines, {"n_removed"}),
        (toxicity, {"Score"}),
        (remove_repeated_passages, {"n_words", "n_removed"}),
    ],
)
def test_preserves_extra_columns_unless_overwritten(wide_docs, operator, replaced):
    result = operator(wide_docs)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    first, second = result.collect()
    assert {name for name in result.columns if first[name] == "mine"} == set(
        CONFLICTING_COLUMNS
    ) - replaced
    assert {first.text, second.text} == {generate_text(1, 40), generate_text(2, 40)}


@pytest.mark.parametrize("operator", [round_trip, packed, quality_features])
def test_ignores_extra_columns(wide_docs, operator):
    narrow_docs = wide_docs.select("doc_id", "text")
    assert sorted(operator(wide_docs).collect()) == sorted(
        operator(narrow_docs).collect()
    )


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        without_passage,
        drop_repeated_lines,
        remove_repeated_passages,
    ],
)
def test_bloom_filter_join_matches_broadcast_join(spark, monkeypatch, operator):
    docs = make_docs_df(spark, EDGE_CASE_ROWS).withColumn("filter_word", F.lit("mine"))
    expected = sorted(map(repr, operator(docs).collect()))
    original_attach = Lookup.attach_sparse

    def attach_without_broadcast(lookup, *args, **kwargs):
        return original_attach(replace(lookup, is_small=False), *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach_sparse", attach_without_broadcast)
    assert sorted(map(repr, operator(docs).collect())) == expected


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.deduplicated_lines])
def test_sql_operators_run_without_python_workers(
    spark, odd_corpus, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert query(spark, odd_corpus).collect()
