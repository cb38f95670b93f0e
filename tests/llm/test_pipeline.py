"""Each pipeline stage removes only the documents injected to trigger it. All texts are synthetic."""

import pytest

import corpus_pipeline
from shelfcast.llm import line_dedup
from shelfcast.llm.corpus import read_table
from shelfcast.sinks.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    make_docs_df,
    generate_text,
    write_corpus,
)
from tests.tables import collect_sorted_rows


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    long_text = generate_text("long", 400)
    clean_docs = {
        n: f"{generate_text(n, 30)}.\n{generate_text(-n - 0.5, 30)}."
        for n in range(100)
    }
    toxic_docs = {n: f"{generate_text(n, 30)}. You blorfhead!" for n in range(100, 140)}
    injected_docs = {
        200: clean_docs[0],
        201: f"{clean_docs[1].splitlines()[0]}\n{generate_text(201, 30)}",
        300: long_text,
        301: long_text.replace(" ka", "\nka"),
        400: f"{generate_text(400, 30)} {benchmark_text}",
    }
    labels = [(n, 1, int(n in toxic_docs)) for n in range(135)]
    data_dir = write_corpus(
        tmp_path,
        (clean_docs | toxic_docs | injected_docs).items(),
        labels,
        [(1, benchmark_text)],
    )

    docs_df = read_table(spark, data_dir, "documents")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_docs, [200], [301], [400]]
    ):
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(docs_df, "doc_id")) - set(
            collect_sorted_rows(output_df, "doc_id")
        ) == {(n,) for n in removed_ids}
        docs_df = output_df
    expected_docs = clean_docs | {201: generate_text(201, 30), 300: long_text}
    assert collect_sorted_rows(docs_df) == [
        (n, text, None, len(text)) for n, text in expected_docs.items()
    ]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(expected_docs)


@pytest.mark.parametrize(
    ("folder", "survivors"), [("odd_corpus", {-5, 14, 15, 20}), ("empty_corpus", set())]
)
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, request, folder, survivors
):
    packed_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    output_ids = [row.doc_id for row in packed_df.filter("start = 0").collect()]
    assert all(output_ids.count(doc_id) == 1 for doc_id in survivors)
    assert not {3, 7, 16, 17, 18} & set(output_ids)


@pytest.mark.parametrize("is_joined", [False, True])
def test_skewed_buckets_use_anti_join_only_above_hot_key_limit(
    spark, monkeypatch, capsys, is_joined
):
    if is_joined:
        monkeypatch.setattr(line_dedup, "MAX_HOT_KEYS", 0)
    max_bucket_sizes = []
    plans = []
    original_join = line_dedup._meetings

    def join_spy(members_df, *args):
        members_df.explain()
        plans.append(capsys.readouterr().out)
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().selectExpr("max(count)").first()[0]
        )
        return original_join(members_df, *args)

    monkeypatch.setattr(line_dedup, "_meetings", join_spy)
    lines = [
        generate_text(1, 30),
        *(replace_random_words(generate_text(0, 30), seed, 1) for seed in range(1500)),
    ]
    deduplicated_df = corpus_pipeline.line_dedup(
        spark, make_docs_df(spark, list(enumerate(lines))), ""
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,)]
    assert max_bucket_sizes[0] <= line_dedup.LineMatchConfig().lines_per_slice
    assert ("LeftAnti" in plans[0]) == is_joined
