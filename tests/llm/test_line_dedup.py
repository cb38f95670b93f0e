"""Line deduplication keeps one occurrence per connected component of similar lines."""

import random
from fractions import Fraction
from itertools import product

import pytest

from shelfcast.llm import line_dedup, queries
from shelfcast.llm.line_dedup import LineMatchConfig, drop_repeated_lines
from shelfcast.operators.lookup import BROADCAST_SETTING
from shelfcast.sinks.scratch import get_checkpoint_root, materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    replace_random_words,
    make_docs_df,
    generate_text,
    read_pairs,
)

COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def test_result_matches_brute_force(spark, sample_dir):
    expected = brute_force.deduplicate_lines(read_pairs(sample_dir, "documents"))
    assert_rows(queries.deduplicated_lines(spark, sample_dir), expected)


def test_skewed_buckets_preserve_all_matches(spark):
    line = generate_text(0, 90)
    docs = [
        *EDGE_CASE_TEXTS,
        *((100 + n, replace_random_words(line, n, 1 + n % 3)) for n in range(120)),
    ]
    docs += [(300 + n, replace_random_words(line, -n, 14 + n)) for n in range(12)]
    expected = brute_force.deduplicate_lines(docs)
    affected_ids = {doc_id for doc_id, _, n_removed, _ in expected if n_removed}
    assert (
        affected_ids >= set(range(101, 220))
        and 300 in affected_ids
        and 311 not in affected_ids
    )
    result_df = drop_repeated_lines(
        make_docs_df(spark, docs), LineMatchConfig(lines_per_slice=8)
    )
    assert_rows(result_df.select(*COLUMNS), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_matches_normalized_lines_and_keeps_first_occurrence(spark):
    line = generate_text(0, 30)
    reversed_line = " ".join(line.split()[::-1])
    docs = [
        (None, "PAGE 9 of 9!\nonly here"),
        (2, f"page 2, of 10\n\n---\n{reversed_line}"),
        (1, f"Page 1 of 10\n\n---\n{line}\n{line}"),
        (1, f"Page 1 of 10\n\n---\n{line}\n{line}"),
        (1, "same id"),
        (3, line),
    ]
    assert_rows(
        drop_repeated_lines(make_docs_df(spark, docs)).select(*COLUMNS),
        [
            (None, 2, 1, "only here"),
            (2, 4, 1, f"\n---\n{reversed_line}"),
            *[(1, 5, 1, f"Page 1 of 10\n\n---\n{line}")] * 2,
            (1, 1, 0, "same id"),
            (3, 1, 1, ""),
        ],
    )


@pytest.mark.parametrize("lines_per_slice", [2, 512])
def test_matching_depends_only_on_edit_similarity_at_any_length(spark, lines_per_slice):
    rng, lines = random.Random(0), []
    for n_words, edit_type, extra_edits in product(
        [4, 5, 9, 10, 31, 49, 50, 57, 160], range(3), range(2)
    ):
        line = generate_text(rng.random(), n_words)
        words = line.split()
        if edit_type == 0:
            words = replace_random_words(
                line, rng.random(), n_words // 5 + extra_edits
            ).split()
        elif edit_type == 1:
            for _ in range(n_words // 5 + extra_edits):
                del words[rng.randrange(len(words))]
        else:
            for _ in range(n_words // 4 + extra_edits):
                words.insert(rng.randrange(len(words)), generate_text(rng.random(), 1))
        lines += [line, " ".join(words)]
    lines += [" ".join(rng.choices("abc", k=rng.randint(3, 12))) for _ in range(60)]
    lines += ["ha " * 120, "ha " * 150, "ha " * 100 + generate_text("laugh", 25)]
    docs = list(enumerate(lines))
    expected = brute_force.deduplicate_lines(docs)
    assert [row[2] for row in expected[:108]] == [0, 1, 0, 0] * 27
    result_df = drop_repeated_lines(
        make_docs_df(spark, docs), LineMatchConfig(lines_per_slice=lines_per_slice)
    )
    assert_rows(result_df.select(*COLUMNS), expected)


def test_numbers_are_treated_as_words(spark):
    # The dates and the phone number are synthetic.
    docs = [
        (1, "1 | 2 | 3\n2001-02-03\n555 0100\n---\nchapter 1"),
        (
            2,
            "1 | 2 | 3\n4 | 5 | 6\n2001/02/03\n2001-02-04\n555 0100\n---\nchapter\nChapter 22",
        ),
    ]
    assert_rows(
        drop_repeated_lines(make_docs_df(spark, docs)).select(*COLUMNS),
        [(1, 5, 0, docs[0][1]), (2, 8, 4, "4 | 5 | 6\n2001-02-04\n---\nchapter")],
    )


def test_dissimilar_lines_with_small_vocabulary_rarely_reach_verification(
    spark, monkeypatch
):
    # Synthetic data: permutations of one vocabulary, and lines that repeat a few of its words.
    rng = random.Random(0)
    vocabulary = generate_text(0, 160).split()
    lines = [rng.sample(vocabulary, 160) for _ in range(200)]
    lines += [sorted(rng.sample(vocabulary, 6) * 30) for _ in range(200)]
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    line_dedup.repeated_lines(
        make_docs_df(spark, list(enumerate(map(" ".join, lines))))
    )
    assert sum(pair_counts) < len(lines)


@pytest.mark.parametrize("min_similarity", ["0.4", "0.5", "0.8"])
def test_multi_pass_bucket_join_preserves_all_matches(
    spark, monkeypatch, min_similarity
):
    monkeypatch.setattr(line_dedup, "MIN_LINES_PER_PASS", 1)
    rng, lines = random.Random(1), []
    for seed in range(150):
        vocabulary = generate_text(seed, rng.choice([3, 80])).split()
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 8, 12, 20, 60, 110]))
        lines.append(" ".join(words))
        for _ in range(
            round(len(words) * (1 - float(min_similarity)) * rng.uniform(1, 1.6))
        ):
            position = rng.randrange(len(words) + 1)
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
            words[position : position + n_deleted] = [
                generate_text(rng.random(), 1)
            ] * n_inserted
        lines.append(" ".join(words))
    docs = list(enumerate(lines))
    expected = brute_force.deduplicate_lines(docs, Fraction(min_similarity))
    result_df = drop_repeated_lines(
        make_docs_df(spark, docs), LineMatchConfig(float(min_similarity))
    )
    assert_rows(result_df.select(*COLUMNS), expected)


def test_words_are_ranked_by_corpus_frequency(spark):
    docs_df = spark.range(2**16 + 1).selectExpr("id AS doc_id", "'word' AS text")
    levels = line_dedup._word_frequency_levels(
        line_dedup._extract_line_occurrences(docs_df)
    )
    assert set(levels) == {0, 4 * 17}


def measure_join_sizes(spark, monkeypatch, lines, config):
    """Return the maximum probe-side row count and the total candidate pairs across bucket joins."""
    probe_counts = []
    pair_counts = []
    original_join = line_dedup._meetings

    def join_spy(probe_df, *args):
        pairs_df = original_join(probe_df, *args)
        probe_counts.append(probe_df.count())
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_meetings", join_spy)
    line_dedup.repeated_lines(make_docs_df(spark, list(enumerate(lines))), config)
    return max(probe_counts), sum(pair_counts)


def test_frequently_quoted_passage_does_not_skew_buckets(spark):
    # Synthetic data: lines of common words that share a passage of rarer words.
    rng = random.Random(0)
    vocabulary = generate_text(0, 500).split()
    passage = generate_text("quoted", 30)
    lines = [f"{' '.join(rng.choices(vocabulary, k=900))} {passage}" for _ in range(40)]
    lines = line_dedup._extract_line_occurrences(
        make_docs_df(spark, list(enumerate(lines)))
    )
    levels = line_dedup._word_frequency_levels(
        lines
    ), line_dedup._bigram_frequency_levels(lines)
    members_df = line_dedup._compute_sketches(
        lines, *levels, LineMatchConfig()
    ).selectExpr("explode(buckets)")
    assert members_df.groupBy("col").count().filter("count > 20").isEmpty()


def test_dissimilar_long_lines_in_same_bucket_are_rarely_paired(spark, monkeypatch):
    # Synthetic data: lines of random words that share a few bigrams by chance.
    rng = random.Random(0)
    vocabulary = generate_text(0, 600).split()
    lines = [" ".join(rng.choices(vocabulary, k=220)) for _ in range(300)]
    _, n_pairs = measure_join_sizes(spark, monkeypatch, lines, LineMatchConfig())
    assert n_pairs < len(lines)


def test_probe_row_replication_does_not_grow_with_bucket_size(spark, monkeypatch):
    lines = [f"dear {generate_text(seed, 1)} " * 10 for seed in range(2000)]
    max_probe_rows, _ = measure_join_sizes(
        spark, monkeypatch, lines, LineMatchConfig(lines_per_slice=4)
    )
    assert max_probe_rows <= len(lines) * 4 * max(
        16, spark.sparkContext.defaultParallelism
    )


def test_intermediate_checkpoints_are_deleted(spark):
    existing_checkpoints = set(get_checkpoint_root(spark).names())
    duplicates_df = line_dedup.repeated_lines(
        make_docs_df(spark, [(1, "one\ntwo"), (2, "three\none")])
    )
    assert len(set(get_checkpoint_root(spark).names()) - existing_checkpoints) == 1
    assert_rows(duplicates_df.select("id_key", "line_no"), [(2, 1)])


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_ranking_tables_are_not_embedded_in_plan_or_rows(
    spark, set_conf, capsys, limit
):
    set_conf(BROADCAST_SETTING, limit)
    occurrences_df = line_dedup._extract_line_occurrences(
        make_docs_df(spark, [(1, "one two")])
    )
    lines_df = line_dedup._get_distinct_lines(materialize(occurrences_df, "lines"))
    levels = bytes(line_dedup.RANKING_SLOTS)
    line_dedup._compute_sketches(lines_df, levels, levels, LineMatchConfig()).explain()
    plan = capsys.readouterr().out
    assert 0 < len(plan) < len(levels) and "_levels" not in plan


def measure_verified_pairs(spark, monkeypatch, lines):
    """Return the number of candidate pairs sent to verification and the indices of removed lines."""
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs_df = make_docs_df(spark, list(enumerate(lines)))
    duplicates_df = line_dedup.repeated_lines(
        docs_df, LineMatchConfig(lines_per_slice=16)
    )
    return sum(pair_counts), {row.id_key for row in duplicates_df.collect()}


def test_near_duplicates_and_quotations_produce_few_pairs_per_line(spark, monkeypatch):
    # Synthetic data: near-duplicates of one line, and lines with a few words around a shared passage.
    near_duplicates = [
        replace_random_words(generate_text(0, 90), seed, 2) for seed in range(150)
    ]
    unique_words = ["".join(letters) for letters in product("qxzjk", repeat=5)]
    passage = generate_text("quoted", 30)
    quoting_lines = [
        " ".join([*unique_words[n : n + 4], passage, *unique_words[n + 4 : n + 8]])
        for n in range(0, 1200, 8)
    ]
    n_checked, removed_ids = measure_verified_pairs(
        spark, monkeypatch, near_duplicates + quoting_lines
    )
    assert removed_ids == set(range(1, 150))
    assert n_checked <= 3 * len(near_duplicates + quoting_lines)


def test_words_are_materialized_only_for_candidate_lines_during_bucket_joins(
    spark, monkeypatch
):
    root = get_checkpoint_root(spark)
    stored_row_counts = []
    original_join = line_dedup._meetings
    existing_checkpoints = set(root.names())

    def join_spy(*args):
        checkpoint_dfs = (
            spark.read.parquet((root / name).path)
            for name in set(root.names()) - existing_checkpoints
        )
        stored_row_counts.append(
            sum(df.count() for df in checkpoint_dfs if "words" in df.columns)
        )
        return original_join(*args)

    monkeypatch.setattr(line_dedup, "_meetings", join_spy)
    lines = [
        *(generate_text(seed, 30) for seed in range(50)),
        replace_random_words(generate_text(0, 30), 0, 1),
        generate_text(1, 30),
    ]
    duplicates_df = line_dedup.repeated_lines(
        make_docs_df(spark, list(enumerate(lines)))
    )
    assert_rows(duplicates_df.select("id_key", "line_no"), [(50, 0), (51, 0)])
    assert stored_row_counts == [0, 2]
