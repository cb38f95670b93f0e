"""Quality metrics are exact, rules drop only low-quality text, and the cascade short-circuits."""

from shelfcast.frames import with_columns
from shelfcast.llm import queries
from shelfcast.llm.corpus import read_table
from shelfcast.llm.quality_rules import (
    METRIC_EXPRS,
    TEXT_PART_EXPRS,
    RULES,
    assess_quality,
    drop_low_quality,
    fit_cascade,
)
from shelfcast.llm.rule_cascade import Cascade, Rule
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    make_docs_df,
    generate_text,
    read_pairs,
)
from tests.tables import collect_sorted_rows

WORD_LIST = generate_text(0, 40).split()

# Synthetic, deliberately corrupted texts: one per rule.
LOW_QUALITY_TEXTS = {
    "symbols": "### ".join(WORD_LIST),
    "word_length": " ".join(word * 5 for word in WORD_LIST),
    "duplicate_lines": generate_text(0, 40) + "\nmenu" * 4,
    "letterless_words": " - ".join(WORD_LIST),
    "capitals": generate_text(0, 40).upper(),
    "stutter": " ".join(f"{word} {word}" for word in WORD_LIST),
    "bullet_lines": "\n".join(f"- {generate_text(seed, 5)}" for seed in range(9)),
    "trailing_off": "\n".join(f"{generate_text(seed, 5)}..." for seed in range(9)),
    "placeholder": f"Lorem ipsum {generate_text(0, 40)}",
}


def test_metrics_match_brute_force(spark, corpus):
    result_df = queries.rule_verdicts(spark, corpus)
    assert_rows(
        result_df, brute_force.evaluate_quality_rules(read_pairs(corpus, "documents"))
    )
    assert result_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_each_rule_rejects_only_its_target_text(spark):
    docs_df = with_columns(
        make_docs_df(
            spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(0, 40)])
        ),
        **TEXT_PART_EXPRS,
    )
    docs_df = with_columns(docs_df, **METRIC_EXPRS)
    failed_rules_sql = ", ".join(
        f"IF({rule.rejects}, '{rule.name}', NULL)" for rule in RULES
    )
    rejections = collect_sorted_rows(
        docs_df.selectExpr(
            "doc_id", f"array_compact(array({failed_rules_sql})) AS names"
        )
    )
    assert [names for _, names in rejections] == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
    ]


def test_rule_results_agree_with_labels(spark, larger_sample_dir):
    labels_df = read_table(spark, larger_sample_dir, "labels")
    joined_df = queries.rule_verdicts(spark, larger_sample_dir).join(
        labels_df, "doc_id"
    )
    assert (
        joined_df.selectExpr(
            "avg(int(kept = (quality = 1 AND NOT base_failed)))"
        ).first()[0]
        > 0.99
    )


def test_filter_matches_quality_report(spark):
    docs_df = make_docs_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values(), 100)]
    )
    assert collect_sorted_rows(drop_low_quality(docs_df)) == collect_sorted_rows(
        assess_quality(docs_df).filter("kept"), "doc_id", "text"
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, "false") for name in ("dear", "wide", "twin", "other")]
    outcome_counts = {
        (True, True, True, False): 50,
        (True, False, False, True): 10,
        (False,) * 4: 40,
    }
    steps = Cascade.ordered(rules, [100, 1, 1.1, 2], outcome_counts).steps
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("wide", 0.5),
        ("other", 0.2),
        ("twin", 0),
        ("dear", 0),
    ]


def test_fit_cascade_orders_rejecting_rule_first(spark):
    rules = [
        Rule("never", "text = 'absent'"),
        Rule("unknown", "NULL > 0"),
        Rule("short", "size(words) < 2"),
    ]
    assert (
        fit_cascade(make_docs_df(spark, [(1, "a"), (2, "b c")]), rules)
        .steps[0]
        .rule.name
        == "short"
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [Rule("zero", "id = 0"), Rule("would_fail_on_zero", "1 / id > 0.7")]
    cascade = Cascade.ordered(rules, [1, 2], {})
    result_df = spark.range(3).selectExpr("id", f"{cascade.first_rejection()} AS rule")
    assert collect_sorted_rows(result_df) == [
        (0, "zero"),
        (1, "would_fail_on_zero"),
        (2, None),
    ]
