"""Heuristic rules that tell running text from junk, tried as a cascade. All of it runs as SQL."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.llm.corpus import (
    WORD_PATTERN,
    with_columns_once,
    wrap_with_row_key,
    sql_let,
    unwrap_rows,
    select_texts,
)
from shelfcast.llm.rule_cascade import Cascade, Rule
from shelfcast.sinks.scratch import materialize

# The sample only decides the order of the rules.
SAMPLE_ROWS = 2000

REPEAT_WINDOW = 5

# What every rule may read besides ``text``. A line counts only if it has a word.
TEXT_PART_EXPRS = {
    "words": f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
}


def _count_characters(members: str) -> str:
    """SQL for the number of characters of ``text`` that are in a class."""
    return f"length(concat_ws('', regexp_extract_all(text, r'[{members}]+', 0)))"


def _count_matching_lines(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE r'{pattern}'))"


def _count_repeated_words() -> str:
    """SQL for the words in windows that occur twice. Most texts are cleared by hashes alone."""
    members = ", ".join(f"words[at + {i}]" for i in range(REPEAT_WINDOW))
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    n_distinct = f"size(array_distinct(transform({starts}, at -> xxhash64({members}))))"

    windows = f"sort_array(transform({starts}, at -> struct(concat_ws(' ', {members}) AS key, at)))"
    has_twin = "window.key IN (get(windows, i - 1).key, get(windows, i + 1).key)"
    repeated = sql_let(
        "windows", windows, f"sort_array(filter(windows, (window, i) -> {has_twin}).at)"
    )
    added = (
        f"transform(found, (at, i) -> least({REPEAT_WINDOW}, get(found, i + 1) - at))"
    )
    covered = sql_let(
        "found", repeated, f"aggregate({added}, 0, (total, n) -> total + n)"
    )
    return f"""CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN {n_distinct} > size(words) - {REPEAT_WINDOW} THEN 0 ELSE {covered} END"""


# A rule may use these by name as well.
METRIC_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": _count_characters("#*$%&|<>"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_repeated_words(),
}

BASE_RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_windows", "100L * n_repeat_words > 20L * n_words"),
)

# Mostly after Rae et al. (2021), without the rules that only suit English.
RULES = (
    Rule("symbols", "n_symbols > 0.1D * n_words"),
    Rule("word_length", "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 15"),
    Rule("duplicate_lines", "n_dup_lines > 0.5D * size(lines)"),
    Rule(
        "letterless_words",
        r"size(filter(words, w -> w NOT RLIKE r'\p{L}')) > 0.3D * n_words",
    ),
    Rule("capitals", _count_characters(r"\p{Lu}") + " > 0.3D * length(text)"),
    Rule(
        "stutter",
        "size(filter(words, (w, i) -> w = get(words, i - 1))) > 0.3D * n_words",
    ),
    Rule(
        "bullet_lines", _count_matching_lines(r"^\s*[-*•]\s") + " > 0.9D * size(lines)"
    ),
    Rule(
        "trailing_off",
        _count_matching_lines(r"(?s)^.*+(?<=\.\.\.\s?|…\s?)") + " > 0.3D * size(lines)",
    ),
    Rule("placeholder", "text RLIKE '(?i)lorem ipsum'"),
)


def fit_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> Cascade:
    """Order rules by what they do on about ``sample_rows`` rows whose measures are known."""
    sample = select_texts(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    return Cascade.fit(materialize(_add_metrics(sample), "rule-sample"), rules)


def assess_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row with the ``MEASURES``, ``base_failed`` and ``kept``.

    ``base_failed`` is the verdict of ``BASE_RULES``. Only the other rows enter the cascade of
    ``rules``, and are kept if they pass it. A null or empty text measures 0 and fails. Each row is
    judged by its own text, whether or not its id is null or repeated.
    """
    base_failed = " OR ".join(rule.rejects for rule in BASE_RULES)
    return unwrap_rows(
        _add_metrics(wrap_with_row_key(docs)),
        **{name: f"CAST({name} AS BIGINT)" for name in METRIC_EXPRS},
        base_failed=base_failed,
        kept=f"IF({base_failed}, false, ({fit_cascade(docs, rules).first_rejection()}) IS NULL)",
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, measuring no more of each than it takes to decide."""
    rejection = fit_cascade(
        docs, [_inline_metrics(rule) for rule in rules]
    ).first_rejection()
    return unwrap_rows(
        with_columns_once(wrap_with_row_key(docs), **TEXT_PART_EXPRS).filter(
            f"({rejection}) IS NULL"
        )
    )


def _add_metrics(rows: DataFrame) -> DataFrame:
    return with_columns_once(with_columns_once(rows, **TEXT_PART_EXPRS), **METRIC_EXPRS)


def _inline_metrics(rule: Rule) -> Rule:
    """The same rule, with the cost of the measures that it uses as part of its own."""
    rejects = rule.rejects
    for name in sorted(METRIC_EXPRS.keys() & set(re.findall(r"\w+", rule.rejects))):
        rejects = sql_let(name, METRIC_EXPRS[name], rejects)
    return Rule(rule.name, rejects)
