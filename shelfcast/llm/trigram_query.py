"""Extract the trigrams that any match of a regular expression must contain (Cox, 2012).

A query is a trigram, or an ``All`` or ``Any`` of subqueries. Trigrams are lowercase ASCII, so one
index serves both case-sensitive and case-insensitive patterns. A query may produce false
positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax_tree

# Larger sets of alternative strings are discarded, which only makes the query less selective.
MAX_STRINGS = 32

# Regex syntax that Spark and Python interpret differently: intersected and nested classes,
# vertical whitespace, Unicode case folding, comments mode, and quantifiers with no lower bound.
DIALECT_SPECIFIC_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\v|\\0|\(\?[a-z]*[ux]|\{,")


@dataclass(frozen=True)
class All:
    terms: frozenset[Query]


@dataclass(frozen=True)
class Any:
    terms: frozenset[Query]


Query = str | All | Any

MATCH_ALL = All(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern.

    Returns ``MATCH_ALL`` if the pattern has no required trigrams or cannot be analysed.
    """
    if DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(syntax_tree.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


@dataclass(frozen=True)
class _MatchInfo:
    """A summary of the strings that a subexpression can match."""

    query: Query
    prefixes: frozenset[str]
    suffixes: frozenset[str]
    is_exact: bool = False
    """Whether the prefixes, and therefore the suffixes, are the complete matched strings."""

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> _MatchInfo:
        strings = frozenset(strings)
        return cls(_query_for_strings(strings), strings, strings, is_exact=True)


_EMPTY_AFFIXES = frozenset([""])
_ANY_MATCH = _MatchInfo(MATCH_ALL, _EMPTY_AFFIXES, _EMPTY_AFFIXES)
_EMPTY_MATCH = _MatchInfo(MATCH_ALL, _EMPTY_AFFIXES, _EMPTY_AFFIXES, is_exact=True)


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return reduce(
        _concatenate,
        (_analyse_node(op.name, value) for op, value in nodes),
        _EMPTY_MATCH,
    )


def _analyse_node(opcode: str, value) -> _MatchInfo:
    match opcode:
        case "LITERAL":
            return _analyse_char_class(range(value, value + 1))
        case "RANGE":
            return _analyse_char_class(range(value[0], value[1] + 1))
        case "IN":
            return _merge_alternatives(
                [_analyse_node(op.name, member) for op, member in value]
            )
        case "BRANCH":
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case "SUBPATTERN":
            return _analyse_sequence(value[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count = value[0]
            max_count = value[1]
            body = _analyse_sequence(value[2])
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([body, _EMPTY_MATCH])
            rest = _EMPTY_MATCH if min_count == max_count <= 3 else _ANY_MATCH
            return reduce(_concatenate, [*[body] * min(min_count, 3), rest])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY_MATCH
    return _ANY_MATCH


def _analyse_char_class(codes: range) -> _MatchInfo:
    return (
        _MatchInfo.exactly(chr(code).lower() for code in codes)
        if codes[-1] < 127
        else _ANY_MATCH
    )


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    return _MatchInfo(
        _combine_queries(Any, [branch.query for branch in branches]),
        frozenset().union(*(branch.prefixes for branch in branches)),
        frozenset().union(*(branch.suffixes for branch in branches)),
        all(branch.is_exact for branch in branches),
    )


def _concatenate(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if len(left.suffixes) * len(right.prefixes) > MAX_STRINGS:
        return _MatchInfo(
            _combine_queries(All, [left.query, right.query]),
            left.prefixes,
            right.suffixes,
        )
    cross_product = frozenset(
        suffix + prefix for suffix in left.suffixes for prefix in right.prefixes
    )
    inexact_queries = [side.query for side in (left, right) if not side.is_exact]
    return _MatchInfo(
        _combine_queries(All, [*inexact_queries, _query_for_strings(cross_product)]),
        cross_product if left.is_exact else left.prefixes,
        cross_product if right.is_exact else right.suffixes,
        left.is_exact and right.is_exact,
    )


def _query_for_strings(strings: Iterable[str]) -> Query:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in strings
    )
    return _combine_queries(
        Any, [_combine_queries(All, trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(operator: type[All | Any], queries: list[Query]) -> Query:
    if operator is Any and MATCH_ALL in queries:
        return MATCH_ALL
    terms = frozenset().union(
        *(q.terms if isinstance(q, operator) else [q] for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else operator(terms)
