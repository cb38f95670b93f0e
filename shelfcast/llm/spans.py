"""SQL expression builders for arrays of spans: structs of ``start`` and an exclusive ``end``."""

from shelfcast.llm.corpus import sql_let


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan. ``combine`` is a template over ``{0}`` and ``{1}``.

    Each pass doubles the stride (Hillis-Steele), which is O(n log n); appending to an accumulator
    array would be O(n^2).
    """
    strides_sql = "transform(sequence(0, CAST(log2(size(items) + 1) AS INT)), p -> shiftleft(1, p))"
    step_sql = f"IF(i < reach, total, {combine.format('totals[i - reach]', 'total')})"
    pass_sql = f"(totals, reach) -> transform(totals, (total, i) -> {step_sql})"
    return sql_let("items", values, f"aggregate({strides_sql}, items, {pass_sql})")


def merge_spans(spans: str) -> str:
    """Build SQL to merge a non-empty array of spans into a struct of ``starts`` and ``ends``."""
    union_sql = """named_struct(
        'starts', filter(starts, (start, i) -> i = 0 OR start > get(reached, i - 1)),
        'ends', filter(reached, (reach, i) -> coalesce(get(starts, i + 1) > reach, true)))"""
    merge_sql = sql_let(
        "reached", prefix_scan("ordered.end", "greatest({0}, {1})"), union_sql
    )
    return sql_let(
        "ordered", f"sort_array({spans})", sql_let("starts", "ordered.start", merge_sql)
    )


def total_length(starts: str, ends: str) -> str:
    """Build SQL for the total length of disjoint spans, or 0 if the input is null."""
    lengths_sql = f"zip_with({starts}, {ends}, (first, stop) -> stop - first)"
    return (
        f"coalesce(aggregate({lengths_sql}, 0L, (total, length) -> total + length), 0L)"
    )
