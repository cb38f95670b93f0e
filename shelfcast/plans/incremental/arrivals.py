"""Change detection for incremental updates, based on sales row counts per arrival date.

A high-water mark is not sufficient because appended rows may not have later timestamps.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.frames import aggregate


def count_daily_arrivals(sales: DataFrame) -> dict[str, int]:
    """Count rows per ``received_at`` date, scanning only that column."""
    daily_counts = aggregate(
        sales.selectExpr("date(received_at) AS day"), ["day"], n_rows="count(*)"
    )
    return {day.isoformat(): n_rows for day, n_rows in daily_counts.collect()}


def find_days_with_new_rows(
    arrival_counts: Mapping[str, int], processed_counts: Mapping[str, int]
) -> list[date]:
    """Return the days with more rows than were already processed. Sales must be append-only."""
    if days_missing_rows := [
        day
        for day in sorted(processed_counts)
        if arrival_counts.get(day, 0) < processed_counts[day]
    ]:
        raise InputError(
            f"sales received on {days_missing_rows[0]} are gone; build the table in a new folder"
        )
    return [
        date.fromisoformat(d)
        for d in sorted(arrival_counts)
        if arrival_counts[d] > processed_counts.get(d, 0)
    ]


def received_on_sql(days: Iterable[date]) -> str:
    """Build a ``received_at`` filter for ``days``, using ranges for Parquet predicate pushdown."""
    days, one_day = set(days), timedelta(days=1)
    range_starts = sorted(day for day in days if day - one_day not in days)
    range_ends = sorted(day + one_day for day in days if day + one_day not in days)
    predicates = (
        f"received_at >= TIMESTAMP_NTZ '{start}' AND received_at < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return " OR ".join(predicates) or "false"
