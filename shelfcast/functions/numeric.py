"""Arithmetic with defined results for NaN, infinity and zero divisors."""

from collections.abc import Iterable, Mapping

INFINITY = "CAST('Infinity' AS DOUBLE)"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def nan_to_null(value: str) -> str:
    """Replace NaN with null so that aggregates skip it."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def case_by_key(key: str, exprs_by_key: Mapping[int, str]) -> str:
    """Build a CASE that selects a DOUBLE expression by ``key``, or null if there is no match."""
    cases = " ".join(
        f"WHEN {value} THEN {exprs_by_key[value]}" for value in sorted(exprs_by_key)
    )
    return f"CASE {key} {cases} END" if exprs_by_key else double_literal(None)


def floor_divide(dividend: str, divisor: str) -> str:
    """Compute exact floor division as a double: 0 for 0 / 0, a signed infinity for x / 0.

    The remainder is subtracted first because ``floor(a / b)`` rounds twice: 1 / 0.1 evaluates to
    10.0 although the double nearest to 0.1 fits into 1 only nine times.
    """
    remainder = f"({dividend} % {divisor})"
    return f"""CASE
        WHEN {dividend} = 0 THEN 0D
        WHEN {divisor} = 0 THEN signum({dividend}) * {INFINITY}
        WHEN abs({dividend}) = {INFINITY} THEN {dividend} / {divisor}
        ELSE rint(({dividend} - {remainder}) / {divisor})
            - IF(({dividend} < 0) <> ({divisor} < 0) AND {remainder} <> 0, 1, 0)
    END"""
