"""Conversions between dates and month numbers, which count from January of a base year."""


def year_of(month_number: str, base_year: int) -> str:
    """Convert a month number to its calendar year."""
    return f"CAST({base_year} + floor({month_number} / 12D) AS BIGINT)"


def month_of_year(month_number: str) -> str:
    """Convert a month number to its month of the year; January is 0."""
    return f"CAST(pmod({month_number}, 12) AS BIGINT)"


def to_month_number(date: str, base_year: int) -> str:
    """Convert a date or timestamp to a month number."""
    return f"((year({date}) - {base_year}) * 12 + month({date}) - 1)"


def month_start_date(month_number: str, base_year: int) -> str:
    """Return the first day of a month."""
    return f"add_months(make_date({base_year}, 1, 1), CAST({month_number} AS INT))"


def month_close_time(month_number: str, base_year: int) -> str:
    """Return a month's closing timestamp, which is the end of the first day of the next month."""
    return f"CAST({month_start_date(f'{month_number} + 1', base_year)} + 1 AS TIMESTAMP_NTZ)"


def parse_iso_date(text: str) -> str:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS DATE), NULL)"
