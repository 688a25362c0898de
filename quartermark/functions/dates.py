"""Date utilities with strict ``YYYYMMDD`` parsing for columns and arguments."""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = date | str


def to_day(value: DateLike) -> date:
    """Convert a date, ``YYYYMMDD`` or ``YYYY-MM-DD`` argument to a date, or raise ValueError."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if isinstance(value, str) and re.fullmatch(
        r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        with suppress(ValueError):
            return date.fromisoformat(value)
    raise ValueError(f"{value!r} is not a day written as YYYYMMDD or YYYY-MM-DD")


def format_date(day: date) -> str:
    """Format a date in the feeds' ``YYYYMMDD`` format, which sorts chronologically."""
    return day.isoformat().replace("-", "")


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports the very early years caused by typos."""
    return F.expr(f"DATE '{day}'")


def with_parsed_date(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into ``output_col``; null unless it is a valid ASCII ``YYYYMMDD`` date.

    Arithmetic parsing is many times faster than a date pattern. Eight bytes that cast to an
    eight-digit integer must all be digits, so the regex only runs on unusual values.
    """
    number_expr = f"try_cast(IF(octet_length({input_col}) = 8, {input_col}, NULL) AS INT) AS _number"
    year = "_number DIV 10000"
    month = "_number DIV 100 % 100"
    day = "_number % 100"
    # The generator blocks predicate pushdown, so each value is parsed once, not once per filter.
    date_expr = f"""explode(array(
        CASE WHEN {month} >= 1 AND {month} <= 12 AND {day} >= 1
              AND (_number >= 10000000 OR {input_col} RLIKE '^(?!0000)[0-9]{{8}}') THEN
            CASE WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
            THEN make_date({year}, {month}, {day}) END
        END)) AS {output_col}"""
    select_exprs = {column: column for column in df.columns} | {output_col: date_expr}
    return df.selectExpr("*", number_expr).selectExpr(*select_exprs.values())


def with_valid_dates(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Parse string date columns, dropping rows where any of them is null or invalid."""
    for column in date_columns:
        df = with_parsed_date(df, column, column).where(f"{column} IS NOT NULL")
    return df


def next_date_on_or_after(date_col: str, dates: Sequence[date]) -> Column:
    """Return the first of the sorted ``dates`` on or after ``date_col``, or else ``date_col``.

    Day offsets are precomputed, so the per-row cost is independent of the number of dates.
    """
    if len(dates) < 2:
        return F.expr(f"greatest({date_col}, DATE '{dates[0]}')" if dates else date_col)
    offsets = [0]
    for prev_date, next_date in pairwise(dates):
        offsets += reversed(range((next_date - prev_date).days))
    lookup = f"CAST(split('{' '.join(map(str, offsets))}', ' ') AS ARRAY<INT>)"
    day = f"greatest({date_col}, DATE '{dates[0]}')"
    return F.expr(
        f"{day} + {lookup}[least(datediff({day}, DATE '{dates[0]}'), {len(offsets) - 1})]"
    )


def is_in_dates(date_expr: str, dates: Sequence[date]) -> Column:
    """Check whether the SQL expression ``date_expr`` is one of ``dates``."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{date_expr} IN ({literals})" if dates else "false")


def lookup_date(date_expr: str, date_map: Mapping[date, date]) -> Column:
    """Look up the SQL expression ``date_expr`` in ``date_map``, returning null if it is missing."""
    entries = ", ".join(
        f"DATE '{key}', DATE '{value}'" for key, value in date_map.items()
    )
    return F.expr(f"map({entries})[{date_expr}]" if date_map else "CAST(NULL AS DATE)")


def month_number(date_col: str) -> Column:
    """Return a sequential month index that increases by one per calendar month."""
    return F.expr(f"12 * year({date_col}) + month({date_col})")
