"""Fiscal quarters and the conversion of year-to-date profits into single quarters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share counts and forecast profits are published in units of 10,000.
FEED_UNIT = 10_000

# Quarters that can be included in a later quarter's year-to-date figure.
INTERIM_QUARTERS = (1, 2, 3)


def fiscal_quarter(period_col: str) -> Column:
    """Return the quarter (1 to 4) if the period ends exactly on a quarter end, otherwise null."""
    end = f"`{period_col}`"
    return F.expr(
        f"CASE WHEN month({end}) % 3 = 0 AND {end} = last_day({end}) THEN quarter({end}) END"
    )


def prior_quarters_profit(
    quarter: Column, profits: Sequence[Column], cumulative_q3: bool
) -> Column:
    """Return the profit to subtract from a year-to-date figure to get a single-quarter figure.

    ``profits`` holds the Q1, Q2 and Q3 profits. A Q3 figure is assumed to cover a single quarter
    already, unless ``cumulative_q3`` is set.
    """
    q1, q2, q3 = profits
    return (
        F.when(quarter == 1, 0.0)
        .when(quarter == 2, q1)
        .when(quarter == 3, q1 + q2 if cumulative_q3 else 0.0)
        .when(quarter == 4, q1 + q2 + q3)
    )
