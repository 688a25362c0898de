"""Trading calendar and trading session arithmetic."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TradingCalendar:
    """Sorted calendar days and the subset that are trading days.

    A day's ``session`` is the number of trading days strictly before it. Trading days are thus
    indexed from 0, and a non-trading day shares the index of the next trading day.

    The calendar has one row per day regardless of the number of securities. Since its size is
    bounded, it is held in memory to plan which days to read, and its lookup tables are broadcast.
    """

    spark: SparkSession
    days: Sequence[date]
    open_days: Sequence[date]

    @classmethod
    def load(cls, calendar_df: DataFrame) -> "TradingCalendar":
        """Load the typed calendar feed, keyed by date. Only ``is_open`` = 1 marks a trading day."""
        open_flags = dict(calendar_df.select("cal_date", "is_open").collect())
        days = sorted(open_flags)
        return cls(
            calendar_df.sparkSession,
            days,
            [day for day in days if open_flags[day] == 1],
        )

    def between(
        self, start: date, end: date, *, open_only: bool = False
    ) -> Sequence[date]:
        """Return the calendar days from ``start`` to ``end``, inclusive."""
        days = self.open_days if open_only else self.days
        return days[bisect_left(days, start) : bisect_right(days, end)]

    def session(self, day: date) -> int:
        """Return the number of trading days strictly before ``day``."""
        return bisect_left(self.open_days, day)

    def lookback_days(
        self, days: Iterable[date], horizons: Sequence[int]
    ) -> list[date]:
        """Return the trading days that are any of ``horizons`` sessions before any of ``days``."""
        sessions = {self.session(day) - horizon for day in days for horizon in horizons}
        return [self.open_days[session] for session in sorted(sessions) if session >= 0]

    def month_ends(self) -> list[date]:
        """Return the last trading day of each calendar month."""
        return list({(day.year, day.month): day for day in self.open_days}.values())

    def table(self, days: Sequence[date], date_col: str) -> DataFrame:
        """Build a DataFrame of ``days`` with columns ``date_col``, ``session`` and ``is_open``."""
        open_days = set(self.open_days)
        columns = {
            date_col: pa.array(days, pa.date32()),
            "session": pa.array([self.session(day) for day in days], pa.int32()),
            "is_open": pa.array([day in open_days for day in days], pa.bool_()),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def on_open_days(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter to rows dated on a trading day and add that day's ``session``."""
        return df.join(
            F.broadcast(self.table(self.open_days, date_col).drop("is_open")), date_col
        )

    def with_session(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add ``session`` and ``is_open`` for any date, even one missing from the calendar."""
        if not self.open_days:
            return df.withColumns({"session": F.lit(0), "is_open": F.lit(False)})
        first = self.open_days[0]
        last = self.open_days[-1]
        date_range = [
            first + timedelta(offset) for offset in range((last - first).days + 1)
        ]
        fallback_session = F.when(
            F.col(date_col) > last, len(self.open_days)
        ).otherwise(0)
        return df.join(
            F.broadcast(self.table(date_range, date_col)), date_col, "left"
        ).withColumns(
            {
                "session": F.coalesce("session", fallback_session),
                "is_open": F.coalesce("is_open", F.lit(False)),
            }
        )

    def with_day(self, df: DataFrame, session_col: str, date_col: str) -> DataFrame:
        """Add the trading day indexed by ``session_col`` as ``date_col``, null if out of range."""
        days_df = self.table(self.open_days, date_col).select(
            F.col("session").alias(session_col), date_col
        )
        return df.join(F.broadcast(days_df), session_col, "left")
