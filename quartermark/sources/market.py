"""Storage-independent access to the twelve market feeds."""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import (
    DateLike,
    date_literal,
    format_date,
    to_day,
    with_valid_dates,
)
from quartermark.operators.sessions import TradingCalendar
from quartermark.sources.schemas import FEEDS, Feed

# The `report_type` values for year-to-date and single-quarter statements.
YEAR_TO_DATE, SINGLE_QUARTER = 1, 2

DATED_FEEDS = tuple(name for name, feed in FEEDS.items() if feed.clock)
FILING_FEEDS = ("forecast", "express", "income")


class MarketData:
    """Market feeds as DataFrames. ``reader`` loads one feed, with string dates unless ``typed``."""

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[Feed], DataFrame],
        typed: bool = False,
    ):
        self.spark = spark
        self._read = reader
        self._typed = typed
        self._cutoffs: dict[str, date] = {}
        self._row_counts: dict[str, int] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, directory: str | os.PathLike
    ) -> "MarketData":
        """Read feeds from ``<directory>/<feed>.parquet``, each a file or a directory of files."""
        return cls(
            spark,
            lambda feed: spark.read.schema(feed.ddl).parquet(
                feed_path(directory, feed)
            ),
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, feed_dfs: Mapping[str, DataFrame]
    ) -> "MarketData":
        """Create market data from DataFrames with string dates. Omitted feeds are empty."""
        validated_dfs = {name: FEEDS[name].bind(df) for name, df in feed_dfs.items()}
        return cls(
            spark, lambda feed: validated_dfs.get(feed.name) or feed.empty(spark)
        )

    def through(
        self, day: date | None, feeds: Iterable[str] = DATED_FEEDS
    ) -> "MarketData":
        """Return a view as of the end of ``day``, excluding later rows from ``feeds``."""
        if day is None:
            return self
        view = copy(self)
        view._cutoffs = self._cutoffs | {
            name: min(day, self._cutoffs.get(name, day)) for name in feeds
        }
        return view

    def only(self, codes_df: DataFrame) -> "MarketData":
        """Return a view with the dated feeds filtered to the securities in ``codes_df``."""

        def read_filtered(feed: Feed) -> DataFrame:
            df = self._read(feed)
            return df.join(codes_df, "ts_code", "left_semi") if feed.clock else df

        view = copy(self)
        view._read, view._row_counts = read_filtered, {}
        return view

    def table(self, name: str, *, since: date | None = None) -> DataFrame:
        """Return a feed's rows with valid, parsed dates, on or after ``since`` if given.

        Dates are compared in their stored type, before parsing, to allow predicate pushdown.
        """
        feed = FEEDS[name]
        df = self._read(feed)
        if since:
            df = df.where(F.col(feed.clock) >= self._as_stored(since))
        if name in self._cutoffs:
            df = df.where(F.col(feed.clock) <= self._as_stored(self._cutoffs[name]))
        return df if self._typed else with_valid_dates(df, feed.date_columns)

    def statements(self, *, since: date | None = None) -> DataFrame:
        """Return the single-quarter statements from the ``income`` feed."""
        return filter_single_quarter_statements(self.table("income", since=since))

    def securities(self) -> DataFrame:
        """Return the codes in the security master."""
        return self.table("basic").select("ts_code")

    def row_count(self, name: str) -> int:
        """Return a feed's cached row count, ignoring date filters. Used for task sizing."""
        if name not in self._row_counts:
            self._row_counts[name] = self._read(FEEDS[name]).count()
        return self._row_counts[name]

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The trading calendar."""
        return TradingCalendar.load(self.table("trade_cal"))

    def last_day(self) -> date | None:
        """Return the latest date in the price feed, or None if the feed is empty."""
        return self.table("daily").agg(F.max("trade_date")).first()[0]

    def day_or_last(self, day: DateLike | None) -> date:
        """Convert ``day`` to a date, defaulting to the latest date in the price feed."""
        if resolved_day := self.last_day() if day is None else to_day(day):
            return resolved_day
        raise ValueError("the price feed is empty, so a day has to be given")

    def trading_days(self) -> Sequence[date]:
        """Return the trading days from the earliest through the latest date in the price feed."""
        start, end = (
            self.table("daily").agg(F.min("trade_date"), F.max("trade_date")).first()
        )
        return self.calendar.between(start, end, open_only=True) if end else []

    def _as_stored(self, day: date) -> Column:
        return date_literal(day) if self._typed else F.lit(format_date(day))


Source = MarketData | str | os.PathLike


def open_market(spark: SparkSession, source: Source) -> MarketData:
    """Return ``source`` if it is already ``MarketData``, otherwise read feeds from that path."""
    return (
        source
        if isinstance(source, MarketData)
        else MarketData.from_folder(spark, source)
    )


def feed_path(directory: str | os.PathLike, feed: Feed) -> str:
    """Return a feed's Parquet path within a source directory."""
    return f"{os.fspath(directory).rstrip('/')}/{feed.name}.parquet"


def list_feed_files(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> dict[str, str]:
    """Map each of a feed's files to a ``size:mtime`` fingerprint, without reading any rows."""
    sc, feed = spark.sparkContext, FEEDS[name]
    path_cls = sc._jvm.org.apache.hadoop.fs.Path
    uri_cls = sc._jvm.java.net.URI
    fs = path_cls(feed_path(directory, feed)).getFileSystem(
        sc._jsc.hadoopConfiguration()
    )
    input_files = (
        spark.read.schema(feed.ddl).parquet(feed_path(directory, feed)).inputFiles()
    )
    statuses = (fs.getFileStatus(path_cls(uri_cls(file))) for file in input_files)
    return {
        status.getPath().toString(): f"{status.getLen()}:{status.getModificationTime()}"
        for status in statuses
    }


def filter_single_quarter_statements(income_df: DataFrame) -> DataFrame:
    """Drop the year-to-date and parent-only rows of the ``income`` feed."""
    return income_df.where(F.col("report_type") == SINGLE_QUARTER)
