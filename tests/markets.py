"""Synthetic market data feeds for tests. All security codes, names and values are fictitious."""

import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quartermark import MarketData
from quartermark.functions.dates import format_date
from quartermark.sources.schemas import FEEDS, columns

Feeds = Mapping[str, Sequence[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}

# Deliberately corrupted dates.
BAD_DATES = [
    "",
    "00000000",
    "20200230",
    "202008",
    "2020-08-28",
    "20200828 ",
    "+2020828",
]


def make_arrow_table(
    column_types: Mapping[str, str], rows: Sequence[tuple]
) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)


def make_dataframe(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns(ddl), rows))


def make_market(spark: SparkSession, **feeds: Sequence[tuple]) -> MarketData:
    """Build MarketData from the given feed rows. Omitted trailing values default to null."""
    tables = {
        name: make_arrow_table(FEEDS[name].columns, rows)
        for name, rows in feeds.items()
    }
    feed_dfs = {name: spark.createDataFrame(table) for name, table in tables.items()}
    return MarketData.from_frames(spark, feed_dfs)


def write_feeds(source_dir: Path, feeds: Feeds, part: str = "0") -> Path:
    """Write one Parquet part file per given feed, creating any missing feeds as empty datasets."""
    for name, feed in FEEDS.items():
        path = source_dir / f"{name}.parquet"
        if name in feeds or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(feed.columns, feeds.get(name, [])),
                path / f"{part}.parquet",
            )
    return source_dir


def days_between(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def make_weekday_calendar() -> list[tuple]:
    """Return trading calendar rows for 2019 and 2020, open Monday to Friday."""
    days = days_between(date(2019, 1, 1), date(2020, 12, 31))
    return [(format_date(day), int(day.weekday() < 5)) for day in days]


# A dataset small enough to verify by hand. Security A has 100 million shares throughout.
BASE_FEEDS = {
    "basic": [("A", "Alpha", "North"), ("Z", "No data", None)],
    "trade_cal": make_weekday_calendar(),
    "dailybasic": [("A", "20190102", 1e4, 1e4), ("A", "20200731", 1e4, 1e4)],
    "income": [
        ("A", "20190425", "20190331", 2, 1e7),
        ("A", "20190725", "20190630", 2, 2e7),
        ("A", "20190725", "20190630", 1, 3e7),
        ("A", "20191025", "20190930", 2, 3e7),
        ("A", "20200125", "20191231", 2, 4e7),
        ("A", "20200425", "20200331", 2, 1e7),
        ("A", "20200725", "20200630", 2, 2e7),
        ("A", "20200725", "20200630", 2, 2e7),
    ],
    "forecast": [
        ("A", "20190404", "20190331", 5000.0, 6000.0),
        ("A", "20190405", "20190331", 900.0, 1100.0),
        ("A", "20190705", "20190630", 2800.0, 3200.0),
        ("A", "20191005", "20190930", 5500.0, 6500.0),
        ("A", "20200105", "20191231", 9500.0, 10500.0),
        ("A", "20200405", "20200331", 500.0, 1500.0),
    ],
    "daily": [
        ("A", "20200410", 15.0),
        ("A", "20200702", 12.0),
        ("A", "20200717", 10.0),
        ("A", "20200720", 9.0),
        ("A", "20200731", 13.5),
        ("A", "20200803", 99.0),
        ("unlisted", "20200731", 1.0),
    ],
    "finaindicator": [
        ("A", "20200425", 10.0, 1.0, 3.0, 1.0, 1.0, 7.0),
        ("A", "20200725", 50.0, 1.0, 4.0, 1.0, 1.0, None),
    ],
    "stk_holdertrade": [("A", "20200701", "IN", 100.0), ("A", "20200720", "DE", 300.0)],
}


def generate_adversarial_feeds(seed: int) -> dict[str, list[tuple]]:
    """Generate feeds with ties, nulls, zeros, invalid dates, gaps and out-of-order filings.

    The data is skewed: one security code accounts for a third of the rows. Two securities have
    identical prices. The trading calendar has gaps, and prices extend beyond both ends of it.
    """
    rng = random.Random(seed)
    codes = [f"{number:07d}.XA" for number in range(1, 19)]

    def pick(*values):
        return rng.choice(values)

    feeds = {name: [] for name in FEEDS}
    for code in [*codes[:-2], "0000099.XA"]:
        feeds["basic"].append(
            (code, pick("Acme", "", None, 'Å, "b"'), pick("N", "S", "n ", None))
        )
    for code in codes[1:]:
        labels = (
            pick("A", "A", "B", "b", None),
            pick("", None),
            pick("P", "P", "Q", None),
        )
        feeds["market_segment"].append((code, *labels, pick("Main", "Growth", None)))
    for day in days_between(date(2019, 1, 10), date(2020, 10, 20)):
        is_open = int(day.weekday() < 5) if rng.random() > 0.04 else pick(None, 2, 1, 0)
        if rng.random() > 0.02:
            feeds["trade_cal"].append((format_date(day), is_open))
    feeds["trade_cal"] += [(text, 1) for text in BAD_DATES]

    for code in [*codes, "0000002.xa", *[codes[0]] * 9]:
        for name, *values in _generate_security_rows(rng):
            row = [code, *(_maybe_corrupt(rng, value) for value in values)]
            if FEEDS[name].clock == "ann_date" and rng.random() < 0.01:
                row[1] = None
            feeds[name] += [tuple(row)] * pick(1, 1, 1, 1, 2)
    target_code, source_code = codes[2], codes[3]
    feeds["daily"] = [row for row in feeds["daily"] if row[0] != target_code]
    feeds["daily"] += [
        (target_code, *row[1:]) for row in feeds["daily"] if row[0] == source_code
    ]
    feeds["dailybasic"] = [row for row in feeds["dailybasic"] if row[0] != codes[4]]
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds


def _maybe_corrupt(rng: random.Random, value):
    if isinstance(value, date):
        return rng.choice(BAD_DATES) if rng.random() < 0.01 else format_date(value)
    if isinstance(value, float) and rng.random() < 0.04:
        return rng.choice([None, 0.0, -value])
    return value


def _generate_security_rows(rng: random.Random) -> Iterator[tuple]:
    def pick(*values):
        return rng.choice(values)

    listing_date = date(2019, 1, 1) + timedelta(pick(0, 0, 0, 100, 400))
    delisting_date = date(2020, 10, 28) - timedelta(pick(0, 0, 0, 45, 300))
    price = rng.uniform(1, 8)
    shares = 1e4
    volatility = pick(0.0, *[0.03] * 9)
    for day in days_between(listing_date, delisting_date):
        price *= 1 + rng.gauss(0, volatility)
        shares = (
            shares if rng.random() > 0.01 else pick(1e4, 2e4, 3e4, 4e4, 5e4, 6e4, 7e4)
        )
        if rng.random() < (0.9 if day.weekday() < 5 else 0.05):
            for price_offset in pick([0], [0], [0], [0], [0, volatility * 10]):
                yield "daily", day, int(price * 10) / 10 + price_offset
                yield "dailybasic", day, shares, shares * pick(0.5, 0.5, 1.0)
        if rng.random() < 0.05:
            for _ in range(pick(1, 2)):
                yield "pledge_stat", day, pick(0.0, 10.0, 35.5)
                yield "stk_holdernumber", day, pick(None, 0, 100, 150, 2**60)
                ratios = [pick(1.0, 2.0) for _ in range(5)]
                yield "finaindicator", day, pick(-90.0, 20.0, 50.0), *ratios
        for _ in range(pick(0, 0, 0, 0, 0, 0, 1, 4)):
            direction = pick("IN", "IN", "DE", "DE", "in", None)
            yield "stk_holdertrade", day, direction, pick(1.0, 2.0, 50.0)

    quarter_ends = [(3, 31), (6, 30), (9, 30), (12, 31)]
    periods = [date(year, *end) for year in (2018, 2019, 2020) for end in quarter_ends]
    peak_filing_dates = [
        date(2020, 3, 31),
        date(2020, 8, 28),
        date(2020, 8, 31),
        date(2020, 10, 28),
    ]
    for period in [*periods, *pick([], [], [date(2019, 5, 31)], [date(2020, 6, 29)])]:

        def pick_announcement_date(*delays):
            return (
                pick(*peak_filing_dates)
                if rng.random() < 0.15
                else period + timedelta(pick(*delays))
            )

        profit_estimate = period.month // 3 * 2_000.0
        for _ in range(pick(0, *[1] * 12, 2, 2, 3)):
            report_type = pick(*[2] * 15, 1, None)
            profit = pick(-1e7, 2e7, 2e7, 3e7, 5e7)
            yield "income", pick_announcement_date(
                -5, 25, 25, 25, 59
            ), period, report_type, profit
        for _ in range(pick(0, 1, 2, 3)):
            yield "forecast", pick_announcement_date(
                -160, 5, 5, 25
            ), period, profit_estimate, profit_estimate + pick(-500, 0, 2_000)
        for _ in range(pick(0, 1, 2)):
            yield "express", pick_announcement_date(
                5, 20, 21, 25, 70
            ), period, profit_estimate * pick(0.5e4, 1e4, 2e4)
