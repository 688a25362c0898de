from datetime import date, datetime

import pytest

from quartermark.functions.dates import next_date_on_or_after, to_day, with_parsed_date
from quartermark.functions.fiscal import fiscal_quarter
from tests.compare import collect_sorted_rows
from tests.markets import (
    BAD_DATES,
    days_between,
    make_dataframe,
    make_market,
    make_weekday_calendar,
)

# Deliberately corrupted dates, which a lenient number or date parser would accept.
MALFORMED_DATES = [
    "２０２００８２８",
    " 2020828",
    "2020828\n",
    "20200828\n",
    "2020.828",
    "-2020828",
    "00000101",
]


def parse_dates(spark, date_strings):
    df = make_dataframe(spark, "text string", [(text,) for text in date_strings])
    return dict(with_parsed_date(df, "text", "day").collect())


def test_date_parsing_matches_python_for_all_month_day_combinations(spark):
    def parse_date_or_none(text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    years = ["0001", "0999", "1900", "2000", "2019", "2020", "9999"]
    date_strings = [
        f"{year}{month_day:04d}" for year in years for month_day in [*range(1400), 9999]
    ]
    assert parse_dates(spark, date_strings) == {
        text: parse_date_or_none(text) for text in date_strings
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_parse_to_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert set(parse_dates(spark, [None, *BAD_DATES, *MALFORMED_DATES]).values()) == {
        None
    }


@pytest.mark.parametrize("value", ["20200828", "2020-08-28", datetime(2020, 8, 28, 15)])
def test_to_day_accepts_multiple_formats(value):
    assert to_day(value) == date(2020, 8, 28)


@pytest.mark.parametrize(
    "value", ["20200230", "2020W351", "", None, 20200828, *MALFORMED_DATES]
)
def test_to_day_rejects_invalid_values(value):
    with pytest.raises(ValueError, match="not a day"):
        to_day(value)


@pytest.mark.parametrize("numbers", [[], [5], [3, 4, 9, 20]])
def test_date_rolls_forward_to_next_candidate_date(spark, numbers):
    candidates = [date(2020, 1, number) for number in numbers]
    days = days_between(date(2020, 1, 1), date(2020, 1, 25))
    df = make_dataframe(spark, "day date", [(day,) for day in days])
    expected = [
        (
            day,
            min(
                (candidate for candidate in candidates if candidate >= day), default=day
            ),
        )
        for day in days
    ]
    assert (
        collect_sorted_rows(
            df.withColumn("next", next_date_on_or_after("day", candidates))
        )
        == expected
    )


def test_fiscal_quarter_is_null_except_on_quarter_ends(spark):
    days = [date(2020, 3, 30), date(2020, 3, 31), date(2020, 5, 31), date(2020, 12, 31)]
    df = make_dataframe(spark, "day date", [(day,) for day in days])
    quarters = collect_sorted_rows(df.withColumn("quarter", fiscal_quarter("day")))
    assert quarters == list(zip(days, [None, 1, None, 4]))


def test_non_trading_day_has_same_lookback_as_next_trading_day(spark):
    calendar = make_market(spark, trade_cal=make_weekday_calendar()).calendar
    friday = date(2020, 7, 31)
    saturday = date(2020, 8, 1)
    monday = date(2020, 8, 3)
    assert calendar.lookback_days([friday], [10]) == [date(2020, 7, 17)]
    assert calendar.lookback_days([saturday, monday], [10]) == [date(2020, 7, 20)]
    assert calendar.lookback_days([date(2019, 1, 14)], [10]) == []


def test_dates_outside_calendar_are_assigned_a_session(spark):
    calendar = make_market(spark, trade_cal=[("20200102", 1), ("20200106", 1)]).calendar
    dates_df = make_dataframe(
        spark, "day date", [(date(2020, 1, number),) for number in (1, 2, 4, 6, 9)]
    )
    sessions = [
        row[1:] for row in collect_sorted_rows(calendar.with_session(dates_df, "day"))
    ]
    assert sessions == [(0, False), (0, True), (1, False), (1, True), (2, False)]
