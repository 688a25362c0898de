"""Analytics tests with hand-calculated expected values. All securities and data are synthetic."""

from datetime import date

import pytest
from pytest import approx
from quartermark.analytics import backtests, diagnostics, earnings
from quartermark.analytics.attribution import upside_attribution
from quartermark.analytics.ownership import monthly_dealing_values
from quartermark.analytics.sectors import sector_valuation_rollup
from tests.compare import collect_sorted_rows
from tests.markets import BASE_FEEDS, make_market, make_weekday_calendar

QUARTERS_OF_2019 = ("20190331", "20190630", "20190930", "20191231")
JANUARY = "20200131"
FEBRUARY = "20200228"
MARCH = "20200331"


def make_market_with_eps(spark, eps, **extra_rows):
    """Build a market from annual EPS per security, each with 1e8 shares and a neutral margin.

    At a price of 9, the model's P/E multiple is 30.
    """
    feeds = {
        "basic": [(code,) for code in eps],
        "trade_cal": make_weekday_calendar(),
        "dailybasic": [
            (code, day, 1e4, 1e4) for code in eps for day in ("20190102", JANUARY)
        ],
        "finaindicator": [(code, "20190102", 30.0) for code in eps],
        "income": [
            (code, "20200120", quarter_end, 2, annual_eps * 1e8 / 4)
            for code, annual_eps in eps.items()
            for quarter_end in QUARTERS_OF_2019
        ],
    }
    return make_market(
        spark,
        **{n: feeds.get(n, []) + extra_rows.get(n, []) for n in feeds | extra_rows},
    )


def approx_rows(*rows):
    return [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_restatement_changes_trailing_eps_only_from_announcement_date(spark):
    restated = [("A", "20200601", "20190930", 2, 0.0)]
    market = make_market(
        spark, **BASE_FEEDS | {"income": BASE_FEEDS["income"] + restated}
    )
    eps_df = earnings.point_in_time_eps(spark, market)
    assert collect_sorted_rows(eps_df, "valid_from", "valid_to", "trailing_eps")[
        2:
    ] == approx_rows(
        (date(2019, 10, 25), date(2020, 1, 24), None),
        (date(2020, 1, 25), date(2020, 4, 24), 1.0),
        (date(2020, 4, 25), date(2020, 5, 31), 1.0),
        (date(2020, 6, 1), date(2020, 7, 24), 0.7),
        (date(2020, 7, 25), None, 0.7),
    )


def test_income_versions_track_forecast_flash_report_and_statement(spark):
    market = make_market(
        spark,
        dailybasic=[("A", "20200102", 1.0)],
        forecast=[
            ("A", "20200401", MARCH, 1.0, 2.0),
            ("A", "20200402", MARCH, 8.0, 9.0),
        ],
        express=[("A", "20200410", MARCH, 15_000.0), ("A", "20200420", MARCH, 1.0)],
        income=[("A", "20200420", MARCH, 2, 16_000.0)],
    )
    versions_df = earnings.period_income_versions(spark, market)
    assert collect_sorted_rows(
        versions_df, "valid_from", "valid_to", "source", "income", "income_u"
    ) == [
        (date(2020, 4, 1), date(2020, 4, 9), "forecast", None, 2),
        (date(2020, 4, 10), date(2020, 4, 19), "express", 1.5, 2),
        (date(2020, 4, 20), None, "statement", 16_000, 2),
    ]


def test_quintile_backtest_ranks_by_upside_and_exits_suspended_security_at_last_price(
    spark,
):
    eps = {"A": 0.15, "B": 0.27, "C": 0.45, "D": 0.6, "E": 0.9}
    exit_prices = [("A", FEBRUARY, 4.5), ("B", FEBRUARY, 9.9), ("C", "20200210", 18.0)]
    exit_prices += [("E", FEBRUARY, 0.0)]
    market = make_market_with_eps(
        spark, eps, daily=[(code, JANUARY, 9.0) for code in eps] + exit_prices
    )
    result_df = backtests.upside_quintile_backtest(spark, market)
    assert collect_sorted_rows(
        result_df, "quintile", "mean_pd", "mean_return", "growth"
    ) == approx_rows(
        (1, -0.5, -0.5, 0.5),
        (2, -0.1, 0.1, 1.1),
        (3, 0.5, 1.0, 2.0),
        (4, 1.0, 0, 1),
        (5, 2.0, 0, 1),
    )


def test_excess_weight_is_redistributed_until_no_weight_exceeds_cap(spark):
    prices = {"A": 100.0, "B": 20.0, "C": 3.0, "D": 1.0}
    daily = [(code, JANUARY, price) for code, price in prices.items()]
    market = make_market_with_eps(spark, dict.fromkeys(prices, 1.0), daily=daily)
    weights_df = backtests.capped_index_weights(spark, market, cap_multiple=1.6)
    expected = approx_rows(("A", 0.4), ("B", 0.4), ("C", 0.15), ("D", 0.05))
    assert collect_sorted_rows(weights_df, "ts_code", "weight") == expected


def test_trades_are_valued_at_last_positive_close(spark):
    trades = [("20200102", "IN", 5.0), ("20200106", "IN", 1.0), ("20200106", "IN", 1.0)]
    trades += [
        ("20200110", "DE", 2.0),
        ("20200131", "DE", 9.0),
        ("20200110", "in", 99.0),
    ]
    market = make_market(
        spark,
        daily=[
            ("A", "20200103", 10.0),
            ("A", "20200106", 0.0),
            ("A", "20200110", 20.0),
        ],
        stk_holdertrade=[("A", *trade) for trade in trades],
    )
    expected = [("A", date(2020, 1, 1), 5, 1, 20, 220, 180, 25)]
    assert collect_sorted_rows(monthly_dealing_values(spark, market)) == expected


def test_rollup_distinguishes_null_grouping_keys_from_totals(spark):
    market = make_market_with_eps(
        spark,
        {"A": 0.15, "B": 0.45, "C": 0.9, "unpriced": 1.0},
        daily=[(code, JANUARY, 9.0) for code in "ABC"],
        market_segment=[
            ("A", "Tech", None, None, "Main"),
            ("B", "Tech", None, None, "Main"),
        ],
    )
    rollup_df = sector_valuation_rollup(spark, market, start=JANUARY).drop(
        "report_date"
    )
    null_sector_metrics = (2, 1, 9.0, 0.1, 2.0)
    tech_metrics = (2, 1, 18.0, 0.6 / 18, 0.0)
    assert collect_sorted_rows(rollup_df) == approx_rows(
        ("all", None, None, 4, 2, 27.0, 1.5 / 27, 0.5),
        ("board", None, None, *null_sector_metrics),
        ("board", "Tech", "Main", *tech_metrics),
        ("sector", None, None, *null_sector_metrics),
        ("sector", "Tech", None, *tech_metrics),
    )


def test_diagnostics_report_look_ahead_for_valued_securities_and_missing_input_for_unvalued(
    spark,
):
    market = make_market_with_eps(
        spark, {"A": 1.0, "unpriced": 1.0}, daily=[("A", "20200102", 9.0)]
    )
    look_ahead_df = diagnostics.report_look_ahead(
        spark, market, start="20200118", end="20200120"
    )
    assert [row[1:] for row in collect_sorted_rows(look_ahead_df)] == [
        (1, 1, 2),
        (1, 1, 1),
        (1, 0, None),
    ]

    unvalued_df = diagnostics.unvalued_securities(spark, market)
    assert collect_sorted_rows(unvalued_df, "ts_code", "missing_input") == [
        ("unpriced", "price")
    ]


def test_year_to_date_total_is_reconciled_with_sum_of_quarters(spark):
    ytd_totals = [
        ("A", "20200120", "20190630", 1, 5e7),
        ("A", "20200120", "20191231", 1, 8e7),
    ]
    market = make_market_with_eps(spark, {"A": 1.0}, income=ytd_totals)
    mismatches_df = diagnostics.year_to_date_mismatches(spark, market)
    assert collect_sorted_rows(mismatches_df) == [
        ("A", date(2019, 12, 31), 8e7, 1e8, 0.25)
    ]


def test_attribution_splits_interaction_effect_between_changed_inputs(spark):
    market = make_market_with_eps(
        spark,
        {"A": 0.3, "skips a month": 0.3},
        daily=[("A", JANUARY, 9.0), ("A", FEBRUARY, 9.0)]
        + [("skips a month", JANUARY, 9.0), ("skips a month", MARCH, 9.0)],
        finaindicator=[("A", "20200210", 80.0)],
        income=[("A", "20200210", "20191231", 2, 3.75e7)],
    )
    (row,) = collect_sorted_rows(upside_attribution(spark, market))
    assert [row] == approx_rows((date(2020, 2, 28), "A", 0.0, 2.0, 0, 0, 0.75, 1.25))
