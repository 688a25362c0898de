"""Small test cases with hand-calculated expected values. All securities and data are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from quartermark import STANDARD, ValuationModel
from quartermark.jobs.earnings import apply_forecasts, update_period_income
from quartermark.plans.earnings import build_period_income
from quartermark.plans.report import build_report, get_report_days
from quartermark.plans.updates import replay
from tests.compare import collect_sorted_rows
from tests.markets import BASE_FEEDS, make_market

FRIDAY, Q3 = date(2020, 7, 31), date(2020, 9, 30)


def make_market_with_extra_rows(spark, **extra_rows):
    feed_names = BASE_FEEDS.keys() | extra_rows.keys()
    return make_market(
        spark, **{n: BASE_FEEDS.get(n, []) + extra_rows.get(n, []) for n in feed_names}
    )


def collect_income_values(df):
    return [
        row[1:]
        for row in collect_sorted_rows(df, "period", "income", "income_l", "income_u")
    ]


def collect_friday_report(market, **options):
    report_df = build_report(market, build_period_income(market), [FRIDAY], **options)
    return {row.ts_code: row.asDict() for row in report_df.collect()}


@pytest.mark.parametrize(
    ("cumulative", "q3_band"), [(False, (0.55, 0.65)), (True, (0.25, 0.35))]
)
def test_rebuild_converts_guidance_to_quarterly_bands(spark, cumulative, q3_band):
    income_df = build_period_income(
        make_market_with_extra_rows(spark), replace(STANDARD, cumulative_q3=cumulative)
    )
    assert collect_income_values(income_df) == [
        (0.1, 0.09, 0.11),
        (0.2, 0.18, 0.22),
        (0.3, *q3_band),
        (0.4, 0.35, 0.45),
        (0.1, 0.05, 0.15),
        (0.2, None, None),
    ]


@pytest.mark.parametrize(
    ("asof_shares", "later_counts", "expected"),
    [
        (False, [], [0.1, None, 0.05, 0.05, None]),
        (True, [], [0.1, 0.1, 0.05, 0.05, 0.05]),
        (False, [("20200401", 1e4)], [0.1, 0.1, 0.05, 0.05, 0.1]),
    ],
)
def test_periods_before_between_and_after_share_counts(
    spark, asof_shares, later_counts, expected
):
    periods = ["20190331", "20190630", "20190930", "20191231", "20200331"]
    share_counts = [
        ("20190506", 1e4),
        ("20190628", 1e4),
        ("20190701", 2e4),
        ("20191231", 2e4),
    ]
    market = make_market(
        spark,
        income=[("B", "20200501", period, 2, 1e7) for period in periods],
        dailybasic=[("B", *count) for count in share_counts + later_counts],
    )
    income_df = build_period_income(market, replace(STANDARD, asof_shares=asof_shares))
    income_by_period = dict(collect_sorted_rows(income_df, "period", "income"))
    assert len(income_by_period) == len(periods) - expected.count(None)
    assert [
        income_by_period.get(date.fromisoformat(period)) for period in periods
    ] == expected


def test_report_computes_security_valuation(spark):
    report = collect_friday_report(make_market_with_extra_rows(spark))
    expected = {
        **{"sum_pre_quarter": 1.0, "eps_l": 0.95, "eps_u": 1.05},
        **{"price": 13.5, "ci_market_value": 13.5, "pe_fix": 27},
        **{"grossprofit_margin": 0.5, "cust_parm_1": 0.2, "co": 1.2, "co_pe": 32.4},
        **{"curr_pe": 13.5, "curr_pe_l": 14.210526, "curr_pe_u": 12.857143},
        **{
            "val_m": 32.4,
            "val_l": 30.78,
            "val_u": 34.02,
            "pd": 1.4,
            "pd_l": 1.28,
            "pd_u": 1.52,
        },
        **{"pd_10": 0.35, "pd_20": None, "pd_80": -0.1},
        **{
            "dps": 4,
            "goodwill": None,
            "trade_ann_date": date(2020, 7, 20),
            "trade_num": -300,
        },
    }
    assert {name: report["A"][name] for name in expected} == approx(expected)
    assert report.keys() == {"A", "Z"}
    non_null_columns = [
        name for name, value in report["Z"].items() if value is not None
    ]
    assert non_null_columns == ["report_date", "ts_code", "name"]


def test_report_uses_custom_valuation_model(spark):
    model = ValuationModel(base_pe=20, decay=0.5, margin_pivot=0.5, band_rank=0)
    row = collect_friday_report(make_market_with_extra_rows(spark), model=model)["A"]
    assert (row["pe_fix"], row["val_m"], row["eps_l"]) == approx((10, 10, None))


def test_zero_price_returns_nulls_without_raising(spark):
    market = make_market(spark, **BASE_FEEDS | {"daily": [("A", "20200731", 0.0)]})
    row = collect_friday_report(market)["A"]
    assert (row["ci_market_value"], row["curr_pe"], row["pe_fix"], row["pd"]) == (
        0,
        0,
        None,
        None,
    )


def test_weekend_forward_fills_friday_price_and_uses_monday_lookback(spark):
    market = make_market_with_extra_rows(spark)
    report_df = build_report(
        market, build_period_income(market), get_report_days(market, FRIDAY)
    )
    rows = collect_sorted_rows(
        report_df.where("ts_code = 'A'"), "report_date", "price", "pd_10"
    )
    assert [row[1:] for row in rows] == [
        (13.5, 0.35),
        (13.5, 0.5),
        (13.5, 0.5),
        (99, 10),
    ]
    assert get_report_days(market, FRIDAY, open_only=True) == [FRIDAY, date(2020, 8, 3)]


@pytest.mark.parametrize(
    ("per_share", "incomes"), [(False, [2e7, 0.31, 3.2e7]), (True, [0.2, 0.31, 0.32])]
)
def test_update_applies_forecast_flash_report_and_statement(
    spark, warehouse, per_share, incomes
):
    market = make_market_with_extra_rows(
        spark,
        forecast=[("A", "20201009", "20200930", 2500.0, 3500.0)],
        express=[("A", "20201020", "20200930", 3.1e7)],
        income=[("A", "20201028", "20200930", 2, 3.2e7)],
    )
    rules = replace(STANDARD, per_share_income=per_share)
    for day, expected_income in zip(["20201009", "20201020", "20201028"], incomes):
        income_df = update_period_income(spark, market, warehouse, day=day, rules=rules)
        assert collect_income_values(income_df)[6:] == [(expected_income, 0.25, 0.35)]


@pytest.mark.parametrize(
    ("own_band", "band"), [(False, (0.5, 0.6)), (True, (0.25, 0.35))]
)
def test_statement_copies_band_from_latest_or_own_period(spark, own_band, band):
    market = make_market_with_extra_rows(
        spark,
        forecast=[
            ("A", "20201028", "20200930", 2500.0, 3500.0),
            ("A", "20201028", "20201231", 11000.0, 12000.0),
        ],
        income=[("A", "20201028", "20200930", 2, 3e7)],
    )
    changes_df = replay(market, rules=replace(STANDARD, own_period_band=own_band))
    assert collect_income_values(
        changes_df.where(f"period = '{Q3}' AND action = 'replaced'")
    ) == [(3e7, *band)]


def test_rebuild_and_update_handle_missing_first_quarter_differently(spark):
    market = make_market(
        spark,
        dailybasic=[("C", "20190102", 1e4), ("C", "20201231", 1e4)],
        income=[
            ("C", "20190425", "20190331", 2, 5e6),
            ("C", "20200725", "20200630", 2, 2e7),
        ],
        forecast=[("C", "20200705", "20200630", 3000.0)],
    )
    assert collect_income_values(build_period_income(market))[-1] == (0.2, 0.3, None)
    assert collect_income_values(apply_forecasts(spark, market, day="20200705")) == [
        (5e6, 0.25, None)
    ]
    same_year_df = replay(market, rules=replace(STANDARD, same_year_quarters=True))
    assert collect_income_values(same_year_df.where("ann_date = '2020-07-05'")) == [
        (5e6, None, None)
    ]
