"""Tests for warehouse state after batch jobs are rerun, interrupted and resumed."""

from datetime import date

import pytest

from quartermark import MarketData
from quartermark.analytics.quality import reconcile_period_income
from quartermark.jobs import earnings
from quartermark.jobs.earnings import PERIOD_INCOME_CHANGES, ForecastConflictError
from quartermark.jobs.progress import Progress, StaleDayError
from quartermark.plans.earnings import build_period_income
from quartermark.plans.report import build_report, get_report_days
from quartermark.sources.market import FILING_FEEDS
from quartermark.sources.schemas import PERIOD_INCOME
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.markets import BASE_FEEDS, generate_adversarial_feeds, make_market

WEEK = {"start": date(2020, 8, 24), "end": date(2020, 8, 30)}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def applied_through(warehouse):
    return str(Progress.of(warehouse.table(PERIOD_INCOME)).applied_through)


def build_full_week_report(spark, folder):
    market = MarketData.from_folder(spark, folder)
    return build_report(
        market, build_period_income(market), get_report_days(market, **WEEK)
    )


def test_update_is_idempotent_and_ignores_stale_day(spark, hostile, warehouse):
    expected = run_reference_query(earnings.update_period_income, hostile)
    for day in ["20200828", "20200828", "20200331"]:
        table = earnings.update_period_income(spark, hostile, warehouse, day=day)
        assert_same_rows(table, expected)
    assert applied_through(warehouse) == "2020-08-28"


def test_individual_steps_match_full_update(spark, hostile, warehouse):
    for step in (
        earnings.apply_forecasts,
        earnings.apply_flash_reports,
        earnings.apply_statements,
    ):
        step(spark, hostile, warehouse, day="20200828")
    expected = run_reference_query(earnings.update_period_income, hostile)
    assert_same_rows(warehouse.table(PERIOD_INCOME).read(), expected)


def test_revised_forecast_follows_conflict_policy(spark, warehouse, caplog):
    market = make_market(
        spark,
        dailybasic=[("A", "20200102", 1.0)],
        forecast=[
            ("A", "20200401", "20200331", 1.0, 2.0),
            ("A", "20200402", "20200331", 3.0, 4.0),
        ],
    )

    def apply_and_get_bounds(day, on_conflict):
        earnings.apply_forecasts(
            spark, market, warehouse, day=day, on_conflict=on_conflict
        )
        return collect_sorted_rows(
            warehouse.table(PERIOD_INCOME).read(), "income_l", "income_u"
        )

    def get_table_versions():
        return [
            warehouse.table(spec).version
            for spec in (PERIOD_INCOME, PERIOD_INCOME_CHANGES)
        ]

    assert apply_and_get_bounds("20200401", "error") == [(1, 2)]
    versions_before = get_table_versions()
    with pytest.raises(ForecastConflictError, match="A already has 2020-03-31"):
        apply_and_get_bounds("20200402", "error")
    assert get_table_versions() == versions_before

    assert apply_and_get_bounds("20200402", "skip") == [(1, 2)]
    assert collect_sorted_rows(
        warehouse.table(PERIOD_INCOME_CHANGES).read(), "action"
    ) == [("skipped",)]
    assert "Skipped 1 forecasts" in caplog.text
    assert apply_and_get_bounds("20200402", "replace") == [(3, 4)]


def test_incremental_catch_up_matches_single_run(spark, hostile, warehouse):
    earnings.catch_up_updates(
        spark, hostile, warehouse, after="20200331", through="20200720"
    )
    assert applied_through(warehouse) == "2020-07-20"
    earnings.update_period_income(spark, hostile, warehouse, day="20200828")
    table = earnings.catch_up_updates(spark, hostile, warehouse)
    assert_same_rows(table, run_reference_query(earnings.catch_up_updates, hostile))

    version = warehouse.table(PERIOD_INCOME).version
    earnings.catch_up_updates(spark, hostile, warehouse)
    assert warehouse.table(PERIOD_INCOME).version == version


def test_rebuild_removes_drift_from_incremental_updates(spark, hostile, warehouse):
    earnings.catch_up_updates(spark, hostile, warehouse, after="20200331")
    drift = reconcile_period_income(spark, hostile, warehouse)
    assert_same_rows(drift, run_reference_query(reconcile_period_income, hostile))
    earnings.rebuild_period_income(spark, hostile, warehouse)
    assert reconcile_period_income(spark, hostile, warehouse).isEmpty()


def test_catch_up_raises_without_last_applied_day(spark, empty, warehouse):
    with pytest.raises(ValueError, match="no last applied day"):
        earnings.catch_up_updates(spark, empty, warehouse)


def test_updates_resume_from_latest_announcement_in_rebuild(spark, hostile, warehouse):
    market_at_cutoff = MarketData.from_folder(spark, hostile).through(date(2020, 3, 31))
    earnings.rebuild_period_income(spark, market_at_cutoff, warehouse)
    assert applied_through(warehouse) == "2020-03-31"
    table = earnings.update_period_income(spark, hostile, warehouse, day="20211231")
    assert_same_rows(table, run_reference_query(earnings.catch_up_updates, hostile))


@pytest.mark.parametrize("feed", FILING_FEEDS)
def test_late_arriving_filings_are_applied(spark, hostile, warehouse, feed):
    feeds = generate_adversarial_feeds(seed=1)
    incomplete_market = make_market(spark, **feeds | {feed: feeds[feed][::2]})
    earnings.catch_up_updates(spark, incomplete_market, warehouse, after="20200331")
    table = earnings.catch_up_updates(spark, hostile, warehouse)
    assert_same_rows(table, run_reference_query(earnings.catch_up_updates, hostile))


def test_individual_step_rejects_stale_day(spark, warehouse):
    market = make_market(spark, **BASE_FEEDS)
    earnings.update_period_income(spark, market, warehouse)
    version = warehouse.table(PERIOD_INCOME).version
    with pytest.raises(StaleDayError, match="as of 2020-08-03"):
        earnings.apply_statements(spark, market, warehouse, day="20200725")
    assert warehouse.table(PERIOD_INCOME).version == version
