"""Tests for physical plan properties that determine whether queries scale to large inputs."""

import re
from datetime import date

import pytest

from quartermark import MarketData
from quartermark.analytics import backtests, earnings, ownership, sectors, snapshots
from quartermark.analytics.quality import REPORT_FEEDS
from quartermark.operators.asof import build_timeline
from quartermark.plans import histories
from quartermark.plans.earnings import build_period_income
from quartermark.plans.report import build_report
from quartermark.plans.updates import replay
from quartermark.sources.schemas import PERIOD_INCOME


@pytest.fixture
def plan(configure, capsys):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def below(node_pattern, plan_text):
    """Return the child operator name of each plan node matching ``node_pattern``."""
    return re.findall(rf"{node_pattern}.*\n[ :+-]*(?=(\w+))", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        backtests.point_in_time_valuations,
        backtests.valuation_parameter_sweep,
        earnings.period_income_versions,
        ownership.holder_count_changes,
        ownership.returns_after_dealings,
        sectors.sector_index_levels,
        sectors.undervalued_screen,
        snapshots.fair_values,
    ],
)
def test_no_cross_join_single_partition_python_udf_or_unbounded_broadcast(
    spark, sample, plan, query
):
    plan_text = plan(query(spark, sample))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan_text
    )
    assert set(below("BroadcastExchange", plan_text)) <= {"LocalTableScan"}


def test_report_shuffle_and_scan_counts_do_not_grow_with_date_range(
    spark, sample, plan
):
    market = MarketData.from_folder(spark, sample)
    year_days = market.calendar.between(date(2019, 1, 1), date(2019, 12, 31))
    day_plan, year_plan = (
        plan(build_report(market, PERIOD_INCOME.empty(spark), days))
        for days in (year_days[-1:], year_days)
    )
    assert day_plan.count("Exchange") == year_plan.count("Exchange")
    # The security master is scanned twice: first for codes, and only at the end for wide labels.
    scanned_feeds = re.findall(r"/(\w+)\.parquet", year_plan)
    assert sorted(scanned_feeds) == sorted(
        ["basic", "basic", "market_segment", *REPORT_FEEDS]
    )


@pytest.mark.parametrize("build", [build_period_income, replay])
def test_earnings_scan_each_feed_once_with_column_pruning(spark, sample, plan, build):
    plan_text = plan(build(MarketData.from_folder(spark, sample)))
    scanned_feeds = re.findall(r"/(\w+)\.parquet", plan_text)
    assert len(scanned_feeds) == len(set(scanned_feeds))
    assert "float_share" not in plan_text


@pytest.mark.parametrize(
    "query",
    [ownership.net_dealings_rolling],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample, plan, query):
    fragments_above_scans = re.split(
        r"FileScan.*/(?!basic)\w+\.parquet", plan(query(spark, sample))
    )[:-1]
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        assert "partial_" in fragment.rsplit("Exchange hashpartitioning", 1)[1]


@pytest.mark.parametrize(
    "query", [earnings.point_in_time_eps, earnings.period_income_versions]
)
def test_windows_reuse_asof_join_partitioning(spark, sample, plan, query):
    assert (
        len(
            re.findall(
                r"hashpartitioning\(ts_code#\d+, \d+\)", plan(query(spark, sample))
            )
        )
        == 1
    )


def test_cutoff_filter_is_pushed_down_on_string_dates(spark, sample, plan):
    plan_text = plan(snapshots.market_snapshot(spark, sample, day="20200828"))
    assert plan_text.count("LessThanOrEqual(trade_date,20200828)") == 2


def test_screen_applies_window_group_limit_before_shuffle(spark, sample, plan):
    plan_text = plan(sectors.undervalued_screen(spark, sample))
    assert below(r"Exchange hashpartitioning\(sector", plan_text) == [
        "WindowGroupLimit"
    ]


def test_full_price_history_uses_hash_aggregation(spark, sample, plan):
    plan_text = plan(
        build_timeline([histories.prices(MarketData.from_folder(spark, sample))])
    )
    assert "HashAggregate" in plan_text and "SortAggregate" not in plan_text


def test_dealings_are_hash_aggregated_before_any_sort(spark, sample, plan):
    dealings = histories.dealings(MarketData.from_folder(spark, sample))
    plan_text = plan(build_timeline([dealings.read_on([date(2020, 8, 28)])]))
    assert plan_text.index("HashAggregate") > plan_text.rindex("Sort")


def test_point_in_time_valuations_scan_share_counts_once(
    spark, sample, plan, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan_text = plan(backtests.point_in_time_valuations(spark, sample))
    assert plan_text.count("/dailybasic.parquet") == 1


def test_update_runs_windows_only_on_securities_with_new_filings(spark, sample, plan):
    market = MarketData.from_folder(spark, sample)
    plan_text = plan(
        replay(market, build_period_income(market), since=date(2020, 8, 28))
    )
    assert (
        plan_text.index("LeftSemi") > plan_text.index("Window")
        and plan_text.count("LeftSemi") >= 2
    )
