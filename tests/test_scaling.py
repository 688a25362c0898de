"""Tests for the sort and shuffle behavior that determines how jobs scale with data volume."""

import random
import re
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quartermark import MarketData
from quartermark.analytics import diagnostics, sectors, snapshots
from quartermark.models.styles import valuation_clusters
from quartermark.operators.asof import History, asof_join, build_timeline
from quartermark.operators.intervals import value_runs
from quartermark.operators.ranking import GROUP_ROWS_SETTING
from quartermark.operators.sizing import TASK_ROWS_SETTING, SlicePlan
from quartermark.plans.report import build_valuation_panel
from quartermark.streaming.quotes import stream_valuations
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.markets import (
    days_between,
    make_dataframe,
    make_weekday_calendar,
    write_feeds,
)

VALUES_SCHEMA = "ts_code string, day date, value double"
LAST_DAY = date(2020, 8, 28)


def day(offset):
    return date(1969, 11, 1) + timedelta(offset)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_feeds_sorted_before_reduction(plan_text):
    """Find large feeds that are sorted before a hash aggregation or bitmap filter reduces them."""
    sorted_feeds, ancestors = set(), []
    for indent, operator in re.findall(r"^([ :+-]*)(.*)", plan_text, re.MULTILINE):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        if node_match := re.search(
            r"\bSort \[|HashAggregate|BroadcastHashJoin \[_word", operator
        ):
            ancestors.append((len(indent), node_match[0]))
        scan_match = re.search(
            r"FileScan parquet \[[^]]*\b(close|total_share|change_vol)#", operator
        )
        if scan_match and ancestors and ancestors[-1][1] == "Sort [":
            sorted_feeds.add(scan_match[1])
    return sorted_feeds


def generate_random_rows(seed, choices):
    """Generate rows with gaps, ties and nulls for codes whose histories end on different days."""
    rng = random.Random(seed)
    return [
        (f"c{code}", day(rng.randrange(20 * code + 5)), rng.choice(choices))
        for code in range(10)
        for _ in range(25 * code + 1)
    ]


@pytest.fixture(scope="module")
def quoted_daily(tmp_path_factory):
    """Write a dataset of 20 securities with six months of daily closing prices and share counts."""
    codes = [f"{i:07d}.XA" for i in range(20)]
    days = [f"{dt:%Y%m%d}" for dt in days_between(date(2020, 3, 1), LAST_DAY)]
    feeds = {
        "basic": [(code,) for code in codes],
        "trade_cal": make_weekday_calendar(),
        "daily": [(code, dt, 1.0 + i) for code in codes for i, dt in enumerate(days)],
        "dailybasic": [(code, dt, 9.0, 5.0) for code in codes for dt in days],
        "stk_holdertrade": [(code, dt, "IN", 3.0) for code in codes for dt in days],
    }
    return write_feeds(tmp_path_factory.mktemp("quoted"), feeds)


@pytest.fixture(scope="module")
def filed_quarterly(tmp_path_factory):
    """Write a dataset of 20 securities, each with ten income statements and one dealing per day."""
    codes = [f"{i:07d}.XA" for i in range(20)]
    days = [f"{dt:%Y%m%d}" for dt in days_between(date(2020, 3, 1), LAST_DAY)]
    quarter_ends = ("0331", "0630", "0930", "1231")
    periods = [f"{year}{end}" for year in (2018, 2019, 2020) for end in quarter_ends][
        :10
    ]
    feeds = {
        "basic": [(code,) for code in codes],
        "market_segment": [(code, "Energy") for code in codes],
        "trade_cal": make_weekday_calendar(),
        "daily": [(code, days[0], 1.0 + i) for i, code in enumerate(codes)],
        "dailybasic": [
            (code, dt, 9.0, 5.0) for code in codes for dt in (days[0], days[-1])
        ],
        "income": [
            (code, "20200815", period, 2, 9e4) for code in codes for period in periods
        ],
        "finaindicator": [(code, days[0], 40.0) for code in codes],
        "pledge_stat": [
            (code, dt, float(i)) for code in codes for i, dt in enumerate(days)
        ],
        "stk_holdertrade": [(code, dt, "IN", 3.0) for code in codes for dt in days],
    }
    return write_feeds(tmp_path_factory.mktemp("filed"), feeds)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame, in call order."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan)
    return plans


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans[path.split("/")[-3]] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_streamed_valuations_are_written_without_extra_shuffle(
    spark, hostile, warehouse, written_plans, configure
):
    configure({TASK_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    result = stream_valuations(spark, hostile, warehouse)
    assert_same_rows(result, run_reference_query(stream_valuations, hostile))
    last_shuffle = re.search(r" Exchange (\w+)", written_plans["daily_valuations"])[1]
    assert last_shuffle == "shufflepartitionidpassthrough"


def test_sliced_asof_join_preserves_results_and_bounds_partition_size(spark, configure):
    configure({TASK_ROWS_SETTING: 400})
    codes = [f"c{i}" for i in range(60)]
    days = [day(offset) for offset in range(50)]
    changes = [
        (code, day(offset), float(offset))
        for i, code in enumerate(codes)
        for offset in (i - 9, i + 19)
    ]
    timeline = build_timeline(
        [History(make_dataframe(spark, VALUES_SCHEMA, changes), "day")]
    ).drop("valid_from")
    history = History(timeline, "day", is_reduced=True)
    lookups_df = make_dataframe(
        spark,
        "ts_code string, asked date",
        [(c, as_of) for c in codes for as_of in days],
    )
    sliced = asof_join(
        lookups_df, history, "asked", slices=SlicePlan(spark, dict.fromkeys(days, 60))
    )
    assert collect_sorted_rows(sliced.drop("slice")) == collect_sorted_rows(
        asof_join(lookups_df, history, "asked")
    )
    assert max(
        collect_sorted_rows(sliced.groupBy(F.spark_partition_id()).count(), "count")
    ) < (600,)


@pytest.mark.parametrize("kind", ["is_daily", "is_steady"])
def test_hash_aggregated_histories_return_latest_values(spark, kind):
    rows = generate_random_rows(1, [None, -1.0, 0.0, 2.0, 2.0, 2.0])
    lookup_days = [day(offset) for offset in (70, 71, 75, 130)]
    history = History(
        make_dataframe(spark, VALUES_SCHEMA, rows), "day", **{kind: True}
    ).read_on(lookup_days)
    lookups = [
        (f"c{code}", as_of)
        for code in range(10)
        for as_of in (*lookup_days, day(131), day(170))
    ]

    def get_latest_value(code, as_of):
        candidates = [
            (dt, value is not None, value)
            for c, dt, value in rows
            if c == code and dt <= as_of
        ]
        return max(candidates)[2]

    result = asof_join(
        make_dataframe(spark, "ts_code string, asked date", lookups), history, "asked"
    )
    assert collect_sorted_rows(result.drop("day")) == [
        (*lookup, get_latest_value(*lookup)) for lookup in lookups
    ]


def test_sector_ranks_avoid_sorting_raw_history_and_size_partitions_by_row_count(
    spark, quoted_daily, checkpointed_plans, configure
):
    configure({TASK_ROWS_SETTING: 80})
    ranks = sectors.sector_relative_ranks(spark, quoted_daily)
    assert not find_feeds_sorted_before_reduction(checkpointed_plans[0])
    assert re.search(
        r"hashpartitioning\(report_date#\d+, 28\)", get_physical_plan(ranks)
    )
    august_days = days_between(date(2020, 8, 1), LAST_DAY)
    panel = build_valuation_panel(
        MarketData.from_folder(spark, quoted_daily), august_days
    )
    assert re.search(r"hashpartitioning\(ts_code#\d+, 7\)", get_physical_plan(panel))


def test_value_runs_are_detected_in_raw_rows_across_date_buckets(spark):
    rows = generate_random_rows(2, [1.0, 3.0, *[2.0] * 40])
    daily_max = {(code, dt): value for code, dt, value in sorted(rows)}
    expected = []
    for (code, value), run in groupby(daily_max, lambda key: (key[0], daily_max[key])):
        days = [dt for _, dt in run]
        expected.append((code, days[0], value, len(days)))
    runs = value_runs(
        make_dataframe(spark, VALUES_SCHEMA, rows), "ts_code", "value", "day"
    )
    assert collect_sorted_rows(runs.drop("valid_to")) == expected


def test_market_snapshot_avoids_sorting_raw_history(spark, quoted_daily):
    snapshot = snapshots.market_snapshot(spark, quoted_daily)
    assert not find_feeds_sorted_before_reduction(get_physical_plan(snapshot))
    assert set(collect_sorted_rows(snapshot, "price_date", "price", "float_share")) == {
        (LAST_DAY, 181.0, 5e4)
    }


def test_fair_values_avoid_sorting_raw_history(spark, quoted_daily):
    assert not find_feeds_sorted_before_reduction(
        get_physical_plan(snapshots.fair_values(spark, quoted_daily))
    )


def test_valuation_clusters_avoid_sorting_raw_history(
    spark, quoted_daily, checkpointed_plans
):
    valuation_clusters(spark, quoted_daily)
    assert not find_feeds_sorted_before_reduction(checkpointed_plans[0])


def test_look_ahead_check_avoids_sorting_raw_history(spark, quoted_daily):
    assert not find_feeds_sorted_before_reduction(
        get_physical_plan(diagnostics.report_look_ahead(spark, quoted_daily))
    )


def test_sector_rollup_avoids_sorting_raw_history(
    spark, quoted_daily, checkpointed_plans
):
    sectors.sector_valuation_rollup(spark, quoted_daily)
    assert not find_feeds_sorted_before_reduction(checkpointed_plans[0])


def test_fair_values_sort_periods_once_after_share_count_join(spark, filed_quarterly):
    result = snapshots.fair_values(spark, filed_quarterly)
    post_join_plan = get_physical_plan(result).split("_interval_key")[0]
    assert (
        len(re.findall(r"\bSort \[ts_code#\d+ [A-Z ]+, period#", post_join_plan)) == 1
    )
    assert collect_sorted_rows(result, "curr_pe") == [
        (price / 4,) for price in range(1, 21)
    ]


def test_valuation_clusters_size_earnings_rebuild_partitions_by_filing_count(
    spark, filed_quarterly, checkpointed_plans, configure
):
    configure({TASK_ROWS_SETTING: 25, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert valuation_clusters(spark, filed_quarterly).count() == 20
    assert (
        len(re.findall(r"hashpartitioning\(ts_code#\d+, 8\)", checkpointed_plans[0]))
        == 2
    )


def test_look_ahead_check_joins_on_period_before_exploding_days(spark, filed_quarterly):
    result = diagnostics.report_look_ahead(
        spark, filed_quarterly, start="20200813", end="20200815"
    )
    post_join_plan, _ = re.split(
        r"Join \[ts_code#\d+, period#", get_physical_plan(result)
    )
    assert "Generate explode" in post_join_plan
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        (20, 20, 2.0),
        (20, 20, 1.0),
        (20, 0, None),
    ]


def test_sector_rollup_ranks_large_days_in_range_partitions_sized_by_row_count(
    spark, filed_quarterly, checkpointed_plans, configure
):
    week = {"start": "20200822", "end": LAST_DAY}
    expected = sectors.sector_valuation_rollup(spark, filed_quarterly, **week)
    configure({TASK_ROWS_SETTING: 20, GROUP_ROWS_SETTING: 6})
    assert_same_rows(
        sectors.sector_valuation_rollup(spark, filed_quarterly, **week), expected
    )
    partition_counts = re.findall(
        r"Exchange rangepartitioning\(.*, (\d+)\)", "".join(checkpointed_plans)
    )
    assert partition_counts == ["7"] * 3
