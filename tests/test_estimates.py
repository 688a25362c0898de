"""Tests that approximate queries stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from quartermark.analytics.backtests import point_in_time_valuations
from quartermark.analytics.ownership import (
    approx_dealing_breadth,
    approx_dealing_size_quantiles,
)
from quartermark.analytics.sectors import approx_sector_pe_quantiles
from quartermark.definitions import duckdb_sql
from tests.compare import run_sql
from tests.markets import make_market


def assert_quantiles(values, estimates, error):
    values = np.array(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_dealing_size_quantiles(spark):
    rng = np.random.default_rng(1)
    volumes = {
        ("busy", "IN"): rng.lognormal(8, 2, 60_000).tolist(),
        ("busy", "DE"): rng.choice([100.0, 200.0], 5_000, p=[0.95, 0.05]).tolist(),
        ("quiet", "DE"): [7.0],
    }
    trades = [
        (code, "20200828", direction, v)
        for (code, direction), sizes in volumes.items()
        for v in sizes
    ]
    trades += [("quiet", "20200828", "DE", volume) for volume in (None, 0.0, -5.0)]
    trades += [("quiet", "20200828", "in", 9.0), ("quiet", "20200230", "DE", 9.0)]
    result = approx_dealing_size_quantiles(
        spark, make_market(spark, stk_holdertrade=trades)
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(volumes)
    for row in result:
        sizes = volumes[row[:2]]
        assert (row.dealings, row.max_volume) == (len(sizes), max(sizes))
        assert_quantiles(sizes, dict(zip([0.5, 0.9, 0.99], row[4:])), error=0.002)


@pytest.mark.parametrize("delivery", ["sample", "hostile", "empty"])
def test_sector_pe_quantiles(spark, request, delivery):
    folder = request.getfixturevalue(delivery)
    sql = f"""
        SELECT market_segments_wind, date_trunc('month', trade_date)::DATE, list(curr_pe)
        FROM ({duckdb_sql(point_in_time_valuations)}) LEFT JOIN market_segment USING (ts_code)
        WHERE curr_pe > 0 GROUP BY ALL"""
    groups = [tuple(group.values()) for group in run_sql(folder, sql).to_pylist()]
    pe_ratios = {group[:2]: group[2] for group in groups}
    result = approx_sector_pe_quantiles(spark, folder).collect()
    assert len(result) == len(pe_ratios)
    for row in result:
        assert row.observations == len(pe_ratios[row[:2]])
        assert_quantiles(
            pe_ratios[row[:2]], dict(zip([0.1, 0.5, 0.9], row[3:])), error=0.01
        )


def test_dealing_breadth(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 30_000, 90_000)
    months = rng.choice([0, 1, 5, 11, 12, 13, 30], len(codes))
    trades = [
        (str(c), f"{2018 + m // 12}{1 + m % 12:02d}15", "IN")
        for c, m in zip(codes, months)
    ]
    sector_labels = [(str(code), "Small") for code in range(20)]
    invalid_trades = [("1", "20180115", "XX"), ("1", None, "IN")]
    market = make_market(
        spark, stk_holdertrade=trades + invalid_trades, market_segment=sector_labels
    )

    result = approx_dealing_breadth(spark, market).collect()
    assert len(result) == len(set(zip(codes < 20, months)))
    for row in result:
        age_months = (
            12 * (row.month_start.year - 2018) + row.month_start.month - 1 - months
        )
        history_mask = ((codes < 20) == (row.sector == "Small")) & (age_months >= 0)
        assert row.dealings == (history_mask & (age_months == 0)).sum()
        for estimate, window_months in ((row.securities, 1), (row.securities_12m, 12)):
            exact = len(set(codes[history_mask & (age_months < window_months)]))
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)
