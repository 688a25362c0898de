"""Tests for fitted models using dense solutions, optimality conditions and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quartermark import MarketData
from quartermark.analytics.backtests import point_in_time_valuations
from quartermark.analytics.guidance import forecast_accuracy
from quartermark.definitions import duckdb_sql
from quartermark.jobs.earnings import rebuild_period_income_corrected
from quartermark.models.curves import neutralized_upside, robust_sector_pe_curves
from quartermark.models.guidance_miss import guidance_miss_model
from quartermark.models.next_quarter import next_quarter_eps_model
from quartermark.models.styles import valuation_clusters
from quartermark.models.walk_forward import (
    build_signal_table,
    walk_forward_return_model,
)
from quartermark.operators.regression import (
    ConvergenceError,
    fit_huber_regression,
    with_additive_fit,
)
from quartermark.sources.market import feed_path
from quartermark.sources.schemas import FEEDS
from tests.compare import assert_same_rows, run_sql
from tests.markets import BASE_FEEDS, make_dataframe, make_market, make_weekday_calendar

LABELLED_VALUATIONS_SQL = f"""(
    SELECT v.*, market_segments_wind AS sector, area
    FROM ({duckdb_sql(point_in_time_valuations)}) v
    JOIN basic USING (ts_code) LEFT JOIN market_segment USING (ts_code))"""


def make_market_with_modified_profits(spark, folder, condition):
    frames = {
        name: spark.read.parquet(feed_path(folder, feed))
        for name, feed in FEEDS.items()
    }
    modified_profit = F.expr(f"IF({condition}, -3, 1) * n_income_attr_p")
    frames["income"] = frames["income"].withColumn("n_income_attr_p", modified_profit)
    return MarketData.from_frames(spark, frames)


def assert_minimizes_huber_loss(x, y, intercept, slope, mean_loss):
    """Assert a zero gradient, which implies a global minimum because the loss is convex."""
    residual = y - intercept - slope * x
    clipped = np.clip(residual, -0.5, 0.5)
    assert (clipped.mean(), (clipped * x).mean()) == pytest.approx((0, 0), abs=1e-8)
    assert mean_loss == pytest.approx((clipped * (residual - clipped / 2)).mean())


def assert_additive_fit(pdf, factor_cols, value_col, fitted_col):
    design = pd.get_dummies(pdf[factor_cols].map(repr)).to_numpy(float)
    effects = np.linalg.lstsq(design, pdf[value_col], rcond=1e-10)[0]
    assert pdf[fitted_col].to_numpy() == pytest.approx(design @ effects, abs=1e-9)


def test_huber_regression_handles_edge_case_groups(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=200)
    groups = {
        "exact": (x, 2 + 3 * x),
        None: (x, 1 - x + rng.standard_cauchy(200)),
        "hardly any inliers": (x, 100 * rng.normal(size=200)),
        "two clusters": (np.sign(x), np.where(np.arange(200) % 100 < 49, 10.0, -10.0)),
        "far and narrow": (50 + x / 1000, x + rng.normal(size=200)),
        "one x": (np.ones(200), x),
        "too few": (x[:9], x[:9]),
    }
    points = [
        (key, *point) for key, (xs, ys) in groups.items() for point in zip(xs, ys)
    ]
    df = make_dataframe(spark, "key string, x double, y double", points)
    fits = fit_huber_regression(df, ["key"], delta=0.5, min_points=10).collect()
    assert {fit.key for fit in fits} == groups.keys() - {"one x", "too few"}
    for fit in fits:
        assert_minimizes_huber_loss(
            *groups[fit.key], fit.intercept, fit.slope, fit.loss / 200
        )
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        fit_huber_regression(df, ["key"], delta=0.5, min_points=10, max_passes=1)


@pytest.mark.parametrize("delivery", ["sample", "hostile"])
def test_robust_sector_curves_are_optimal(spark, request, delivery):
    folder = request.getfixturevalue(delivery)
    sql = f"""
        SELECT sector, list([ln(ci_market_value / 9) / ln(1.5), ln(curr_pe / co)]) AS points
        FROM {LABELLED_VALUATIONS_SQL} WHERE curr_pe > 0 AND co > 0 AND ci_market_value > 0
        GROUP BY sector HAVING count(*) >= 100 AND count(DISTINCT ci_market_value) > 1"""
    sector_points = {
        row["sector"]: np.array(row["points"])
        for row in run_sql(folder, sql).to_pylist()
    }
    curves = robust_sector_pe_curves(spark, folder).collect()
    assert len(curves) == len(sector_points) > 0
    for curve in curves:
        assert curve.observations == len(sector_points[curve.sector])
        coefficients = np.log([curve.base_pe, curve.decay])
        assert_minimizes_huber_loss(
            *sector_points[curve.sector].T, *coefficients, curve.mean_loss
        )


def test_additive_fit_with_disconnected_and_null_levels(spark):
    cells = [("a", "x", 1), ("a", "y", 2), ("b", "x", 7), ("b", "y", 3), ("b", "y", 4)]
    cells += [(None, None, 50), (None, "", 60), ("c", "z", -9)]
    data = [(1, *cell) for cell in cells] + [(2, None, None, 5)]
    data = make_dataframe(
        spark, "key int, left string, right string, value double", data
    )
    result = with_additive_fit(
        data, ["key"], ("left", "right"), "value", "fit"
    ).toPandas()
    assert len(result) == 9
    for _, group in result.groupby("key"):
        assert_additive_fit(group, ["left", "right"], "value", "fit")


@pytest.mark.parametrize("delivery", ["sample", "hostile"])
def test_neutralized_upside_matches_least_squares_fit(spark, request, delivery):
    folder = request.getfixturevalue(delivery)
    month_ends = MarketData.from_folder(spark, folder).calendar.month_ends()
    sql = f"""
        SELECT trade_date AS rebalance_date, ts_code, sector, area, pd FROM {LABELLED_VALUATIONS_SQL}
        WHERE pd IS NOT NULL AND trade_date IN {tuple(map(str, month_ends))}"""
    result = neutralized_upside(spark, folder).toArrow()
    assert_same_rows(result.drop_columns("expected_pd"), run_sql(folder, sql))
    for _, group in result.to_pandas().groupby("rebalance_date"):
        assert_additive_fit(group, ["sector", "area"], "pd", "expected_pd")


def test_next_quarter_model_outperforms_naive_baseline(spark, sample):
    sql = f"""
        WITH known AS (FROM ({duckdb_sql(rebuild_period_income_corrected)}) WHERE income NOT NULL)
        SELECT q.ts_code, q.period, p.income AS previous_eps, q.income AS actual_eps
        FROM known q JOIN known p
            ON p.ts_code = q.ts_code AND p.period = last_day(q.period - INTERVAL 3 MONTH)
        WHERE year(q.period) >= 2020 AND month(q.period) % 3 = 0 AND day(q.period + 1) = 1"""
    result = next_quarter_eps_model(spark, sample)
    assert_same_rows(result.drop("predicted_eps"), run_sql(sample, sql))
    pdf = result.toPandas()
    assert np.isfinite(pdf.predicted_eps).all()
    mae = (pdf.predicted_eps - pdf.actual_eps).abs().mean()
    assert mae <= 0.9 * (pdf.previous_eps - pdf.actual_eps).abs().mean()

    modified_market = make_market_with_modified_profits(
        spark, sample, "end_date >= '20200630'"
    )
    before, after = (
        predictions.where("period <= '2020-06-30'").drop("actual_eps")
        for predictions in (result, next_quarter_eps_model(spark, modified_market))
    )
    assert_same_rows(after, before)


def test_next_quarter_model_falls_back_to_previous_eps_without_training_data(spark):
    result = next_quarter_eps_model(
        spark, make_market(spark, **BASE_FEEDS), score_from="20190101"
    )
    assert [row.predicted_eps - row.previous_eps for row in result.collect()] == [0] * 5


@pytest.mark.parametrize("score_from", ["20190701", "20191001"])
def test_next_quarter_model_handles_one_or_two_training_examples(spark, score_from):
    result = next_quarter_eps_model(
        spark, make_market(spark, **BASE_FEEDS), score_from=score_from
    )
    assert np.isfinite(result.toPandas().predicted_eps).all()


def test_guidance_miss_model_meets_auc_and_calibration_thresholds(spark, sample):
    sql = f"""
        SELECT ts_code, period, forecast_date, outcome = 'below' AS missed
        FROM ({duckdb_sql(forecast_accuracy)}) WHERE year(forecast_date) >= 2020"""
    result = guidance_miss_model(spark, sample)
    assert_same_rows(result.drop("miss_probability"), run_sql(sample, sql))
    pdf = result.toPandas()
    positive_scores, negative_scores = (
        pdf.miss_probability[pdf.missed == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2
    assert roc_auc >= 0.65
    assert pdf.miss_probability.between(0, 1).all()
    assert pdf.miss_probability.mean() == pytest.approx(pdf.missed.mean(), abs=0.1)

    modified_market = make_market_with_modified_profits(
        spark, sample, "ann_date > '20200415'"
    )
    before, after = (
        predictions.where("forecast_date <= '2020-04-15'").drop("missed")
        for predictions in (result, guidance_miss_model(spark, modified_market))
    )
    assert_same_rows(after, before)


def test_guidance_miss_model_without_positive_training_examples(spark):
    rows = guidance_miss_model(spark, make_market(spark, **BASE_FEEDS)).collect()
    assert [row.miss_probability for row in rows] == [0.1, 0.1]


def test_valuation_clusters_with_fewer_points_than_clusters(spark):
    feeds = {
        name: [
            (code, *row[1:])
            for row in BASE_FEEDS[name]
            if row[0] == "A"
            for code in "ABC"
        ]
        for name in ("basic", "dailybasic", "income", "finaindicator")
    }
    daily = [("A", "20200828", 5.0), ("B", "20200828", 5.0), ("C", "20200828", 9.0)]
    result = valuation_clusters(spark, make_market(spark, daily=daily, **feeds))
    cluster_ids = {row.ts_code: row.cluster_id for row in result.collect()}
    assert cluster_ids["A"] == cluster_ids["B"] != cluster_ids["C"]


def test_walk_forward_matches_dense_fit_on_prior_months(spark, hostile):
    examples = build_signal_table(MarketData.from_folder(spark, hostile)).toPandas()
    design = np.c_[np.ones(len(examples)), examples.iloc[:, 4:]]
    result = walk_forward_return_model(spark, hostile).toPandas()
    assert len(result) == len(examples)
    (_, first_month), *later_months = result.groupby("rebalance_date")
    assert set(first_month.training_rows) == set(first_month.predicted_return) == {0}
    for month, predictions in later_months:
        train_mask = examples.rebalance_date < month
        test_mask = examples.rebalance_date == month
        norms = np.linalg.norm(design[train_mask], axis=0)
        scaled = design / np.where(norms > 0, norms, 1)
        penalty = np.sqrt(0.1) * np.eye(len(norms))[1:]
        target = np.r_[
            examples.forward_return[train_mask].clip(-0.4, 0.4), np.zeros(len(penalty))
        ]
        weights = np.linalg.lstsq(np.r_[scaled[train_mask], penalty], target)[0]
        expected = dict(zip(examples.ts_code[test_mask], scaled[test_mask] @ weights))
        assert dict(
            zip(predictions.ts_code, predictions.predicted_return)
        ) == pytest.approx(expected)
        ranked = predictions.sort_values(
            ["predicted_return", "ts_code"], ascending=[False, True]
        )
        assert list(ranked.place) == list(range(1, len(predictions) + 1))


def test_walk_forward_learns_synthetic_signal(spark):
    rng = np.random.default_rng(0)
    month_ends = list(
        {day[:6]: day for day, is_open in make_weekday_calendar() if is_open}.values()
    )
    pledge_ratios = {f"S{i}": float(i) for i in range(60)}
    daily = []
    for code, ratio in pledge_ratios.items():
        # Synthetic signal: each percentage point of pledged shares lowers monthly returns by 0.2%.
        prices = np.cumprod(1.06 - ratio / 500 + rng.normal(0, 0.02, len(month_ends)))
        daily += [(code, *quote) for quote in zip(month_ends, prices)]
    market = make_market(
        spark,
        basic=[(code,) for code in pledge_ratios],
        trade_cal=make_weekday_calendar(),
        daily=daily,
        pledge_stat=[
            (code, "20190101", ratio) for code, ratio in pledge_ratios.items()
        ],
    )
    result = (
        walk_forward_return_model(spark, market).where("training_rows > 0").toPandas()
    )
    assert result.predicted_return.corr(result.forward_return) > 0.8


def test_walk_forward_predictions_have_no_look_ahead_bias(spark, sample):
    cutoff = date(2019, 12, 31)
    market = MarketData.from_folder(spark, sample)
    full_history_df, point_in_time_df = (
        walk_forward_return_model(spark, source).drop("forward_return")
        for source in (market, market.through(cutoff))
    )
    assert_same_rows(
        point_in_time_df, full_history_df.where(F.col("rebalance_date") <= cutoff)
    )
