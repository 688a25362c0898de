"""Predict next quarter's earnings per share (EPS) from a security's earlier quarters."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike, to_day
from quartermark.functions.fiscal import INTERIM_QUARTERS, fiscal_quarter
from quartermark.functions.ratios import clamp
from quartermark.operators.lineage import checkpoint
from quartermark.operators.windows import value_at_offset
from quartermark.plans.earnings import with_latest_shares
from quartermark.plans.filings import get_reported_periods
from quartermark.sources.market import MarketData, Source, open_market

# Iteratively reweighted least squares (IRLS) approximates a least absolute deviations fit.
_REWEIGHTING_ITERATIONS = 2


def next_quarter_eps_model(
    spark: SparkSession, source: Source, *, score_from: DateLike = defaults.SCORE_FROM
) -> DataFrame:
    """Predict EPS for each quarter from ``score_from`` on with a model trained on earlier quarters.

    ``previous_eps`` is the naive baseline: the daily update's placeholder repeats the last quarter.
    """
    score_from = to_day(score_from)
    examples = checkpoint(_build_examples(_reported_eps(open_market(spark, source))))
    training_df = examples.where(F.col("period") < score_from)
    scoring_df = examples.where(F.col("period") >= score_from)
    if training_df.where("actual_eps != previous_eps AND scale > 0").isEmpty():
        scoring_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        scoring_df = _fit_robust_regression(training_df).transform(scoring_df)
    predicted_eps = F.col("previous_eps") + F.col("prediction")
    return scoring_df.select(
        "ts_code",
        "period",
        "previous_eps",
        "actual_eps",
        predicted_eps.alias("predicted_eps"),
    )


def _reported_eps(market: MarketData) -> DataFrame:
    """Return each period's latest reported profit divided by period-end shares, as ``income``."""
    profits = get_reported_periods(market).select("ts_code", "period", "profit")
    eps = F.try_divide("profit", "shares").alias("income")
    return with_latest_shares(profits, market).select("ts_code", "period", eps)


def _build_examples(period_eps: DataFrame) -> DataFrame:
    """Build ``features`` from earlier quarters only, dropping rows with no previous-quarter EPS."""
    quarter = F.col("quarter")
    quarters = (
        period_eps.withColumn("quarter", fiscal_quarter("period"))
        .where(quarter.isNotNull() & F.col("income").isNotNull())
        .withColumn("number", 4 * F.year("period") + quarter)
    )

    def lag_eps(num_quarters: int) -> Column:
        return value_at_offset("income", "ts_code", "number", -num_quarters)

    one_year_window = (
        Window.partitionBy("ts_code").orderBy("number").rangeBetween(-4, -1)
    )
    three_year_window = one_year_window.rangeBetween(-12, -1)
    same_quarter_window = (
        Window.partitionBy("ts_code", "quarter").orderBy("number").rangeBetween(-12, -1)
    )
    recent_mean = F.avg("income").over(one_year_window)
    lag_features = {
        "previous_eps": lag_eps(1),
        "half_year_ago": F.coalesce(lag_eps(2), recent_mean),
        "year_ago": F.coalesce(lag_eps(4), recent_mean),
        "recent_mean": recent_mean,
        "recent_median": F.percentile("income", 0.5).over(one_year_window),
        "long_mean": F.avg("income").over(three_year_window),
        "season_mean": F.coalesce(
            F.avg("income").over(same_quarter_window), recent_mean
        ),
        "scale": F.avg(F.abs("income")).over(three_year_window),
    }
    level = F.col("recent_median")
    seasonal_factor = F.coalesce(
        clamp(F.try_divide("season_mean", "long_mean"), 0.3, 2.0), F.lit(1.0)
    )
    seasonal_features = {"own_season": level * seasonal_factor} | {
        f"market_season_{number}": F.when(quarter == number, level).otherwise(0.0)
        for number in INTERIM_QUARTERS
    }
    examples = quarters.withColumns(lag_features).where(
        F.col("previous_eps").isNotNull()
    )
    assembler = VectorAssembler(
        inputCols=[*lag_features, *seasonal_features], outputCol="features"
    )
    examples = assembler.transform(examples.withColumns(seasonal_features))
    actual_eps = F.col("income").alias("actual_eps")
    return examples.select(
        "ts_code", "period", "previous_eps", actual_eps, "scale", "features"
    )


def _fit_robust_regression(training_df: DataFrame) -> LinearRegressionModel:
    """Fit a linear model of quarter-over-quarter EPS change that is robust to one-off items."""
    training_df = training_df.withColumn(
        "label", F.col("actual_eps") - F.col("previous_eps")
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    error_floor = 0.1 * F.col("scale") + 1e-4
    model = regression.fit(training_df.withColumn("weight", 1 / error_floor))
    for _ in range(_REWEIGHTING_ITERATIONS):
        error = F.greatest(F.abs(F.col("label") - F.col("prediction")), error_floor)
        reweighted = model.transform(training_df).withColumn("weight", 1 / error)
        model = regression.fit(reweighted.drop("prediction"))
    return model
