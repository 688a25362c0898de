"""Estimate the probability that a company will miss its own profit guidance."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike, to_day
from quartermark.functions.ratios import clamp
from quartermark.operators.asof import History, asof_join
from quartermark.operators.keyed import union_by_name
from quartermark.operators.lineage import checkpoint
from quartermark.plans.filings import compute_guidance_outcomes
from quartermark.sources.market import MarketData, Source, open_market

# Smooth each company's history with this many pseudo-periods at this miss rate and zero surprise.
_PRIOR_PERIODS = 2
_PRIOR_MISS_RATE = 0.25


def guidance_miss_model(
    spark: SparkSession, source: Source, *, score_from: DateLike = defaults.SCORE_FROM
) -> DataFrame:
    """Score guidance issued on or after ``score_from`` with a model trained on earlier filings.

    The model is a logistic regression on the width of the guidance range and the company's track
    record as of the guidance date.
    """
    score_from = to_day(score_from)
    market = open_market(spark, source)
    past_outcomes = compute_guidance_outcomes(
        market.through(score_from - timedelta(days=1))
    )
    in_scoring_period = F.col("forecast_date") >= score_from
    outcomes = union_by_name(
        [past_outcomes, compute_guidance_outcomes(market).where(in_scoring_period)]
    )
    examples = checkpoint(_build_examples(outcomes, market))
    training_df = examples.where(~in_scoring_period)
    scoring_df = examples.where(in_scoring_period)

    num_examples, num_misses = training_df.agg(
        F.count("*"), F.count_if("missed")
    ).first()
    if 0 < num_misses < num_examples:
        labelled = training_df.withColumn("label", F.col("missed").cast("double"))
        scoring_df = (
            LogisticRegression(regParam=1e-3).fit(labelled).transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit(
            (num_misses + _PRIOR_PERIODS * _PRIOR_MISS_RATE)
            / (num_examples + _PRIOR_PERIODS)
        )
    return scoring_df.select(
        "ts_code",
        "period",
        "forecast_date",
        "missed",
        probability.alias("miss_probability"),
    )


def _build_examples(outcomes: DataFrame, market: MarketData) -> DataFrame:
    low = F.col("guidance_low")
    high = F.col("guidance_high")
    outcomes = outcomes.select(
        "ts_code",
        "period",
        "forecast_date",
        (F.col("outcome") == "below").alias("missed"),
        F.sqrt(F.try_divide(high - low, F.abs(high) + F.abs(low))).alias("width"),
    )
    feature_defaults = {
        "width": 0.0,
        "miss_rate": _PRIOR_MISS_RATE,
        "mean_surprise": 0.0,
    }
    enriched = asof_join(outcomes, _guidance_history(market), "forecast_date").fillna(
        feature_defaults
    )
    return enriched.withColumn("features", array_to_vector(F.array(*feature_defaults)))


def _guidance_history(market: MarketData) -> History:
    """Build each company's guidance track record from first-reported figures to avoid look-ahead."""
    cumulative_window = Window.partitionBy("ts_code").orderBy("known_on")
    smoothed_count = F.count("*").over(cumulative_window) + _PRIOR_PERIODS
    num_misses = F.sum((F.col("outcome") == "below").cast("int")).over(
        cumulative_window
    )
    surprise_sum = F.sum(clamp(F.col("surprise"), -0.5, 0.5)).over(cumulative_window)
    track_record = compute_guidance_outcomes(market, as_first_reported=True).select(
        "ts_code",
        "known_on",
        ((num_misses + _PRIOR_PERIODS * _PRIOR_MISS_RATE) / smoothed_count).alias(
            "miss_rate"
        ),
        (surprise_sum / smoothed_count).alias("mean_surprise"),
    )
    return History(track_record, "known_on")
