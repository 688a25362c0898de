"""Queries on profit guidance and flash reports: ranges, revisions, accuracy and price impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.fiscal import FEED_UNIT
from quartermark.functions.ratios import growth
from quartermark.operators.keyed import max_row_per_key, union_by_name
from quartermark.operators.ranking import Ranking, median, with_ranks
from quartermark.plans import filings
from quartermark.plans.earnings import STANDARD, EarningsRules, get_latest_filings
from quartermark.plans.filings import PERIOD_KEYS
from quartermark.plans.prices import forward_returns, get_session_prices
from quartermark.sources.market import Source, open_market


def forecast_quarter_bands(
    spark: SparkSession, source: Source, *, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Return each period's latest guidance as a single-quarter profit band, even if unreported."""
    latest_filings = get_latest_filings(open_market(spark, source), rules)
    return latest_filings.where(F.col("forecast").isNotNull()).select(
        *PERIOD_KEYS,
        "forecast.ann_date",
        "income_1",
        "income_2",
        "income_3",
        "profit_l",
        "profit_u",
    )


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each period's final guidance with actual profit, returning outcome and surprise."""
    return filings.compute_guidance_outcomes(open_market(spark, source)).select(
        *PERIOD_KEYS,
        "forecast_date",
        "guidance_low",
        "guidance_high",
        "actual",
        "outcome",
        "surprise",
    )


def forecast_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each guidance revision with the direction and size of the change in its midpoint."""
    midpoint = F.col("middle")
    prev_midpoint = F.col("previous_middle")
    versions = filings.get_guidance_versions(open_market(spark, source)).select(
        *PERIOD_KEYS,
        F.col("forecast_date").alias("ann_date"),
        ((F.col("net_profit_min") + F.col("net_profit_max")) * (FEED_UNIT / 2)).alias(
            "middle"
        ),
    )
    window = Window.partitionBy(*PERIOD_KEYS).orderBy("ann_date")
    revisions = versions.select(
        *PERIOD_KEYS,
        "ann_date",
        F.lag("ann_date").over(window).alias("previous_date"),
        (F.row_number().over(window) - 1).alias("revision"),
        midpoint,
        F.lag(midpoint).over(window).alias("previous_middle"),
    )
    direction = (
        F.when(midpoint > prev_midpoint, "up")
        .when(midpoint < prev_midpoint, "down")
        .otherwise("same")
    )
    return revisions.where(F.col("revision") > 0).withColumns(
        {"direction": direction, "relative_change": growth(midpoint, prev_midpoint)}
    )


def flash_report_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-period error and lead time of flash reports against the initial statements."""
    market = open_market(spark, source)
    flash_reports = (
        market.table("express")
        .groupBy("ts_code", F.col("end_date").alias("period"), "ann_date")
        .agg(F.max("n_income").alias("n_income"))
        .where(F.col("n_income").isNotNull())
    )
    actuals = filings.compute_year_to_date_actuals(market).where(F.col("actual") != 0)
    prior_reports = actuals.join(flash_reports, PERIOD_KEYS).where(
        F.col("ann_date") <= F.col("first_ann_date")
    )
    error = growth(F.col("n_income"), F.col("actual"))
    errors = max_row_per_key(prior_reports, PERIOD_KEYS, by=["ann_date"]).select(
        "period",
        error.alias("error"),
        F.abs(error).alias("abs_error"),
        F.datediff("first_ann_date", "ann_date").alias("lead_days"),
    )
    return (
        with_ranks(errors, ["period"], {"rank": Ranking("abs_error")})
        .groupBy("period")
        .agg(
            F.count("*").alias("securities"),
            F.avg("error").alias("mean_error"),
            median("abs_error", "rank").alias("median_abs_error"),
            F.avg("lead_days").alias("mean_lead_days"),
        )
    )


def announcement_returns(
    spark: SparkSession, source: Source, *, horizons: Sequence[int] = (1, 10, 20)
) -> DataFrame:
    """Compute raw and excess returns after initial statements that miss, meet or beat guidance.

    Returns start at the close of the last trading day before the announcement. The market return
    is the equal-weighted mean over all securities quoted on both the start and end dates.
    """
    market = open_market(spark, source)
    events = market.calendar.with_session(
        filings.compute_guidance_outcomes(market), "first_ann_date"
    )
    events = events.select(
        "ts_code", (F.col("session") - 1).alias("session"), "period", "outcome"
    )

    # Union events and quotes to share one window. Quote rows (null period) give the market return.
    returns = (
        union_by_name([get_session_prices(market), events])
        .withColumn("returns", forward_returns(horizons))
        .select("session", "period", "outcome", F.inline("returns"))
        .where(F.col("gain").isNotNull())
    )
    totals = returns.groupBy("session", "horizon", "period", "outcome").agg(
        F.count("*").alias("members"), F.sum("gain").alias("gain")
    )
    is_market = F.col("period").isNull()
    market_return = F.max(F.when(is_market, F.col("gain") / F.col("members"))).over(
        Window.partitionBy("session", "horizon")
    )
    return (
        totals.withColumn("excess", F.col("gain") - F.col("members") * market_return)
        .where(~is_market)
        .groupBy("period", "outcome", "horizon")
        .agg(
            F.sum("members").alias("event_count"),
            (F.sum("gain") / F.sum("members")).alias("mean_return"),
            (F.sum("excess") / F.sum("members")).alias("mean_excess"),
        )
    )
