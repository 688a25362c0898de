"""Queries on reported earnings: version history, share counts, trailing totals and growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.ratios import growth
from quartermark.operators.intervals import day_end_versions
from quartermark.operators.windows import value_at_offset
from quartermark.plans import filings, updates
from quartermark.plans.earnings import (
    STANDARD,
    TRAILING_PERIODS,
    EarningsRules,
    build_period_income,
    trailing_sum,
    with_shares_by_interval,
)
from quartermark.plans.point_in_time import compute_published_earnings
from quartermark.sources.market import Source, open_market


def single_quarter_profits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest profit per security and period, with its quarter and restatement history."""
    periods = filings.get_reported_periods(open_market(spark, source))
    return periods.withColumn(
        "restated", ~F.col("first_profit").eqNullSafe(F.col("profit"))
    )


def shares_at_period_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share count a rebuild assigns to each reported period, or the exclusion reason."""
    market = open_market(spark, source)
    periods = (
        market.statements()
        .select("ts_code", F.col("end_date").alias("period"))
        .distinct()
    )
    return with_shares_by_interval(periods, market)


def trailing_eps_history(
    spark: SparkSession, source: Source, *, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Compute trailing four-period EPS for every period, with two sets of forecast bounds.

    ``eps_l`` and ``eps_u`` substitute the second-latest period's forecast band, as the report does.
    ``newest_eps_l`` and ``newest_eps_u`` substitute the latest period's band.
    """
    window = Window.partitionBy("ts_code").orderBy("period")
    return build_period_income(open_market(spark, source), rules).select(
        "ts_code",
        "period",
        F.lag("period", TRAILING_PERIODS - 1).over(window).alias("oldest_period"),
        trailing_sum().alias("sum_pre_quarter"),
        trailing_sum("income_l", 1).alias("eps_l"),
        trailing_sum("income_u", 1).alias("eps_u"),
        trailing_sum("income_l", 0).alias("newest_eps_l"),
        trailing_sum("income_u", 0).alias("newest_eps_u"),
    )


def point_in_time_eps(spark: SparkSession, source: Source) -> DataFrame:
    """Return trailing EPS as of each announcement date, ignoring later restatements."""
    return compute_published_earnings(open_market(spark, source))


def period_income_versions(
    spark: SparkSession, source: Source, *, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Replay daily updates to build the version history (SCD Type 2) of each earnings row."""
    changes = updates.filter_applied_changes(
        updates.replay(open_market(spark, source), rules=rules)
    )
    return day_end_versions(
        changes, filings.PERIOD_KEYS, "ann_date", then_by="step"
    ).select(
        *filings.PERIOD_KEYS,
        "valid_from",
        "valid_to",
        F.element_at(F.lit(list(updates.STEP_SOURCES)), F.col("step")).alias("source"),
        "income",
        "income_l",
        "income_u",
    )


def earnings_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each quarter's QoQ and YoY profit growth and its streak of positive YoY growth.

    Offsets are in calendar quarters, not rows, so a missing quarter gives null and breaks a streak.
    """
    quarter_num = F.col("quarter_number")
    quarters = filings.get_reported_quarters(open_market(spark, source)).withColumn(
        "quarter_number", 4 * F.col("fiscal_year") + F.col("fiscal_quarter")
    )

    def compute_growth(lag_quarters: int) -> Column:
        base = value_at_offset("profit", "ts_code", "quarter_number", -lag_quarters)
        return growth(F.col("profit"), base)

    growth_rates = quarters.withColumns(
        {"qoq_growth": compute_growth(1), "yoy_growth": compute_growth(4)}
    )

    window = Window.partitionBy("ts_code").orderBy(quarter_num)
    has_growth = F.col("yoy_growth") > 0
    continues_streak = (
        F.lag(F.when(has_growth, quarter_num)).over(window).eqNullSafe(quarter_num - 1)
    )
    with_streak_start = growth_rates.withColumn(
        "streak_start", F.when(~continues_streak, quarter_num)
    )
    streak = F.when(
        has_growth, quarter_num - F.max("streak_start").over(window) + 1
    ).otherwise(0)
    return with_streak_start.select(
        "ts_code",
        "period",
        "profit",
        "qoq_growth",
        "yoy_growth",
        streak.alias("growth_streak"),
    )
