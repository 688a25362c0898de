"""Standalone queries for the valuation report's sections, each reading only the feeds it needs.

Every query returns one row per security in the security master. Dated feeds contribute their latest
whole row on or before the as-of date, with no staleness limit. The as-of date defaults to the
latest date with a price.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike
from quartermark.functions.valuation import DEFAULT_MODEL, ValuationModel
from quartermark.operators.keyed import top_n_per_key
from quartermark.plans import histories, report
from quartermark.plans.earnings import (
    TRAILING_PERIODS,
    build_period_income,
    trailing_earnings,
)
from quartermark.plans.universe import get_labelled_securities
from quartermark.sources.market import Source, open_market


def security_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Return each security's name, region, sector labels and listing board."""
    return get_labelled_securities(open_market(spark, source))


def market_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return each security's price, share counts, float market value and size-adjusted P/E."""
    market = open_market(spark, source)
    market = market.through(market.day_or_last(day))
    snapshot = report.build_snapshot(
        market, [histories.prices(market), histories.share_counts(market)]
    )
    return report.with_size_multiple(snapshot, model).select(
        "ts_code",
        "price_date",
        "price",
        "total_share",
        "float_share",
        "ci_market_value",
        "pe_fix",
    )


def fundamentals_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return each security's latest published ratios, goodwill and margin coefficient."""
    market = open_market(spark, source)
    market = market.through(market.day_or_last(day))
    snapshot = report.build_snapshot(market, [histories.indicators(market)])
    return report.with_margin_coefficient(snapshot, model).select(
        "ts_code",
        "ann_date",
        "grossprofit_margin",
        "cust_parm_1",
        "co",
        "capital_rese_ps",
        "dps",
        "undist_profit_ps",
        "ocfps",
        "goodwill",
    )


def ownership_snapshot(
    spark: SparkSession, source: Source, *, day: DateLike | None = None
) -> DataFrame:
    """Return each security's pledge ratio, shareholder count and latest shareholder trade."""
    market = open_market(spark, source)
    day = market.day_or_last(day)
    return report.build_snapshot(
        market, histories.get_ownership_histories(market.through(day), day)
    ).select("ts_code", "pledge_ratio", "holder_number", "trade_ann_date", "trade_num")


def trailing_eps(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each security's EPS over its latest four periods, with low and high estimates."""
    market = open_market(spark, source)
    ended_periods = build_period_income(market).where(
        F.col("period") <= market.day_or_last(day)
    )
    period_count = F.count("*").over(Window.partitionBy("ts_code"))
    trailing = trailing_earnings(ended_periods, model.band_rank).rows.withColumn(
        "periods", period_count
    )
    latest = top_n_per_key(trailing, ["ts_code"], [F.desc("period")], 1)
    periods_used = F.least(F.coalesce("periods", F.lit(0)), F.lit(TRAILING_PERIODS))
    return (
        market.securities()
        .join(latest, "ts_code", "left")
        .select(
            "ts_code",
            periods_used.cast("int").alias("periods_used"),
            F.col("period").alias("latest_period"),
            "sum_pre_quarter",
            "eps_l",
            "eps_u",
        )
    )


def horizon_returns(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    horizons: Sequence[int] = defaults.HORIZONS,
) -> DataFrame:
    """Compute each security's price return over each horizon (10 to 80 sessions by default).

    Returns are not split-adjusted. Each requires a close on the exact start date of its horizon,
    so it is null if the security was suspended that day.
    """
    market = open_market(spark, source)
    day = market.day_or_last(day)
    panel = report.build_panel(market.through(day), [day], [], horizons)
    return panel.select("ts_code", "price", *(f"pd_{horizon}" for horizon in horizons))


def fair_values(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each security's current P/E, fair value and upside for low, mid and high earnings."""
    market = open_market(spark, source)
    valuations = report.build_valuation_snapshot(market, market.day_or_last(day), model)
    return valuations.select(
        "ts_code",
        "price",
        "co_pe",
        *("curr_pe", "curr_pe_l", "curr_pe_u"),
        *("val_m", "val_l", "val_u"),
        *("pd", "pd_l", "pd_u"),
    )
