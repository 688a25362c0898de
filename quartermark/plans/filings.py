"""Deduplicate statements and guidance to one version per day, and compare actuals to guidance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.fiscal import FEED_UNIT, fiscal_quarter
from quartermark.functions.ratios import growth
from quartermark.operators.keyed import max_row_per_key
from quartermark.operators.windows import CUMULATIVE_FRAME
from quartermark.sources.market import MarketData

PERIOD_KEYS = ["ts_code", "period"]


def get_statement_versions(market: MarketData) -> DataFrame:
    """Return the maximum ``profit`` per security, period and announcement date."""
    statements_df = market.statements().withColumnRenamed("end_date", "period")
    return statements_df.groupBy(*PERIOD_KEYS, "ann_date").agg(
        F.max("n_income_attr_p").alias("profit")
    )


def get_reported_periods(market: MarketData) -> DataFrame:
    """Return one row per security and period, with its first and latest reported profit."""
    # Partition by security only, so downstream windows over its periods reuse the shuffle.
    grouped = (
        get_statement_versions(market).repartition("ts_code").groupBy(*PERIOD_KEYS)
    )
    return grouped.agg(
        F.year("period").alias("fiscal_year"),
        fiscal_quarter("period").alias("fiscal_quarter"),
        F.count("*").alias("versions"),
        F.min("ann_date").alias("first_ann_date"),
        F.min_by("profit", "ann_date").alias("first_profit"),
        F.max("ann_date").alias("ann_date"),
        F.max_by("profit", "ann_date").alias("profit"),
    )


def get_reported_quarters(market: MarketData) -> DataFrame:
    """Return the reported periods that end on a quarter-end date."""
    return get_reported_periods(market).where(F.col("fiscal_quarter").isNotNull())


def compute_year_to_date_actuals(
    market: MarketData, *, as_first_reported: bool = False
) -> DataFrame:
    """Compute each quarter's year-to-date ``actual`` profit and its availability date, ``known_on``.

    A quarter is included only if it and all earlier quarters of its year have a non-null profit.
    Restated values are used unless ``as_first_reported`` is set.
    """
    profit_col = "first_profit" if as_first_reported else "profit"
    date_col = "first_ann_date" if as_first_reported else "ann_date"
    year_window = Window.partitionBy("ts_code", "fiscal_year").orderBy("period")
    ytd_window = year_window.rowsBetween(*CUMULATIVE_FRAME)
    ytd_df = get_reported_quarters(market).withColumns(
        {
            "actual": F.sum(profit_col).over(ytd_window),
            "known_on": F.max(date_col).over(ytd_window),
            "is_complete": F.count(profit_col).over(ytd_window)
            == F.col("fiscal_quarter"),
        }
    )
    return ytd_df.where("is_complete").select(
        *PERIOD_KEYS, "first_ann_date", "actual", "known_on"
    )


def get_bounded_forecasts(market: MarketData) -> DataFrame:
    """Return the forecasts that have both bounds, dated by ``forecast_date``."""
    forecasts_df = market.table("forecast").withColumnsRenamed(
        {"end_date": "period", "ann_date": "forecast_date"}
    )
    return forecasts_df.where(
        "net_profit_min IS NOT NULL AND net_profit_max IS NOT NULL"
    )


def get_guidance_versions(market: MarketData) -> DataFrame:
    """Deduplicate bounded forecasts to one per security, period and forecast date."""
    return max_row_per_key(
        get_bounded_forecasts(market), [*PERIOD_KEYS, "forecast_date"]
    )


def guidance_band_columns() -> dict[str, Column]:
    """Return ``guidance_low`` and ``guidance_high`` in currency units, fixing swapped bounds."""
    return {
        "guidance_low": F.least("net_profit_min", "net_profit_max") * FEED_UNIT,
        "guidance_high": F.greatest("net_profit_min", "net_profit_max") * FEED_UNIT,
    }


def compare_to_guidance(profit_col: str) -> Column:
    """Classify a profit as ``below``, ``above`` or ``within`` the guidance band."""
    return (
        F.when(F.col(profit_col) < F.col("guidance_low"), "below")
        .when(F.col(profit_col) > F.col("guidance_high"), "above")
        .otherwise("within")
    )


def compute_guidance_outcomes(
    market: MarketData, *, as_first_reported: bool = False
) -> DataFrame:
    """Compare each quarter's actual to the latest guidance issued before its first statement."""
    actuals_df = compute_year_to_date_actuals(
        market, as_first_reported=as_first_reported
    )
    prior_guidance_df = actuals_df.join(
        get_guidance_versions(market), PERIOD_KEYS
    ).where(F.col("forecast_date") < F.col("first_ann_date"))
    latest_df = max_row_per_key(
        prior_guidance_df, PERIOD_KEYS, by=["forecast_date"]
    ).withColumns(guidance_band_columns())
    midpoint = (F.col("guidance_low") + F.col("guidance_high")) / 2
    return latest_df.withColumns(
        {
            "outcome": compare_to_guidance("actual"),
            "surprise": growth(F.col("actual"), midpoint),
        }
    )
