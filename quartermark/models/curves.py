"""Market-implied P/E size curves, and sector and region effects on valuation upside."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.valuation import DEFAULT_MODEL, ValuationModel
from quartermark.operators.regression import (
    fit_huber_regression,
    least_squares_slope,
    with_additive_fit,
)
from quartermark.plans import point_in_time
from quartermark.plans.universe import with_sector
from quartermark.sources.market import MarketData, Source, open_market


def fit_pe_curve(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Fit the base P/E and size decay for each trading day by least squares."""
    slope = least_squares_slope("x", "y")
    r_squared = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    daily_fits = (
        _curve_points(open_market(spark, source), model)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("observations"),
            F.exp(F.avg("y") - slope * F.avg("x")).alias("base_pe"),
            F.exp(slope).alias("decay"),
            F.when(F.min("y") < F.max("y"), r_squared).alias("r_squared"),
        )
    )
    return daily_fits.where((F.col("observations") >= 3) & F.col("decay").isNotNull())


def robust_sector_pe_curves(
    spark: SparkSession,
    source: Source,
    *,
    huber_delta: float = 0.5,
    min_observations: int = 100,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Fit each sector's base P/E and size decay over all history with robust Huber regression."""
    market = open_market(spark, source)
    points = with_sector(_curve_points(market, model), market)
    return fit_huber_regression(
        points, ["sector"], huber_delta, min_observations
    ).select(
        "sector",
        F.col("points").alias("observations"),
        F.exp("intercept").alias("base_pe"),
        F.exp("slope").alias("decay"),
        (F.col("loss") / F.col("points")).alias("mean_loss"),
    )


def neutralized_upside(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each security's month-end upside and the part jointly explained by sector and region.

    The residual (security-specific) upside is ``pd`` minus ``expected_pd``.
    """
    market = open_market(spark, source)
    valuations = point_in_time.compute_valuations(
        market, market.calendar.month_ends(), model
    )
    enriched = with_sector(
        valuations.join(market.table("basic"), "ts_code", "left"), market
    )
    observations = enriched.where(F.col("pd").isNotNull()).select(
        F.col("trade_date").alias("rebalance_date"), "ts_code", "sector", "area", "pd"
    )
    return with_additive_fit(
        observations, ["rebalance_date"], ("sector", "area"), "pd", "expected_pd"
    )


def _curve_points(market: MarketData, model: ValuationModel) -> DataFrame:
    """Linearize valuations for regression, with size steps as ``x`` and log multiple as ``y``."""
    valuations = point_in_time.compute_valuations(market, model=model)
    return valuations.where("curr_pe > 0 AND co > 0 AND ci_market_value > 0").select(
        "ts_code",
        "trade_date",
        model.size_steps(F.col("ci_market_value")).alias("x"),
        F.ln(F.col("curr_pe") / F.col("co")).alias("y"),
    )
