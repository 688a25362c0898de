"""Sector-level screens, rollups, rankings and indexes.

Securities without a sector label are grouped under a null sector. Sectors can be heavily skewed,
so these queries avoid shuffling a whole sector into a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike
from quartermark.functions.ratios import relative_change
from quartermark.functions.valuation import DEFAULT_MODEL, ValuationModel
from quartermark.operators.keyed import top_n_per_key
from quartermark.operators.ranking import Ranking, median, share_below, with_ranks
from quartermark.plans import histories, point_in_time, report
from quartermark.plans.universe import with_sector
from quartermark.sources.market import Source, open_market

# Base level of a sector index before its first day.
INDEX_BASE = 1_000

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def undervalued_screen(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    places: int = 10,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return each sector's top profitable, undervalued securities by upside (ten by default)."""
    market = open_market(spark, source)
    valuations = report.build_valuation_panel(
        market, [market.day_or_last(day)], horizons=[20], model=model
    )
    candidates = valuations.where((F.col("sum_pre_quarter") > 0) & (F.col("pd") > 0))
    enriched = with_sector(
        candidates.join(market.table("basic"), "ts_code", "left"), market
    )
    return top_n_per_key(
        enriched, ["sector"], [F.desc("pd"), "ts_code"], places
    ).select(
        "sector", "place", "ts_code", "name", "price", "val_m", "pd", "pd_l", "pd_20"
    )


def sector_valuation_rollup(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = defaults.BACKFILL_START,
    end: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Aggregate daily valuations by sector and board, by sector, and for the whole market.

    ``grain`` distinguishes subtotal rows from groups whose label is null.
    """
    market = open_market(spark, source)
    valuations = report.build_valuation_panel(
        market, report.get_report_days(market, start, end), model=model
    )
    earnings = F.col("sum_pre_quarter") * F.col("float_share")
    market_value = F.col("price") * F.col("float_share")
    metrics = with_sector(valuations, market, "market").select(
        "report_date",
        "sector",
        "market",
        "pd",
        "ci_market_value",
        F.when(market_value.isNotNull(), earnings).alias("earnings"),
        F.when(earnings.isNotNull(), market_value).alias("value"),
    )

    grains = {"board": ("sector", "market"), "sector": ("sector",), "all": ()}
    rankings = {f"{grain}_rank": Ranking("pd", cols) for grain, cols in grains.items()}
    grouped = with_ranks(metrics, ["report_date"], rankings).groupingSets(
        [("report_date", *cols) for cols in grains.values()],
        "report_date",
        "sector",
        "market",
    )
    grain_index = F.grouping("sector").cast("int") + F.grouping("market")
    summary = grouped.agg(
        F.lit(list(grains))[grain_index].alias("grain"),
        F.count("*").alias("securities"),
        F.count_if(F.col("pd") > 0).alias("undervalued"),
        F.sum("ci_market_value").alias("market_value"),
        F.try_divide(F.sum("earnings"), F.sum("value")).alias("earnings_yield"),
        F.array(*(median("pd", rank) for rank in rankings))[grain_index].alias(
            "median_pd"
        ),
    )
    return summary.select(
        "report_date", "grain", *summary.drop("report_date", "grain").columns
    )


def sector_relative_ranks(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = defaults.BACKFILL_START,
    end: DateLike | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute daily percentile ranks of upside and 60-session momentum, by sector and overall.

    A security's rank is the fraction of the group's non-null values strictly below its own.
    """
    market = open_market(spark, source)
    days = report.get_report_days(market, start, end)
    valuations = with_sector(
        report.build_valuation_panel(market, days, horizons=[60], model=model), market
    )
    rankings = {
        "pd_in_sector": Ranking("pd", within=("sector",)),
        "pd_in_market": Ranking("pd"),
        "momentum_in_sector": Ranking("pd_60", within=("sector",)),
        "momentum_in_market": Ranking("pd_60"),
    }
    id_cols = ["report_date", "ts_code", "sector"]
    ranked = with_ranks(
        valuations.select(*id_cols, "pd", "pd_60"), ["report_date"], rankings
    )
    return ranked.select(
        *id_cols, *(share_below(name).alias(name) for name in rankings)
    )


def pledge_goodwill_exposure(
    spark: SparkSession, source: Source, *, day: DateLike | None = None
) -> DataFrame:
    """Compute pledged share value and the goodwill-to-equity ratio by region and sector."""
    market = open_market(spark, source)
    market = market.through(market.day_or_last(day))
    feeds = (
        histories.prices,
        histories.share_counts,
        histories.indicators,
        histories.pledges,
    )
    snapshot = with_sector(
        report.build_snapshot(market, [feed(market) for feed in feeds]), market
    )

    pledged_value = F.col("pledge_ratio") / 100 * F.col("total_share") * F.col("price")
    equity = F.col("dps") * F.col("total_share")
    goodwill = F.col("goodwill")
    is_valid = goodwill.isNotNull() & (equity > 0)
    goodwill_to_equity = F.sum(F.when(is_valid, goodwill)) / F.sum(
        F.when(is_valid, equity)
    )
    return snapshot.groupBy("area", "sector").agg(
        F.count("*").alias("securities"),
        F.count_if(F.col("pledge_ratio") > 0).alias("pledged_securities"),
        F.sum(pledged_value).alias("pledged_value"),
        goodwill_to_equity.alias("goodwill_to_equity"),
    )


def sector_index_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a daily chain-linked index per sector, weighted by prior-day float market value."""
    market = open_market(spark, source)
    timeline = point_in_time.build_quote_timeline(
        market, [histories.share_counts(market)]
    )
    security_window = Window.partitionBy("ts_code").orderBy("trade_date")
    returns = timeline.where(point_in_time.is_traded_on()).select(
        "ts_code",
        "trade_date",
        (F.col("session") - F.lag("session").over(security_window)).alias(
            "sessions_apart"
        ),
        relative_change(F.col("price"), F.lag("price").over(security_window)).alias(
            "gain"
        ),
        F.lag(F.col("price") * F.col("float_share"))
        .over(security_window)
        .alias("weight"),
    )
    constituents = returns.where((F.col("sessions_apart") == 1) & (F.col("weight") > 0))
    sector_returns = (
        with_sector(constituents, market)
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("members"),
            (F.sum(F.col("gain") * F.col("weight")) / F.sum("weight")).alias(
                "index_return"
            ),
        )
    )
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    index_level = INDEX_BASE * F.product(1 + F.col("index_return")).over(
        cumulative_window
    )
    return sector_returns.withColumn("index_level", index_level)


def approx_sector_pe_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate monthly quantiles of positive P/E ratios for each sector."""
    market = open_market(spark, source)
    quantiles = F.percentile_approx("curr_pe", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_sector(point_in_time.compute_positive_pe_ratios(market), market)
        .groupBy("sector", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("observations"),
            quantiles[0].alias("pe_p10"),
            quantiles[1].alias("pe_p50"),
            quantiles[2].alias("pe_p90"),
        )
    )
