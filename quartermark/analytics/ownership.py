"""Queries on shareholder trades and shareholder counts.

Trades are the largest feed and are skewed toward a few securities. Identical rows are separate
trades, not duplicates. Every query pre-aggregates them before any per-security time series step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import month_number
from quartermark.functions.dealings import (
    trade_aggregates,
    is_buy_or_sell,
    is_valid_trade,
    signed_volume,
)
from quartermark.functions.ratios import relative_change
from quartermark.operators.asof import History, asof_join, build_timeline
from quartermark.operators.keyed import union_by_name
from quartermark.operators.lineage import checkpoint
from quartermark.operators.ranking import (
    Ranking,
    median,
    find_oversized_groups,
    rank_large_groups,
    rank_small_groups,
)
from quartermark.operators.windows import CUMULATIVE_FRAME
from quartermark.plans import histories
from quartermark.plans.prices import forward_returns, get_session_prices
from quartermark.plans.universe import with_sector
from quartermark.sources.market import Source, open_market

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Log2 of the bucket count for HyperLogLog sketches, chosen for a standard error below 1%.
SKETCH_LOG_BUCKETS = 14

_MONTH_KEYS = ["ts_code", "month_start"]


def net_dealings_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each security's daily, rolling 90-day and cumulative net trade volume."""
    trades = open_market(spark, source).table("stk_holdertrade")
    window = Window.partitionBy("ts_code").orderBy(F.unix_date("ann_date"))
    net_volume = F.sum("net_volume")
    return (
        trades.groupBy("ts_code", "ann_date")
        .agg(*trade_aggregates())
        .withColumns(
            {
                "net_volume_90d": net_volume.over(window.rangeBetween(-89, 0)),
                "net_volume_to_date": net_volume.over(
                    window.rangeBetween(*CUMULATIVE_FRAME)
                ),
            }
        )
    )


def monthly_dealing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute buy and sell value per security and month, pricing trades at the last known close."""
    market = open_market(spark, source)
    trades = market.table("stk_holdertrade").where(is_valid_trade())
    month_start = F.trunc("ann_date", "month")

    price = F.col("price")
    daily = trades.groupBy("ts_code", "ann_date").agg(
        *trade_aggregates(), F.max("change_vol").alias("largest")
    )
    daily_priced = asof_join(
        daily, histories.prices(market).where(price > 0), "ann_date"
    )
    monthly = checkpoint(
        daily_priced.groupBy("ts_code", month_start.alias("month_start")).agg(
            F.sum("dealings").alias("dealings"),
            F.sum(F.when(price.isNull(), F.col("dealings")).otherwise(0)).alias(
                "unpriced"
            ),
            F.coalesce(F.sum(F.col("bought") * price), F.lit(0.0)).alias(
                "bought_value"
            ),
            F.coalesce(F.sum(F.col("sold") * price), F.lit(0.0)).alias("sold_value"),
            F.max(F.col("largest") * price).alias("largest_value"),
            # At most 31 entries: one per day of the month.
            F.map_from_entries(F.collect_list(F.struct("ann_date", price))).alias(
                "prices"
            ),
        )
    )
    medians = _median_lot_values(trades.withColumn("month_start", month_start), monthly)
    return monthly.drop("prices").join(medians, _MONTH_KEYS)


def _median_lot_values(trades: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the median trade value per security and month, the only metric needing raw trades.

    Regular groups are priced and ranked in one shuffle. Skewed groups are never shuffled to a
    single partition: their prices are broadcast to the trades, which are ranked in buckets.
    """
    value = (F.col("change_vol") * F.col("prices")[F.col("ann_date")]).alias("value")
    rankings = {"rank": Ranking("value")}
    skewed_groups = find_oversized_groups(monthly, "dealings")
    regular_trades = (
        trades
        if skewed_groups is None
        else trades.join(skewed_groups, _MONTH_KEYS, "left_anti")
    )
    trade_values = regular_trades.join(monthly, _MONTH_KEYS, "left").select(
        *_MONTH_KEYS, value
    )
    ranked = rank_small_groups(trade_values, _MONTH_KEYS, rankings)
    if skewed_groups is not None:
        trade_values = trades.join(skewed_groups, _MONTH_KEYS).select(
            *_MONTH_KEYS, value
        )
        ranked = ranked.unionByName(
            rank_large_groups(trade_values, _MONTH_KEYS, rankings)
        )
    return ranked.groupBy(_MONTH_KEYS).agg(
        median("value", "rank").alias("median_value")
    )


def returns_after_dealings(
    spark: SparkSession, source: Source, *, horizons: Sequence[int] = (10, 20, 40, 80)
) -> DataFrame:
    """Compute forward returns after shareholder buys and sells, by sector.

    Returns start at the close of the first trading day after the announcement. ``weighted_return``
    weights them by the notional value of the trades at that price.
    """
    market = open_market(spark, source)
    daily = (
        market.table("stk_holdertrade")
        .where(is_valid_trade())
        .groupBy("ts_code", "ann_date", "in_de")
        .agg(F.count("*").alias("dealings"), F.sum("change_vol").alias("volume"))
    )
    events = market.calendar.with_session(daily, "ann_date").select(
        "ts_code",
        (F.col("session") + F.col("is_open").cast("int")).alias("session"),
        "in_de",
        "dealings",
        "volume",
    )
    returns = (
        union_by_name([get_session_prices(market), events])
        .withColumn("returns", forward_returns(horizons))
        .where(F.col("in_de").isNotNull())
        .select("ts_code", "in_de", "dealings", "volume", F.inline("returns"))
        .where(F.col("gain").isNotNull())
    )
    notional = F.col("volume") * F.col("entry_price")
    per_security = returns.groupBy("ts_code", "in_de", "horizon").agg(
        F.sum("dealings").alias("dealings"),
        F.sum(F.col("dealings") * F.col("gain")).alias("gain"),
        F.sum(notional).alias("money"),
        F.sum(notional * F.col("gain")).alias("profit"),
    )
    return (
        with_sector(per_security, market)
        .groupBy("sector", "in_de", "horizon")
        .agg(
            F.sum("dealings").alias("dealings"),
            F.count("*").alias("securities"),
            (F.sum("gain") / F.sum("dealings")).alias("mean_return"),
            F.try_divide(F.sum("profit"), F.sum("money")).alias("weighted_return"),
        )
    )


def holder_count_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return shareholder count changes, with float per holder and net volume between counts."""
    market = open_market(spark, source)
    daily_net_volume = (
        market.table("stk_holdertrade")
        .groupBy("ts_code", F.col("ann_date").alias("dealing_date"))
        .agg(F.sum(signed_volume()).alias("net"))
    )
    timeline = build_timeline(
        [
            histories.get_holder_count_history(market).where(
                F.col("holder_number") > 0
            ),
            histories.share_counts(market),
            History(daily_net_volume, "dealing_date", is_reduced=True),
        ]
    )

    # All rows after one count date, up to and including the next, share the same previous_date.
    window = Window.partitionBy("ts_code").orderBy("valid_from")
    has_new_count = F.col("holder_date") == F.col("valid_from")
    has_trades = F.col("dealing_date") == F.col("valid_from")
    timeline = timeline.withColumns(
        {
            "previous_date": F.lag("holder_date").over(window),
            "previous_number": F.lag("holder_number").over(window),
        }
    ).where(has_new_count | has_trades)
    interval_volume = F.sum(F.when(has_trades, F.col("net"))).over(
        Window.partitionBy("ts_code", "previous_date")
    )
    net_volume = F.when(
        F.col("previous_date").isNotNull(), F.coalesce(interval_volume, F.lit(0.0))
    )
    change = relative_change(F.col("holder_number"), F.col("previous_number"))
    return (
        timeline.withColumn("net_volume", net_volume)
        .where(has_new_count)
        .select(
            "ts_code",
            F.col("holder_date").alias("ann_date"),
            "holder_number",
            "previous_date",
            change.alias("holder_change"),
            (F.col("float_share") / F.col("holder_number")).alias("float_per_holder"),
            "net_volume",
        )
    )


def approx_dealing_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 trade sizes for each security and direction."""
    trades = open_market(spark, source).table("stk_holdertrade").where(is_valid_trade())
    quantiles = F.percentile_approx("change_vol", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return trades.groupBy("ts_code", "in_de").agg(
        F.count("*").alias("dealings"),
        F.max("change_vol").alias("max_volume"),
        quantiles[0].alias("volume_p50"),
        quantiles[1].alias("volume_p90"),
        quantiles[2].alias("volume_p99"),
    )


def approx_dealing_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct securities traded per sector and direction, by month and trailing year.

    Builds a fixed-size HyperLogLog sketch per month and merges twelve for the trailing year.
    """
    market = open_market(spark, source)
    per_security = (
        market.table("stk_holdertrade")
        .where(is_buy_or_sell())
        .groupBy("ts_code", "in_de", F.trunc("ann_date", "month").alias("month_start"))
        .count()
    )
    monthly = (
        with_sector(per_security, market)
        .groupBy("sector", "in_de", "month_start")
        .agg(
            F.sum("count").alias("dealings"),
            F.hll_sketch_agg(F.xxhash64("ts_code"), SKETCH_LOG_BUCKETS).alias("sketch"),
        )
    )
    window = Window.partitionBy("sector", "in_de").orderBy(month_number("month_start"))
    trailing_window = window.rangeBetween(-11, 0)
    return monthly.withColumns(
        {
            "securities": F.hll_sketch_estimate("sketch"),
            "securities_12m": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ),
        }
    ).drop("sketch")
