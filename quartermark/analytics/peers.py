"""Find comparable securities by return correlation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.ratios import relative_change
from quartermark.operators.correlation import BLOCK_SIZE, find_top_correlations
from quartermark.plans.prices import get_session_prices
from quartermark.sources.market import Source, open_market


def correlated_peers(
    spark: SparkSession,
    source: Source,
    *,
    peers: int = 3,
    min_common_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each security's top ``peers`` matches in its peer group by daily return correlation.

    A daily return requires prices on two consecutive trading days. ``block_size`` controls task
    size and does not affect the result.
    """
    market = open_market(spark, source)
    window = Window.partitionBy("ts_code").orderBy("session")
    is_consecutive = F.lag("session").over(window) == F.col("session") - 1
    daily_return = F.when(
        is_consecutive, relative_change(F.col("price"), F.lag("price").over(window))
    )
    returns = (
        get_session_prices(market)
        .withColumn("gain", daily_return)
        .where(F.col("gain").isNotNull())
    )

    # Array size is bounded: a security has at most one return per trading session.
    observations = F.collect_list(F.struct("session", "gain"))
    series = returns.groupBy("ts_code").agg(observations.alias("days"))
    series_with_group = series.join(market.table("market_segment"), "ts_code").select(
        F.col("ts_code").alias("id"),
        F.col("market_segments_cust2").alias("group"),
        F.col("days.session").alias("positions"),
        F.col("days.gain").alias("values"),
    )
    n_sessions = len(market.calendar.open_days)
    top_peers = find_top_correlations(
        series_with_group.where(F.col("group").isNotNull()),
        n_sessions,
        peers,
        min_common_days,
        block_size,
    )
    return top_peers.select(
        F.col("id").alias("ts_code"),
        "place",
        F.col("partner").alias("peer_code"),
        F.col("common").alias("common_days"),
        "correlation",
    )
