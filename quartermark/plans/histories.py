"""Time series feeds as histories for as-of joins, using the report's column names and units."""

from datetime import date

from pyspark.sql import functions as F

from quartermark.functions.dealings import signed_volume
from quartermark.functions.fiscal import FEED_UNIT
from quartermark.operators.asof import History
from quartermark.operators.keyed import prune_superseded_rows
from quartermark.sources.market import MarketData


def prices(market: MarketData) -> History:
    """Return the closing ``price`` history."""
    renames = {"trade_date": "price_date", "close": "price"}
    return History(
        market.table("daily").withColumnsRenamed(renames), "price_date", is_daily=True
    )


def share_counts(market: MarketData) -> History:
    """Return the history of ``total_share`` and tradable ``float_share``, in individual shares."""
    df = market.table("dailybasic").selectExpr(
        "ts_code",
        "trade_date AS share_date",
        f"total_share * {FEED_UNIT} AS total_share",
        f"float_share * {FEED_UNIT} AS float_share",
    )
    return History(df, "share_date", is_steady=True)


def get_total_share_history(market: MarketData) -> History:
    """Return the share count history with only ``total_share``."""
    return History(
        share_counts(market).rows.drop("float_share"), "share_date", is_steady=True
    )


def indicators(market: MarketData) -> History:
    """Return published ratios, with gross margin as a fraction and book value per share in ``dps``."""
    df = market.table("finaindicator").withColumnRenamed("bps", "dps")
    margin = F.col("grossprofit_margin") / 100
    return History(df.withColumn("grossprofit_margin", margin), "ann_date")


def get_margin_history(market: MarketData) -> History:
    """Return the gross margin history."""
    df = indicators(market).rows.select("ts_code", "ann_date", "grossprofit_margin")
    return History(df, "ann_date")


def pledges(market: MarketData) -> History:
    """Return the history of ``pledge_ratio``, the percentage of shares pledged."""
    df = market.table("pledge_stat").withColumnRenamed("end_date", "pledge_date")
    return History(df, "pledge_date", is_daily=True)


def get_holder_count_history(market: MarketData) -> History:
    """Return the history of ``holder_number``, the number of shareholders."""
    renames = {"ann_date": "holder_date", "holder_num": "holder_number"}
    return History(
        market.table("stk_holdernumber").withColumnsRenamed(renames), "holder_date"
    )


def dealings(market: MarketData, since: date | None = None) -> History:
    """Return ``trade_num``, the signed volume of a single shareholder trade, not a daily total.

    With ``since``, the history is valid from that date and most older trades are not shuffled.
    """
    trades_df = market.table("stk_holdertrade").withColumnRenamed(
        "ann_date", "trade_ann_date"
    )
    if since:
        trades_df = prune_superseded_rows(trades_df, "ts_code", "trade_ann_date", since)
    # There are many trades per day, so hash aggregate first to shrink the sort for the maximum row.
    grouped = trades_df.groupBy("ts_code", "trade_ann_date", "in_de")
    max_volume_df = grouped.agg(F.max("change_vol").alias("change_vol"))
    return History(
        max_volume_df.withColumn("trade_num", signed_volume()), "trade_ann_date"
    )


def get_ownership_histories(
    market: MarketData, since: date | None = None
) -> list[History]:
    """Return pledge, holder count and shareholder trade histories, valid from ``since`` if given."""
    return [pledges(market), get_holder_count_history(market), dealings(market, since)]
