"""Daily closing prices, and returns over horizons measured in trading sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.functions.ratios import relative_change
from quartermark.operators.asof import History
from quartermark.operators.windows import value_at_offset
from quartermark.plans import histories
from quartermark.sources.market import MarketData


def get_daily_closes(daily_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the maximum close per security and ``trade_date`` as ``price``.

    ``extra_cols`` lists additional columns to keep. They must be constant per security and date.
    """
    return daily_df.groupBy("ts_code", "trade_date", *extra_cols).agg(
        F.max("close").alias("price")
    )


def get_quote_history(market: MarketData) -> History:
    """Return tradable prices: positive closes on trading days, with their ``session``."""
    positive_prices_df = histories.prices(market).rows.where(F.col("price") > 0)
    return History(
        market.calendar.on_open_days(positive_prices_df, "price_date"), "price_date"
    )


def get_session_prices(market: MarketData) -> DataFrame:
    """Return the maximum quoted ``price`` per security and ``session``."""
    return (
        get_quote_history(market)
        .rows.groupBy("ts_code", "session")
        .agg(F.max("price").alias("price"))
    )


def past_return_columns(
    base_price: Column, horizons: Sequence[int]
) -> dict[str, Column]:
    """Build ``pd_N``: the return from ``base_price`` exactly N sessions earlier to ``price``."""
    return {
        f"pd_{horizon}": relative_change(
            F.col("price"), value_at_offset(base_price, "ts_code", "session", -horizon)
        )
        for horizon in horizons
    }


def forward_returns(horizons: Sequence[int]) -> Column:
    """Build an array of (``horizon``, ``entry_price``, ``gain``) structs, one per horizon.

    ``gain`` is the return over ``horizon`` sessions. It is null unless the security has a
    ``price`` in both the entry session and the exit session.
    """
    entry_price = value_at_offset("price", "ts_code", "session", 0)
    returns = []
    for horizon in horizons:
        gain = relative_change(
            value_at_offset("price", "ts_code", "session", horizon), entry_price
        )
        fields = (
            F.lit(horizon).alias("horizon"),
            entry_price.alias("entry_price"),
            gain.alias("gain"),
        )
        returns.append(F.struct(*fields))
    return F.array(*returns)
