"""Expressions for shareholder trades, based on the ``in_de`` and ``change_vol`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's direction codes for an increase and a decrease in a holding.
BUY, SELL = "IN", "DE"


def signed_volume() -> Column:
    """Return the trade volume: positive for buys, negative for sells and 0 otherwise."""
    direction = F.col("in_de")
    volume = F.col("change_vol")
    return (
        F.when(direction == BUY, volume)
        .when(direction == SELL, 0 - volume)
        .otherwise(0.0)
    )


def is_buy_or_sell() -> Column:
    """Check whether a trade is a buy or a sell."""
    return F.col("in_de").isin(BUY, SELL)


def is_valid_trade() -> Column:
    """Check whether a trade is a buy or a sell with positive volume."""
    return is_buy_or_sell() & (F.col("change_vol") > 0)


def total_volume(direction: str) -> Column:
    """Sum the volume traded in one direction, defaulting to 0."""
    return F.coalesce(
        F.sum(F.when(F.col("in_de") == direction, F.col("change_vol"))), F.lit(0.0)
    )


def trade_aggregates() -> list[Column]:
    """Return aggregate expressions for ``dealings``, ``bought``, ``sold`` and ``net_volume``."""
    bought = total_volume(BUY)
    sold = total_volume(SELL)
    return [
        F.count("*").alias("dealings"),
        bought.alias("bought"),
        sold.alias("sold"),
        (bought - sold).alias("net_volume"),
    ]
