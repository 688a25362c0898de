"""The universe of securities that reports cover, and their segment labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermark.sources.market import MarketData


def get_labelled_securities(market: MarketData) -> DataFrame:
    """Return the security master with segment labels, which are null for unmatched securities."""
    return market.table("basic").join(market.table("market_segment"), "ts_code", "left")


def with_sector(df: DataFrame, market: MarketData, *label_cols: str) -> DataFrame:
    """Add each security's ``sector`` and any segment labels listed in ``label_cols``."""
    sector = F.col("market_segments_wind").alias("sector")
    segments_df = market.table("market_segment").select("ts_code", sector, *label_cols)
    return df.join(segments_df, "ts_code", "left")


def filter_to_universe(df: DataFrame, market: MarketData) -> DataFrame:
    """Keep only rows whose ``ts_code`` is in the security master."""
    return df.join(market.securities(), "ts_code", "left_semi")
