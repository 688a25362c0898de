"""Point-in-time earnings and valuations, free of look-ahead bias."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import is_in_dates, lookup_date
from quartermark.functions.ratios import relative_change
from quartermark.functions.valuation import DEFAULT_MODEL, ValuationModel
from quartermark.operators.asof import History, build_timeline
from quartermark.operators.intervals import day_end_versions, value_changes
from quartermark.operators.windows import with_running_top_n
from quartermark.plans import histories
from quartermark.plans.earnings import TRAILING_PERIODS, with_latest_shares
from quartermark.plans.filings import get_statement_versions
from quartermark.plans.prices import get_quote_history
from quartermark.plans.report import fair_value_columns, with_target_multiple
from quartermark.plans.universe import filter_to_universe
from quartermark.sources.market import MarketData


def compute_published_earnings(
    market: MarketData, share_counts: History | None = None
) -> DataFrame:
    """Compute point-in-time ``trailing_eps`` and ``latest_period`` with validity intervals."""
    versions_df = get_statement_versions(market).where(
        F.col("period") <= F.col("ann_date")
    )
    version = F.struct(
        "period", "ann_date", F.try_divide("profit", "shares").alias("eps")
    )
    window = Window.partitionBy("ts_code").orderBy("ann_date", "period")
    latest_cols = [f"newest_{rank}" for rank in range(TRAILING_PERIODS)]
    trailing_df = with_running_top_n(
        with_latest_shares(versions_df, market, share_counts),
        window,
        version,
        "period",
        latest_cols,
    )
    return day_end_versions(
        trailing_df, ["ts_code"], "ann_date", then_by="period"
    ).select(
        "ts_code",
        "valid_from",
        "valid_to",
        F.col(f"{latest_cols[0]}.period").alias("latest_period"),
        reduce(add, (F.col(f"{name}.eps") for name in latest_cols)).alias(
            "trailing_eps"
        ),
    )


def get_earnings_history(
    market: MarketData, share_counts: History | None = None
) -> History:
    """Return the history of ``trailing_eps``, effective from each publication date."""
    published = F.col("valid_from").alias("published")
    df = compute_published_earnings(market, share_counts).select(
        "ts_code", published, "trailing_eps"
    )
    return History(df, "published", is_reduced=True)


def get_valuation_inputs(market: MarketData) -> list[History]:
    """Return the earnings, share count and margin histories, effective from publication."""
    daily = histories.share_counts(market)
    changes_df = value_changes(daily.rows, daily.key, daily.values, daily.time)
    share_counts = History(
        changes_df.where(F.col("ts_code").isNotNull()), daily.time, is_reduced=True
    )
    return [
        get_earnings_history(market, share_counts),
        share_counts,
        histories.get_margin_history(market),
    ]


def build_quote_timeline(
    market: MarketData, inputs: Sequence[History], days: Sequence[date] = ()
) -> DataFrame:
    """Build a timeline of each security's latest quote and inputs, pruned to ``days`` if given."""
    timeline_df = build_timeline(
        [history.read_on(days) for history in (get_quote_history(market), *inputs)]
    )
    return filter_to_universe(timeline_df, market).withColumnRenamed(
        "valid_from", "trade_date"
    )


def is_traded_on(days: Sequence[date] | None = None) -> Column:
    """Return a predicate for rows quoted on their ``trade_date``, limited to ``days`` if given."""
    is_quoted = F.col("price_date") == F.col("trade_date")
    return is_quoted if days is None else is_quoted & is_in_dates("trade_date", days)


def with_valuation(df: DataFrame, model: ValuationModel = DEFAULT_MODEL) -> DataFrame:
    """Add the multiples, fair value and upside based on published earnings."""
    columns = fair_value_columns("trailing_eps", "curr_pe", "val_m", "pd")
    return with_target_multiple(df, model).withColumns(columns)


def compute_valuations(
    market: MarketData,
    days: Sequence[date] | None = None,
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each security's valuation on every day it traded, limited to ``days`` if given."""
    timeline_df = build_quote_timeline(market, get_valuation_inputs(market), days or ())
    return with_valuation(timeline_df.where(is_traded_on(days)), model)


def compute_positive_pe_ratios(market: MarketData) -> DataFrame:
    """Compute each security's ``curr_pe`` on every day it traded, keeping only positive values."""
    traded_df = build_quote_timeline(market, [get_earnings_history(market)]).where(
        is_traded_on()
    )
    pe_ratio = F.try_divide("price", "trailing_eps").alias("curr_pe")
    return traded_df.select("ts_code", "trade_date", pe_ratio).where(
        F.col("curr_pe") > 0
    )


def build_month_end_timeline(
    market: MarketData, inputs: Sequence[History]
) -> DataFrame:
    """Build the month-end quote timeline, with the ``forward_return`` to the next month end.

    The exit price is the latest quote as of the next month end. The return is null if the price
    feed has not reached that date.
    """
    month_ends = market.calendar.month_ends()
    last_day = market.last_day() or date.min
    next_month_ends = {
        start: end for start, end in pairwise(month_ends) if end <= last_day
    }
    exit_date = lookup_date("trade_date", next_month_ends)
    price = F.col("price")

    next_price = F.lead(price).over(Window.partitionBy("ts_code").orderBy("trade_date"))
    exit_price = F.when(F.col("valid_to") < exit_date, next_price).when(
        exit_date.isNotNull(), price
    )
    timeline_df = build_quote_timeline(market, inputs, month_ends)
    return timeline_df.withColumn("forward_return", relative_change(exit_price, price))


def get_rebalance_constituents(
    market: MarketData, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Return securities with non-null upside per ``rebalance_date`` whose next month has ended."""
    timeline_df = build_month_end_timeline(market, get_valuation_inputs(market))
    holdings_df = timeline_df.where(
        is_traded_on() & F.col("forward_return").isNotNull()
    )
    valuations_df = with_valuation(holdings_df, model).where(F.col("pd").isNotNull())
    return valuations_df.withColumnRenamed("trade_date", "rebalance_date")
