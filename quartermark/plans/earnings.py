"""Quarterly earnings per share with forecast bands, built from the full history."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.fiscal import (
    FEED_UNIT,
    INTERIM_QUARTERS,
    prior_quarters_profit,
    fiscal_quarter,
)
from quartermark.operators.asof import History, asof_join
from quartermark.operators.intervals import interval_join, value_spans
from quartermark.operators.keyed import union_by_name
from quartermark.operators.sizing import spread
from quartermark.operators.windows import UNBOUNDED_FRAME
from quartermark.plans import histories
from quartermark.plans.filings import PERIOD_KEYS
from quartermark.sources.market import MarketData

# Number of periods summed for trailing earnings.
TRAILING_PERIODS = 4


@dataclass(frozen=True)
class EarningsRules:
    """Optional corrections to the standard earnings rules.

    Attributes:
        asof_shares: The full rebuild divides by the latest share count as of the period end.
            Otherwise it drops periods that end between two share counts or after the last one.
        cumulative_q3: Treat third-quarter guidance and flash profits as year to date. Otherwise
            they are treated as single-quarter values.
        per_share_income: The incremental update stores all income per share. Otherwise rows
            written from forecasts and statements hold total profit, which reports must not sum.
        same_year_quarters: The incremental update subtracts quarters from the period's own year.
            Otherwise it uses the latest first, second and third quarter from any year.
        own_period_band: Flash reports and statements keep their period's forecast band. Otherwise
            they copy the band from the security's latest stored period.
    """

    asof_shares: bool = False
    cumulative_q3: bool = False
    per_share_income: bool = False
    same_year_quarters: bool = False
    own_period_band: bool = False


STANDARD = EarningsRules()
CORRECTED = EarningsRules(
    asof_shares=True,
    cumulative_q3=True,
    per_share_income=True,
    same_year_quarters=True,
    own_period_band=True,
)


def build_period_income(
    market: MarketData, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Compute per-share ``income`` and its band (``income_l``, ``income_u``) per reported period."""
    reported_df = (
        get_latest_filings(market, rules)
        .where(F.col("statement").isNotNull())
        .select("ts_code", "period", "statement.profit", "profit_l", "profit_u")
    )
    if rules.asof_shares:
        with_shares_df = with_latest_shares(reported_df, market).where(
            F.col("share_date").isNotNull()
        )
    else:
        with_shares_df = with_shares_by_interval(reported_df, market).where(
            F.col("status").isin("inside", "before_first")
        )
    return with_shares_df.selectExpr(
        "ts_code",
        "period",
        "try_divide(profit, shares) AS income",
        "try_divide(profit_l, shares) AS income_l",
        "try_divide(profit_u, shares) AS income_u",
    )


def get_latest_filings(
    market: MarketData, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Return the latest ``statement`` and ``forecast`` structs for each security and period.

    ``income_1`` to ``income_3`` are that year's interim profits: 0 for a missing quarter, or null
    if the year has no statements. ``profit_l`` and ``profit_u`` are the single-quarter forecast
    bounds, in currency units.
    """
    period = F.col("end_date").alias("period")
    statement = F.struct("ann_date", F.col("n_income_attr_p").alias("profit"))
    forecast = F.struct("ann_date", "net_profit_min", "net_profit_max")
    filings_df = union_by_name(
        [
            market.statements().select("ts_code", period, statement.alias("statement")),
            market.table("forecast").select(
                "ts_code", period, forecast.alias("forecast")
            ),
        ]
    )
    latest_df = filings_df.groupBy("ts_code", "period").agg(
        F.max("statement").alias("statement"), F.max("forecast").alias("forecast")
    )

    quarter = fiscal_quarter("period")
    year_window = Window.partitionBy("ts_code", F.year("period"))
    zero_if_reported = F.when(F.col("statement").isNotNull(), 0.0)
    interim_cols = {
        f"income_{quarter_num}": F.sum(
            F.coalesce(
                F.when(quarter == quarter_num, F.col("statement.profit")),
                zero_if_reported,
            )
        ).over(year_window)
        for quarter_num in INTERIM_QUARTERS
    }
    prior_profit = prior_quarters_profit(
        quarter, [F.col(name) for name in interim_cols], rules.cumulative_q3
    )
    # Partition by security only, so the downstream share lookup and trailing sums reuse the shuffle.
    return (
        _repartition_by_security(latest_df, market)
        .withColumns(interim_cols)
        .withColumns(
            {
                "profit_l": F.col("forecast.net_profit_min") * FEED_UNIT - prior_profit,
                "profit_u": F.col("forecast.net_profit_max") * FEED_UNIT - prior_profit,
            }
        )
    )


def with_shares_by_interval(periods_df: DataFrame, market: MarketData) -> DataFrame:
    """Add ``shares`` from the share count interval that contains each ``period``.

    ``matches`` counts the matching intervals, and the one with the latest start is used. ``status``
    is ``inside``, ``before_first`` (uses the earliest count), or one of ``between``, ``after_last``
    and ``no_shares`` (null count). ``periods_df`` must have one row per security and period.
    """
    joined_df = interval_join(
        periods_df, _build_share_intervals(market), "ts_code", "period", "left"
    )
    priority = F.struct(
        F.col("status") == "inside", "valid_from", "total_share", "status"
    )
    # Group by the period key only, to preserve the sort order needed by the trailing sums.
    passthrough_cols = (
        F.first(name).alias(name)
        for name in periods_df.columns
        if name not in PERIOD_KEYS
    )
    best_match_df = joined_df.groupBy(*PERIOD_KEYS).agg(
        *passthrough_cols,
        F.max(priority).alias("best"),
        F.sum("matches").alias("matches"),
    )
    return best_match_df.selectExpr(
        *periods_df.columns,
        "coalesce(best.status, 'no_shares') AS status",
        "coalesce(matches, 0) AS matches",
        f"best.total_share * {FEED_UNIT} AS shares",
    )


def with_latest_shares(
    periods_df: DataFrame, market: MarketData, share_history: History | None = None
) -> DataFrame:
    """Add the latest ``shares`` as of each ``period``, falling back to the earliest share count.

    Callers that already read the share counts can pass ``share_history`` to avoid a second scan.
    """
    share_history = share_history or histories.get_total_share_history(market)
    joined_df = asof_join(periods_df, share_history, "period", or_earliest=True)
    return joined_df.withColumnRenamed("total_share", "shares")


def trailing_sum(band_col: str = "income", band_lag: int = 1) -> Column:
    """Sum income over each security's current and three preceding ``period_income`` rows.

    The term at lag ``band_lag`` is read from ``band_col`` instead. The periods need not be
    consecutive quarters. The sum is null if any term is missing or null.
    """
    window = Window.partitionBy("ts_code").orderBy("period")
    terms = (
        F.lag(band_col if lag == band_lag else "income", lag).over(window)
        for lag in range(TRAILING_PERIODS)
    )
    return reduce(add, terms)


def trailing_earnings(period_income_df: DataFrame, band_lag: int = 1) -> History:
    """Return ``sum_pre_quarter`` and its lower and upper bounds, effective from each period end.

    Results take effect before they are published, which introduces look-ahead bias, so backtests
    use ``point_in_time.compute_published_earnings`` instead.
    """
    trailing_df = period_income_df.select(
        "ts_code",
        "period",
        trailing_sum().alias("sum_pre_quarter"),
        trailing_sum("income_l", band_lag).alias("eps_l"),
        trailing_sum("income_u", band_lag).alias("eps_u"),
    )
    return History(trailing_df, "period", is_reduced=True)


def _repartition_by_security(df: DataFrame, market: MarketData) -> DataFrame:
    """Repartition by security, sized by the filing count so both join sides are co-partitioned."""
    return spread(
        df, ["ts_code"], market.row_count("income") + market.row_count("forecast")
    )


def _build_share_intervals(market: MarketData) -> DataFrame:
    """Build each security's share count intervals, plus three fallbacks for uncovered dates."""
    spans_df = value_spans(
        market.table("dailybasic"), "ts_code", "total_share", "trade_date"
    )
    window = Window.partitionBy("ts_code").orderBy("valid_from", F.desc("total_share"))
    unbounded_window = window.rowsBetween(*UNBOUNDED_FRAME)
    spans_df = _repartition_by_security(spans_df, market).withColumns(
        {
            "is_first": F.row_number().over(window) == 1,
            "last_day": F.max("valid_to").over(unbounded_window),
        }
    )

    def build_interval_sql(
        status: str, start: str, end: str, shares: str = "NULL", matches: str = "0"
    ) -> str:
        fields = f"{start} AS valid_from, {end} AS valid_to, {shares} AS total_share"
        return f"struct('{status}' AS status, {fields}, {matches} AS matches)"

    inside = build_interval_sql(
        "inside", "valid_from", "valid_to", "total_share", matches="values"
    )
    before = build_interval_sql("before_first", "NULL", "valid_from - 1", "total_share")
    between = build_interval_sql("between", "valid_from", "last_day")
    after = build_interval_sql("after_last", "last_day + 1", "NULL")
    intervals_sql = (
        f"IF(is_first, array({inside}, {before}, {between}, {after}), array({inside}))"
    )
    return spans_df.selectExpr("ts_code", f"inline({intervals_sql})")
