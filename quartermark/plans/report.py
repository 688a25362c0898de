"""Build the valuation report for a single day or a date range in one query plan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike, date_literal, is_in_dates, to_day
from quartermark.functions.ratios import relative_change
from quartermark.functions.valuation import (
    DEFAULT_MODEL,
    ValuationModel,
    float_market_value,
)
from quartermark.operators.asof import History, get_latest_rows, build_timeline
from quartermark.operators.sizing import SPAN_DAYS, SlicePlan, spread, task_count
from quartermark.plans import histories
from quartermark.plans.earnings import build_period_income, trailing_earnings
from quartermark.plans.prices import past_return_columns
from quartermark.plans.universe import get_labelled_securities
from quartermark.sources.market import MarketData
from quartermark.sources.schemas import REPORT_STAT

# Minimum row estimate per security and input when sizing tasks, even for a single-day panel.
_ROWS_PER_INPUT = 6


def get_report_days(
    market: MarketData,
    start: DateLike,
    end: DateLike | None = None,
    *,
    open_only: bool = False,
) -> Sequence[date]:
    """Return the calendar days from ``start`` through ``end`` (default: the latest price date)."""
    start = to_day(start)
    end = market.last_day() if end is None else to_day(end)
    return market.calendar.between(start, end, open_only=open_only) if end else []


def build_report(
    market: MarketData,
    period_income_df: DataFrame,
    days: Sequence[date],
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Build the ``report_stat`` rows for every security on each of the sorted ``days``.

    The output is partitioned for writing, with a few consecutive days per task. This keeps a
    security's rows adjacent in the shuffle, so their repeated inputs and labels compress well.
    The valuation columns are computed after the shuffle.
    """
    market_as_of = market.through(max(days, default=None))
    inputs = [
        trailing_earnings(period_income_df, model.band_rank),
        histories.share_counts(market_as_of).read_on(days[:1]),
        histories.indicators(market_as_of),
        *histories.get_ownership_histories(market_as_of, min(days, default=None)),
    ]
    panel_df = build_panel(market_as_of, days, inputs, defaults.HORIZONS)
    # Co-partition the labels with the panel, or Spark may shuffle it into their few partitions.
    estimated_rows = _estimate_panel_rows(market, days, inputs, defaults.HORIZONS)
    labels_df = spread(get_labelled_securities(market), ["ts_code"], estimated_rows)
    # Every row has labels. A left join stops Spark from broadcasting an underestimated panel.
    panel_df = panel_df.join(labels_df, "ts_code", "left")
    return REPORT_STAT.bind(
        with_fair_values(_repartition_by_date_range(panel_df, market, days), model)
    )


def build_valuation_panel(
    market: MarketData,
    days: Sequence[date],
    horizons: Sequence[int] = (),
    model: ValuationModel = DEFAULT_MODEL,
) -> DataFrame:
    """Build only the report's valuation and momentum columns, using recomputed earnings."""
    last_day = max(days, default=date.max)
    inputs = valuation_inputs(market, build_period_income(market), last_day, model)
    return with_fair_values(
        build_panel(market.through(last_day), days, inputs, horizons), model
    )


def build_valuation_snapshot(
    market: MarketData, day: date, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Build only the report's valuation columns for one day, using recomputed earnings."""
    inputs = valuation_inputs(market, build_period_income(market), day, model)
    snapshot_df = build_snapshot(
        market, [histories.prices(market.through(day)), *inputs]
    )
    return with_fair_values(snapshot_df, model)


def valuation_inputs(
    market: MarketData,
    period_income_df: DataFrame,
    as_of_date: date,
    model: ValuationModel,
) -> list[History]:
    """Return the trailing earnings, share count and margin histories through ``as_of_date``."""
    market_as_of = market.through(as_of_date)
    ended_periods_df = period_income_df.where(
        F.col("period") <= date_literal(as_of_date)
    )
    return [
        trailing_earnings(ended_periods_df, model.band_rank),
        histories.share_counts(market_as_of),
        histories.get_margin_history(market_as_of),
    ]


def build_snapshot(market: MarketData, inputs: Sequence[History]) -> DataFrame:
    """Left join the security master to each input's latest row per security."""
    return market.table("basic").join(get_latest_rows(inputs), "ts_code", "left")


def build_panel(
    market: MarketData,
    days: Sequence[date],
    inputs: Sequence[History],
    horizons: Sequence[int] = (),
) -> DataFrame:
    """Build one row per security and ``report_date`` with as-of price, inputs and past returns.

    History before the first day is reduced to a few rows per security before the shuffle, except
    for the closes used as base prices for returns. Days without changes are forward-filled after
    the shuffle, so the full security-by-date grid is never shuffled.
    """
    first_day, last_day = (days[0], days[-1]) if days else (date.max, date.max)
    required_days = sorted({*days, *market.calendar.lookback_days(days, horizons)})
    lookback_days = [day for day in required_days if day < first_day]
    listings_df = market.securities().withColumn("listed", F.lit(first_day))
    timeline_df = build_timeline(
        [
            History(listings_df, "listed", is_reduced=True),
            histories.prices(market).read_on([*lookback_days, first_day]),
            *(history.thinned_for(days) for history in inputs),
        ],
        expected_rows=_estimate_panel_rows(market, days, inputs, horizons),
    )

    valid_from = F.col("valid_from")
    report_date = F.col("report_date")
    is_lookback = valid_from < first_day
    in_range = F.col("listed").isNotNull() & (valid_from <= last_day)
    fill_end = F.when(is_lookback, valid_from).otherwise(
        F.least("valid_to", F.lit(last_day))
    )
    df = timeline_df.where(is_lookback | in_range).withColumn(
        "report_date", F.explode(F.sequence(valid_from, fill_end))
    )
    df = df.join(
        F.broadcast(market.calendar.table(required_days, "report_date")), "report_date"
    )
    has_same_day_close = F.col("is_open") & (F.col("price_date") == report_date)
    return_cols = past_return_columns(
        F.when(has_same_day_close, F.col("price")), horizons
    )
    return df.withColumns(return_cols).where(is_in_dates("report_date", days))


def with_size_multiple(
    df: DataFrame, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Add the float market value ``ci_market_value`` and the size-adjusted P/E ``pe_fix``."""
    market_value = float_market_value(F.col("price"), F.col("float_share"))
    return df.withColumns(
        {
            "ci_market_value": market_value,
            "pe_fix": model.size_adjusted_pe(market_value),
        }
    )


def with_margin_coefficient(
    df: DataFrame, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Add the excess margin ``cust_parm_1`` and the margin coefficient ``co``."""
    margin = F.col("grossprofit_margin")
    return df.withColumns(
        {
            "cust_parm_1": model.excess_margin(margin),
            "co": model.margin_coefficient(margin),
        }
    )


def with_target_multiple(
    df: DataFrame, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Add the size- and margin-adjusted target P/E ``co_pe`` and its intermediate columns."""
    df = with_margin_coefficient(with_size_multiple(df, model), model)
    return df.withColumn("co_pe", F.col("pe_fix") * F.col("co"))


def fair_value_columns(
    eps_col: str, pe_col: str, value_col: str, upside_col: str
) -> dict[str, Column]:
    """Build the current P/E, fair value and upside from ``eps_col``, keyed by the given names."""
    fair_value = F.col("co_pe") * F.col(eps_col)
    return {
        pe_col: F.try_divide("price", eps_col),
        value_col: fair_value,
        upside_col: relative_change(fair_value, F.col("price")),
    }


def fair_value_band_columns() -> dict[str, Column]:
    """Build the report's nine valuation columns for middle, low and high trailing earnings."""
    return (
        fair_value_columns("sum_pre_quarter", "curr_pe", "val_m", "pd")
        | fair_value_columns("eps_l", "curr_pe_l", "val_l", "pd_l")
        | fair_value_columns("eps_u", "curr_pe_u", "val_u", "pd_u")
    )


def with_fair_values(df: DataFrame, model: ValuationModel = DEFAULT_MODEL) -> DataFrame:
    """Add all valuation columns, given price, float shares, margin and trailing earnings."""
    return with_target_multiple(df, model).withColumns(fair_value_band_columns())


def _estimate_panel_rows(
    market: MarketData,
    days: Sequence[date],
    inputs: Sequence[History],
    horizons: Sequence[int],
) -> int:
    """Estimate the panel's row count for task sizing."""
    required_days = {*days, *market.calendar.lookback_days(days, horizons)}
    return market.row_count("basic") * max(
        len(required_days), _ROWS_PER_INPUT * len(inputs)
    )


def _repartition_by_date_range(
    df: DataFrame, market: MarketData, days: Sequence[date]
) -> DataFrame:
    """Repartition a panel by date range, and also by security if it is too large for one task."""
    security_count = market.row_count("basic")
    if task_count(market.spark, security_count * len(days)) == 1:
        date_bucket = F.expr(f"unix_date(report_date) DIV {SPAN_DAYS}")
        return df.withColumn("span", date_bucket).hint("rebalance", "span")
    slices = SlicePlan(market.spark, dict.fromkeys(days, security_count))
    return slices.of_points(df, "ts_code", "report_date").repartitionById(
        slices.count, "slice"
    )
