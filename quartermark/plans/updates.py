"""Apply announcements to the earnings table for any number of days in one query plan.

Each day has three steps: forecasts insert new periods, then flash reports and finally statements
upsert their periods' rows. Each step depends on the previous step's result, but no loop over days
is needed. A row's income never depends on the table, and its band either comes from its own
forecast or is copied from the latest stored period. That band changes only when a forecast writes
the latest period, since any other write copies it unchanged. Cumulative windows over a security's
announcements can therefore compute the result of every step at once.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import date_literal
from quartermark.functions.fiscal import (
    FEED_UNIT,
    INTERIM_QUARTERS,
    prior_quarters_profit,
    fiscal_quarter,
)
from quartermark.operators.asof import asof_join
from quartermark.operators.keyed import max_row_per_key, union_by_name
from quartermark.operators.windows import CUMULATIVE_FRAME
from quartermark.plans import histories
from quartermark.plans.earnings import STANDARD, EarningsRules
from quartermark.sources.market import MarketData
from quartermark.sources.schemas import PERIOD_INCOME

# The daily steps in execution order, and the filing type that each applies.
FORECAST, FLASH, STATEMENT = ALL_STEPS = (1, 2, 3)
STEP_SOURCES = ("forecast", "express", "statement")

# How to handle a forecast whose period already exists in the table.
OnConflict = Literal["skip", "replace", "error"]

ANNOUNCEMENT_KEYS = ("ts_code", "period", "ann_date", "step")


def replay(
    market: MarketData,
    stored: DataFrame | None = None,
    *,
    since: date | None = None,
    steps: Collection[int] = ALL_STEPS,
    rules: EarningsRules = STANDARD,
    on_conflict: OnConflict = "skip",
) -> DataFrame:
    """Apply announcements dated on or after ``since`` to the ``stored`` earnings rows.

    Returns one row per announcement with its ``ann_date`` and ``step``, the resulting earnings
    values, and its ``action``: ``inserted``, ``replaced`` or ``skipped``.
    """
    proposed_df = _build_proposed_updates(market, since, steps, rules)
    if since and stored is not None:
        stored = _filter_to_announcing_securities(stored, market, since, steps)
    return resolve_merge_actions(proposed_df, stored, rules, on_conflict).where(
        F.col("step").isNotNull()
    )


def build_updated_table(
    market: MarketData, stored: DataFrame, since: date, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Build the full earnings table after ``replay``, in one pass over the ``stored`` rows."""
    return get_final_rows(
        resolve_merge_actions(
            _build_proposed_updates(market, since, ALL_STEPS, rules), stored, rules
        )
    )


def _build_proposed_updates(
    market: MarketData, since: date | None, steps: Collection[int], rules: EarningsRules
) -> DataFrame:
    should_apply = F.col("step").isin(*steps)
    filings_df = get_announcements(market)
    if since:
        should_apply &= F.col("ann_date") >= date_literal(since)
    # Statements that are not applied are still needed for prior-quarter profits.
    filings_df = deduplicate_announcements(
        filings_df.where(should_apply | (F.col("step") == STATEMENT))
    )
    if since:
        filings_df = _filter_to_announcing_securities(filings_df, market, since, steps)
    if set(steps) == {STATEMENT} and not rules.per_share_income:
        # No per-share values are needed, so skip the share count feed, by far the largest input.
        filings_df = filings_df.withColumn("total_share", F.lit(None).cast("double"))
    else:
        filings_df = with_shares_as_of_announcement(
            filings_df, market, [since] if since else []
        )
    return compute_proposed_rows(filings_df, rules).where(should_apply)


def _filter_to_announcing_securities(
    df: DataFrame, market: MarketData, since: date, steps: Collection[int]
) -> DataFrame:
    """Keep only securities with matching announcements, so downstream windows skip the rest."""
    filers_df = (
        get_announcements(market, since)
        .where(F.col("step").isin(*steps))
        .select("ts_code")
    )
    return df.join(filers_df.distinct(), "ts_code", "left_semi")


def get_announcements(market: MarketData, since: date | None = None) -> DataFrame:
    """Union the three filing feeds, with ``profit`` or its bounds in currency units."""

    def normalize_feed(df: DataFrame, step: int, **value_cols: Column) -> DataFrame:
        keyed_df = df.withColumns(
            {"period": F.col("end_date"), "step": F.lit(step), **value_cols}
        )
        return keyed_df.select(*ANNOUNCEMENT_KEYS, *value_cols)

    return union_by_name(
        [
            normalize_feed(
                market.statements(since=since),
                STATEMENT,
                profit=F.col("n_income_attr_p"),
            ),
            normalize_feed(
                market.table("express", since=since), FLASH, profit=F.col("n_income")
            ),
            normalize_feed(
                market.table("forecast", since=since),
                FORECAST,
                profit_l=F.col("net_profit_min") * FEED_UNIT,
                profit_u=F.col("net_profit_max") * FEED_UNIT,
            ),
        ]
    )


def deduplicate_announcements(filings_df: DataFrame) -> DataFrame:
    """Deduplicate filings by type, security, period and date, keeping the maximum row."""
    return max_row_per_key(filings_df, ANNOUNCEMENT_KEYS)


def with_shares_as_of_announcement(
    filings_df: DataFrame, market: MarketData, days: Sequence[date] = ()
) -> DataFrame:
    """Add ``total_share`` as of each filing's announcement date.

    Pass ``days`` if the value is needed only for filings on those days or after the last of them.
    """
    share_counts = histories.get_total_share_history(market).thinned_for(days)
    return asof_join(filings_df, share_counts, "ann_date").drop("share_date")


def compute_proposed_rows(
    filings_df: DataFrame, rules: EarningsRules = STANDARD
) -> DataFrame:
    """Compute each filing's income, and each forecast's band, as of its announcement date."""
    quarter = fiscal_quarter("period")

    def get_latest_profit(condition: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy("ts_code", *partition_cols).orderBy("ann_date")
        cumulative_window = window.rangeBetween(*CUMULATIVE_FRAME)
        version = F.struct("period", "ann_date", "profit")
        statement = F.when((F.col("step") == STATEMENT) & condition, version)
        return F.max(statement).over(cumulative_window)["profit"]

    year_cols = [F.year("period")] if rules.same_year_quarters else []
    interim_profits = [
        get_latest_profit(quarter == q, *year_cols) for q in INTERIM_QUARTERS
    ]
    enriched_df = filings_df.withColumns(
        {
            "earlier": prior_quarters_profit(
                quarter, interim_profits, rules.cumulative_q3
            ),
            "placeholder": get_latest_profit(F.lit(True)),
        }
    )

    def compute_quarterly_eps(ytd_col: str) -> Column:
        return F.try_divide(F.col(ytd_col) - F.col("earlier"), "total_share")

    profit = F.when(F.col("step") == FORECAST, F.col("placeholder")).otherwise(
        F.col("profit")
    )
    if rules.per_share_income:
        profit = F.try_divide(profit, "total_share")
    income = F.when(F.col("step") == FLASH, compute_quarterly_eps("profit")).otherwise(
        profit
    )
    return enriched_df.select(
        *ANNOUNCEMENT_KEYS,
        income.alias("income"),
        compute_quarterly_eps("profit_l").alias("income_l"),
        compute_quarterly_eps("profit_u").alias("income_u"),
    )


def resolve_merge_actions(
    proposed_df: DataFrame,
    stored: DataFrame | None = None,
    rules: EarningsRules = STANDARD,
    on_conflict: OnConflict = "skip",
) -> DataFrame:
    """Resolve each proposed row's ``action``, and the band flash reports and statements inherit.

    Stored rows pass through. Their date and step are null, so they sort before all announcements.
    """
    events_df = proposed_df if stored is None else union_by_name([proposed_df, stored])
    period_window = Window.partitionBy("ts_code", "period").orderBy("ann_date", "step")
    security_window = Window.partitionBy("ts_code").orderBy(
        "ann_date", "step", "period"
    )

    is_forecast = F.col("step") == FORECAST
    action = (
        F.when(F.row_number().over(period_window) == 1, "inserted")
        .when(is_forecast, "replaced" if on_conflict == "replace" else "skipped")
        .otherwise("replaced")
    )
    events_df = events_df.repartition("ts_code").withColumn("action", action)

    row_band = F.struct("income_l", "income_u")
    is_band_source = F.col("step").isNull() | (
        is_forecast & (F.col("action") != "skipped")
    )
    band_window = (
        period_window if rules.own_period_band else security_window
    ).rowsBetween(*CUMULATIVE_FRAME)
    events_df = events_df.withColumn(
        "is_newest", F.col("period") == F.max("period").over(band_window)
    )
    stored_band = F.last(
        F.when(is_band_source & F.col("is_newest"), row_band), ignorenulls=True
    )
    band = F.when(F.col("step") > FORECAST, stored_band.over(band_window)).otherwise(
        row_band
    )
    return events_df.withColumn("band", band).select(
        *ANNOUNCEMENT_KEYS, "income", "band.*", "action"
    )


def filter_applied_changes(changes_df: DataFrame) -> DataFrame:
    """Filter out skipped changes and drop the ``action`` column."""
    return changes_df.where(F.col("action") != "skipped").drop("action")


def get_final_rows(changes_df: DataFrame) -> DataFrame:
    """Return the latest applied change per security and period as a ``period_income`` row."""
    latest_df = max_row_per_key(
        filter_applied_changes(changes_df), PERIOD_INCOME.keys, by=("ann_date", "step")
    )
    return PERIOD_INCOME.bind(latest_df)
