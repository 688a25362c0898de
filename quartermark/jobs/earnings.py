"""Jobs that maintain ``period_income``, the table of quarterly earnings per share (EPS).

The table stores its ``Progress`` as a watermark, so an update never skips a day or overwrites newer
results with older data. If filings arrive late for days that are already applied, the update
reprocesses everything from the last rebuild. If no progress is recorded, it first builds the table
from the history before the requested day. The latest update's action for each key, including
skipped forecasts, is logged in ``period_income_changes``. When ``day`` is omitted, it defaults to
the latest date with price data.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import DateLike, to_day
from quartermark.jobs.progress import ONE_DAY, Progress
from quartermark.operators.keyed import upsert
from quartermark.operators.lineage import checkpoint
from quartermark.plans import updates
from quartermark.plans.earnings import CORRECTED, STANDARD, EarningsRules
from quartermark.plans.updates import OnConflict
from quartermark.sources.market import MarketData, Source, open_market
from quartermark.sources.schemas import PERIOD_INCOME, TableSpec, columns
from quartermark.sources.tables import StoredTable
from quartermark.sources.warehouse import Target, Warehouse, open_warehouse

logger = logging.getLogger(__name__)

PERIOD_INCOME_CHANGES = TableSpec(
    "period_income_changes",
    {**PERIOD_INCOME.columns, **columns("action string, ann_date date, step int")},
)


class ForecastConflictError(RuntimeError):
    """Raised when a forecast targets a period that already exists in the table."""


class MixedUnitsError(RuntimeError):
    """Raised when the earnings table mixes total profits with per-share values."""


def rebuild_period_income(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    through: DateLike | None = None,
    rules: EarningsRules = STANDARD,
) -> DataFrame:
    """Rebuild every security's quarterly earnings and forecast ranges, overwriting the table.

    If ``through`` is set, only data available as of that date is used. Incremental updates resume
    from that date, or otherwise from the latest announcement included in the rebuild.
    """
    market = open_market(spark, source)
    progress = Progress.of_rebuild(
        market, None if through is None else to_day(through), rules
    )
    table = open_warehouse(spark, warehouse).table(PERIOD_INCOME)
    table.overwrite(progress.rebuilt(market), **progress.properties)
    return table.read()


def rebuild_period_income_corrected(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    through: DateLike | None = None,
) -> DataFrame:
    """Rebuild the table using the ``CORRECTED`` rules.

    These rules retain quarters that fall between share count records and treat third-quarter
    guidance as year-to-date.
    """
    return rebuild_period_income(
        spark, source, warehouse, through=through, rules=CORRECTED
    )


def update_period_income(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    day: DateLike | None = None,
    rules: EarningsRules = STANDARD,
    on_conflict: OnConflict = "skip",
) -> DataFrame:
    """Apply a day's forecasts, flash reports and statements, in that order, and return the table.

    Days missed since the last update are backfilled first. Under the standard rules, forecast and
    statement rows hold total profit rather than EPS; see ``EarningsRules.per_share_income``.
    """
    market = open_market(spark, source)
    day = market.day_or_last(day)
    update = _EarningsUpdate(
        market.through(day), open_warehouse(spark, warehouse), rules, day
    )
    watermark = update.progress.applied_through
    if day < watermark:
        logger.warning(
            "period_income is already past %s; leaving it as of %s", day, watermark
        )
    else:
        update.advance(on_conflict)
    return update.table.read()


def update_period_income_corrected(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    day: DateLike | None = None,
) -> DataFrame:
    """Apply a day's announcements using the ``CORRECTED`` rules.

    These rules use per-share units and same-year quarters, and preserve each period's own
    forecast range.
    """
    return update_period_income(spark, source, warehouse, day=day, rules=CORRECTED)


def catch_up_updates(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    after: DateLike | None = None,
    through: DateLike | None = None,
    rules: EarningsRules = STANDARD,
) -> DataFrame:
    """Backfill announcements missed since the last update, in date order, and return the table.

    All days are processed in a single pass and committed together. If the table is missing or has
    no recorded progress, it is first rebuilt through the ``after`` date.
    """
    market = open_market(spark, source).through(
        None if through is None else to_day(through)
    )
    warehouse = open_warehouse(spark, warehouse)
    if not Progress.of(warehouse.table(PERIOD_INCOME)):
        if after is None:
            raise ValueError(
                "period_income records no last applied day, so `after` must name it"
            )
        rebuild_period_income(spark, source, warehouse, through=after, rules=rules)

    watermark = Progress.of(warehouse.table(PERIOD_INCOME)).applied_through
    if through is None or to_day(through) >= watermark:
        (latest_ann_date,) = (
            updates.get_announcements(market).agg(F.max("ann_date")).first()
        )
        _EarningsUpdate(
            market, warehouse, rules, max(watermark, latest_ann_date or watermark)
        ).advance("skip")
    return warehouse.table(PERIOD_INCOME).read()


def apply_forecasts(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    day: DateLike | None = None,
    rules: EarningsRules = STANDARD,
    on_conflict: OnConflict = "skip",
) -> DataFrame:
    """Insert a day's forecasts as per-share ranges and return each with the action taken.

    A forecast's ``income`` is a placeholder set to the latest reported profit. Forecasts for
    existing periods are skipped unless ``on_conflict`` is ``replace`` (overwrite the row) or
    ``error`` (raise ``ForecastConflictError``).
    """
    return _apply_step(
        spark, source, warehouse, day, updates.FORECAST, rules, on_conflict
    )


def apply_flash_reports(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    day: DateLike | None = None,
    rules: EarningsRules = STANDARD,
) -> DataFrame:
    """Upsert a day's flash reports as quarterly EPS and return the rows written."""
    return _apply_step(spark, source, warehouse, day, updates.FLASH, rules, "skip")


def apply_statements(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    day: DateLike | None = None,
    rules: EarningsRules = STANDARD,
) -> DataFrame:
    """Upsert a day's statements, reusing the stored forecast range, and return the rows written."""
    return _apply_step(spark, source, warehouse, day, updates.STATEMENT, rules, "skip")


def load_or_rebuild_period_income(
    market: MarketData, warehouse: Warehouse, allow_mixed_units: bool = False
) -> DataFrame:
    """Load the earnings table for valuation, rebuilding it first if it does not exist."""
    table = warehouse.table(PERIOD_INCOME)
    if table.properties.get("mixed_units") and not allow_mixed_units:
        raise MixedUnitsError(f"{table.path} holds undivided profits; rebuild it first")
    return (
        table.read()
        if table.exists
        else rebuild_period_income(market.spark, market, warehouse)
    )


def merge_earnings(
    table: StoredTable, rows: DataFrame, rules: EarningsRules, **properties: Any
) -> None:
    """Upsert earnings rows, flagging the table as ``mixed_units`` if the rules use total profit."""
    table.merge(rows, **_unit_properties(rules), **properties)


def _unit_properties(rules: EarningsRules) -> dict[str, bool]:
    return {} if rules.per_share_income else {"mixed_units": True}


def _apply_step(
    spark: SparkSession,
    source: Source,
    warehouse: Target,
    day: DateLike | None,
    step: int,
    rules: EarningsRules,
    on_conflict: OnConflict,
) -> DataFrame:
    market = open_market(spark, source)
    day = market.day_or_last(day)
    update = _EarningsUpdate(
        market.through(day), open_warehouse(spark, warehouse), rules, day
    )
    return update.apply_step(step, on_conflict).select(*PERIOD_INCOME.columns, "action")


class _EarningsUpdate:
    """An incremental earnings update for one day, computed against the table version it opened."""

    def __init__(
        self, market: MarketData, warehouse: Warehouse, rules: EarningsRules, day: date
    ):
        self.market = market
        self.rules = rules
        self.day = day
        self.table = warehouse.table(PERIOD_INCOME)
        self.journal = warehouse.table(PERIOD_INCOME_CHANGES)
        self.is_new = Progress.of(self.table) is None
        self.progress = Progress.of(self.table) or Progress.before(day, rules)
        if self.is_new:
            self.table.overwrite(
                self.progress.rebuilt(market), **self.progress.properties
            )

    def advance(self, on_conflict: OnConflict) -> None:
        """Apply all unprocessed announcements up to and including ``self.day``."""
        old_progress = self.progress
        new_progress = replace(self.progress, applied_through=self.day)
        count_exprs = (
            F.count_if(progress.reflects()) for progress in (old_progress, new_progress)
        )
        expected_count, total_count = (
            updates.get_announcements(self.market).agg(*count_exprs).first()
        )
        properties = replace(new_progress, filings=total_count).properties
        if not self.is_new and expected_count != old_progress.filings:
            start_date = old_progress.filed_through + ONE_DAY
            logger.warning(
                "period_income may lack late filings; starting again from %s",
                start_date,
            )
            rebuilt_df = checkpoint(old_progress.rebuilt(self.market))
            changes_df = self._stage(
                rebuilt_df, start_date, updates.ALL_STEPS, on_conflict
            )
            merged_df = upsert(
                rebuilt_df, updates.get_final_rows(changes_df), PERIOD_INCOME.keys
            )
            self.table.overwrite(
                merged_df, **_unit_properties(self.rules), **properties
            )
        elif self.day > old_progress.applied_through:
            start_date = old_progress.applied_through + ONE_DAY
            changes_df = self._stage(
                self.table.read(), start_date, updates.ALL_STEPS, on_conflict
            )
            merge_earnings(
                self.table, updates.get_final_rows(changes_df), self.rules, **properties
            )

    def apply_step(self, step: int, on_conflict: OnConflict) -> DataFrame:
        """Apply one filing type for the day without advancing the watermark."""
        self.progress.refuse_earlier(self.day)
        changes_df = self._stage(self.table.read(), self.day, [step], on_conflict)
        # An out-of-order step clears the filing count, forcing the next update to reprocess.
        is_in_order = self.day <= self.progress.applied_through + ONE_DAY
        progress = (
            self.progress if is_in_order else replace(self.progress, filings=None)
        )
        merge_earnings(
            self.table,
            updates.filter_applied_changes(changes_df),
            self.rules,
            **progress.properties,
        )
        return changes_df

    def _stage(
        self,
        existing_df: DataFrame,
        start_date: date,
        steps: Collection[int],
        on_conflict: OnConflict,
    ) -> DataFrame:
        """Write and return the change log for ``existing_df`` from ``start_date`` onward."""
        if on_conflict not in get_args(OnConflict):
            raise ValueError(f"on_conflict must be one of {get_args(OnConflict)}")
        changes_df = updates.replay(
            self.market,
            existing_df,
            since=start_date,
            steps=steps,
            rules=self.rules,
            on_conflict=on_conflict,
        )
        is_conflict = F.col("action") == "skipped"
        if on_conflict == "error":
            changes_df = checkpoint(changes_df)
            if conflict := changes_df.where(is_conflict).first():
                raise ForecastConflictError(
                    f"{conflict.ts_code} already has {conflict.period}"
                )

        self.journal.overwrite(changes_df)
        changes_df = self.journal.read()
        if updates.FORECAST in steps and (
            conflict_count := changes_df.where(is_conflict).count()
        ):
            logger.warning(
                "Skipped %d forecasts for stored periods; see %s",
                conflict_count,
                self.journal.path,
            )
        return changes_df
