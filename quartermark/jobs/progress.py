"""Watermarks and rebuild metadata for the earnings table, committed together with its data."""

from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.functions.dates import date_literal, to_day
from quartermark.operators.keyed import union_by_name
from quartermark.plans.earnings import EarningsRules, build_period_income
from quartermark.plans.updates import FLASH
from quartermark.sources.market import FILING_FEEDS, MarketData
from quartermark.sources.tables import StoredTable

ONE_DAY = timedelta(days=1)

_WATERMARK_KEYS = ("filed_through", "traded_through", "applied_through")


class StaleDayError(ValueError):
    """Raised when a job's run date is earlier than the earnings table's watermark."""


@dataclass(frozen=True)
class Progress:
    """State of the last rebuild and later updates, sufficient to recompute any security's rows.

    Attributes:
        filed_through: The last announcement date included in the rebuild.
        traded_through: The last share count date included in the rebuild.
        applied_through: The last announcement date applied to the table.
        rebuild_rules: The rules used for the rebuild.
        filings: The number of filings processed, if known. A different count in the feeds for the
            same dates indicates late-arriving filings.
    """

    filed_through: date
    traded_through: date
    applied_through: date
    rebuild_rules: EarningsRules
    filings: int | None = None

    @classmethod
    def of(cls, table: StoredTable) -> "Progress | None":
        """Read a table's progress; None if the table is missing or only written by a stream."""
        if not (metadata := table.properties.get("progress")):
            return None
        watermarks = (to_day(metadata[key]) for key in _WATERMARK_KEYS)
        return cls(
            *watermarks, EarningsRules(**metadata["rebuild_rules"]), metadata["filings"]
        )

    @classmethod
    def of_rebuild(
        cls, market: MarketData, as_of: date | None, rules: EarningsRules
    ) -> "Progress":
        """Return the progress for a rebuild through ``as_of``, or the feeds' latest dates."""
        snapshot = market.through(as_of)
        feeds = [snapshot.statements(), snapshot.table("forecast")]
        if as_of:
            return cls(as_of, as_of, as_of, rules, union_by_name(feeds).count())
        combined = union_by_name([*feeds, snapshot.table("dailybasic")])
        stats = combined.agg(
            F.max("ann_date"), F.max("trade_date"), F.count("ann_date")
        )
        last_filed, last_traded, filing_count = stats.first()
        return cls(
            last_filed or date.min,
            last_traded or date.min,
            last_filed or date.min,
            rules,
            filing_count,
        )

    @classmethod
    def before(cls, day: date, rules: EarningsRules) -> "Progress":
        """Return initial progress covering filings before ``day`` and share counts through it."""
        return cls(day - ONE_DAY, day, day - ONE_DAY, rules)

    @property
    def properties(self) -> dict[str, Any]:
        """The progress serialized as table properties."""
        return {
            "progress": asdict(self)
            | {key: str(getattr(self, key)) for key in _WATERMARK_KEYS}
        }

    def rebuilt(self, market: MarketData) -> DataFrame:
        """Recompute the rebuild's rows from current feed data, up to the rebuild's watermarks."""
        snapshot = market.through(self.filed_through, FILING_FEEDS)
        snapshot = snapshot.through(self.traded_through, ["dailybasic"])
        return build_period_income(snapshot, self.rebuild_rules)

    def reflects(self) -> Column:
        """Check whether an announcement should already be applied. Rebuilds skip flash reports."""
        ann_date = F.col("ann_date")
        is_eligible = (F.col("step") != FLASH) | (
            ann_date > date_literal(self.filed_through)
        )
        return is_eligible & (ann_date <= date_literal(self.applied_through))

    def refuse_earlier(self, day: date) -> None:
        """Raise StaleDayError if ``day`` is earlier than the ``applied_through`` watermark."""
        if day < self.applied_through:
            raise StaleDayError(
                f"period_income is as of {self.applied_through}, after {day}"
            )
