"""Valuation model: a P/E multiple adjusted for size and margin, applied to trailing earnings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market values are reported in units of 100 million.
MARKET_VALUE_UNIT = 1e8


def float_market_value(price: Column, float_share: Column) -> Column:
    """Return the market value of the tradable shares, in units of ``MARKET_VALUE_UNIT``."""
    return price * float_share / MARKET_VALUE_UNIT


@dataclass(frozen=True)
class ValuationModel:
    """Parameters of the valuation model.

    A company with a float market value of ``base_size`` has a target P/E of ``base_pe``. Each
    ``size_step``-fold increase in size multiplies that by ``decay``. Each percentage point of gross
    margin above ``margin_pivot`` adds one percent, and each point below subtracts one percent.

    The low and high trailing earnings estimates substitute the forecast band of the period that is
    ``band_rank`` periods before the latest.
    """

    base_pe: float = 30.0
    decay: float = 0.9
    size_step: float = 1.5
    base_size: float = 9.0
    margin_pivot: float = 0.3
    band_rank: int = 1

    def size_steps(self, market_value: Column) -> Column:
        """Return the log-scale steps above ``base_size``; null for a non-positive market value."""
        return F.log(float(self.size_step), market_value / self.base_size)

    def size_adjusted_pe(self, market_value: Column) -> Column:
        """Return the target P/E for a company with the given market value."""
        return self.base_pe * F.pow(F.lit(self.decay), self.size_steps(market_value))

    def excess_margin(self, margin: Column) -> Column:
        """Return the gross margin, given as a fraction, minus ``margin_pivot``."""
        return margin - self.margin_pivot

    def margin_coefficient(self, margin: Column) -> Column:
        """Return the gross margin adjustment factor for the P/E. The result is not clamped."""
        return 1 + self.excess_margin(margin)


DEFAULT_MODEL = ValuationModel()
