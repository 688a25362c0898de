"""Quarterly earnings and equity valuation jobs for Apache Spark."""

from quartermark.functions.valuation import ValuationModel
from quartermark.plans.earnings import CORRECTED, STANDARD, EarningsRules
from quartermark.session import build_session
from quartermark.sources.market import MarketData
from quartermark.sources.warehouse import Warehouse

__all__ = [
    "CORRECTED",
    "STANDARD",
    "EarningsRules",
    "MarketData",
    "ValuationModel",
    "Warehouse",
    "build_session",
]
