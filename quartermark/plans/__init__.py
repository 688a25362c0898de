"""Earnings and valuation logic as DataFrame transformations. These do not publish tables."""
