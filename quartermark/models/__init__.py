"""Models fitted to market data: valuation curves, predictive models and style clustering."""
