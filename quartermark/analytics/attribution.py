"""Attribution of month-over-month changes in a security's upside."""

from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import lookup_date
from quartermark.functions.ratios import relative_change
from quartermark.functions.valuation import (
    DEFAULT_MODEL,
    ValuationModel,
    float_market_value,
)
from quartermark.plans import point_in_time
from quartermark.sources.market import Source, open_market

# Maps each input factor of the upside to the output column for its effect.
_EFFECT_COLUMNS = {
    "price": "price_effect",
    "float_share": "shares_effect",
    "co": "margin_effect",
    "trailing_eps": "earnings_effect",
}


def upside_attribution(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Decompose each monthly change in upside into price, float, margin and earnings effects.

    A factor's effect is its Shapley value: the change in upside from updating it to its new value,
    averaged over all update orders. The effects sum to ``new_pd - old_pd``, and an unchanged
    factor has zero effect. A security must have a non-null upside at both month ends.
    """
    market = open_market(spark, source)
    month_ends = market.calendar.month_ends()
    valuations = point_in_time.compute_valuations(market, month_ends, model).where(
        F.col("pd").isNotNull()
    )
    state = F.struct("trade_date", "pd", *_EFFECT_COLUMNS)
    prev_state = F.lag(state).over(Window.partitionBy("ts_code").orderBy("trade_date"))
    month_pairs = valuations.select(
        "ts_code", state.alias("new"), prev_state.alias("old")
    ).where(
        lookup_date("old.trade_date", dict(pairwise(month_ends)))
        == F.col("new.trade_date")
    )

    def compute_upside(updated: frozenset[str]) -> Column:
        price, shares, co, eps = (
            F.col("new" if n in updated else "old")[n] for n in _EFFECT_COLUMNS
        )
        multiple = model.size_adjusted_pe(float_market_value(price, shares)) * co
        return relative_change(multiple * eps, price)

    n_factors = len(_EFFECT_COLUMNS)
    subsets = (
        subset
        for size in range(n_factors + 1)
        for subset in combinations(_EFFECT_COLUMNS, size)
    )
    upside_cols = {
        frozenset(subset): f"upside_{index}" for index, subset in enumerate(subsets)
    }

    def compute_shapley_value(factor: str) -> Column:
        return sum(
            (F.col(upside_cols[subset | {factor}]) - F.col(name))
            / (n_factors * comb(n_factors - 1, len(subset)))
            for subset, name in upside_cols.items()
            if factor not in subset
        )

    return month_pairs.withColumns(
        {name: compute_upside(subset) for subset, name in upside_cols.items()}
    ).select(
        F.col("new.trade_date").alias("rebalance_date"),
        "ts_code",
        F.col("old.pd").alias("old_pd"),
        F.col("new.pd").alias("new_pd"),
        *(
            compute_shapley_value(factor).alias(name)
            for factor, name in _EFFECT_COLUMNS.items()
        ),
    )
