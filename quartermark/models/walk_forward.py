"""Walk-forward monthly return model, trained only on completed months."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import month_number, next_date_on_or_after
from quartermark.functions.dealings import signed_volume
from quartermark.functions.ratios import clamp, relative_change
from quartermark.operators.asof import History
from quartermark.operators.lineage import broadcast_if_small, checkpoint
from quartermark.operators.ranking import Ranking, with_ranks
from quartermark.operators.windows import value_at_offset
from quartermark.plans import histories, point_in_time
from quartermark.plans.universe import with_sector
from quartermark.sources.market import MarketData, Source, open_market

_LABEL_COLUMNS = ("rebalance_date", "ts_code", "sector", "forward_return")

# Clip monthly returns to this magnitude for training, since an unadjusted split looks like a crash.
_MAX_RETURN = 0.4


def walk_forward_return_model(
    spark: SparkSession, source: Source, *, ridge: float = 0.1
) -> DataFrame:
    """Rank the securities quoted at each month end by predicted one-month forward return.

    Each month has its own ridge regression on valuation, momentum and ownership signals, trained
    on all earlier month ends. ``place`` 1 has the highest prediction. ``forward_return`` is the
    realized return, and is null for the current, incomplete month. Predictions are 0 while
    ``training_rows`` is 0.
    """
    examples = build_signal_table(open_market(spark, source))
    signal_cols = examples.drop(*_LABEL_COLUMNS).columns
    models = _fit_monthly_models(examples, signal_cols, ridge)

    weights = F.col("weights")
    terms = (
        weights[index] * F.col(name) for index, name in enumerate(signal_cols, start=1)
    )
    # Safe to broadcast: there is only one model per calendar month.
    scored = examples.join(F.broadcast(models), "rebalance_date").select(
        *_LABEL_COLUMNS,
        "training_rows",
        reduce(add, terms, weights[0]).alias("predicted_return"),
    )
    ranked = with_ranks(
        scored.withColumn("shortfall", -F.col("predicted_return")),
        ["rebalance_date"],
        {"rank": Ranking("shortfall", then_by=("ts_code",))},
    )
    return ranked.select(
        "rebalance_date",
        "ts_code",
        "sector",
        "training_rows",
        "predicted_return",
        F.col("rank.through").alias("place"),
        "forward_return",
    )


def build_signal_table(market: MarketData) -> DataFrame:
    """Build month-end signals demeaned by sector, filling nulls with 0 (the sector mean)."""
    month_ends = market.calendar.month_ends()
    monthly_holder_trades = (
        market.table("stk_holdertrade")
        .groupBy(
            "ts_code", next_date_on_or_after("ann_date", month_ends).alias("dealt_by")
        )
        .agg(F.sum(signed_volume()).alias("net_volume"))
    )
    inputs = [
        *point_in_time.get_valuation_inputs(market),
        histories.pledges(market),
        histories.get_holder_count_history(market).where(F.col("holder_number") > 0),
        History(monthly_holder_trades, "dealt_by", is_reduced=True),
    ]
    snapshots = point_in_time.with_valuation(
        point_in_time.build_month_end_timeline(market, inputs)
    )
    signals = _raw_signals()
    quoted = (
        snapshots.withColumn("month", month_number("trade_date"))
        .withColumns(signals)
        .where(point_in_time.is_traded_on(month_ends))
        .withColumnRenamed("trade_date", "rebalance_date")
    )
    peer_group_key = F.struct("rebalance_date", "sector").alias("peers")
    raw = checkpoint(
        with_sector(quoted, market).select(*_LABEL_COLUMNS, peer_group_key, *signals)
    )
    sector_means = raw.groupBy("peers").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in signals)
    )
    demeaned_cols = [
        (F.col(name) - F.col(f"mean_{name}")).alias(name) for name in signals
    ]
    demeaned = raw.join(broadcast_if_small(sector_means), "peers").select(
        *_LABEL_COLUMNS, *demeaned_cols
    )
    return demeaned.fillna(0.0, list(signals))


def _raw_signals() -> dict[str, Column]:
    """Return the raw signal expressions, bounded so that a single outlier cannot dominate a fit."""

    def clipped_change(column: str, months: int) -> Column:
        lagged = value_at_offset(column, "ts_code", "month", -months)
        return clamp(relative_change(F.col(column), lagged), -0.5, 0.5)

    monthly_net_volume = F.when(
        F.col("dealt_by") == F.col("trade_date"), F.col("net_volume")
    ).otherwise(0.0)
    return {
        "upside": clamp(F.col("pd"), -2.0, 2.0),
        "earnings_yield": clamp(F.try_divide("trailing_eps", "price"), -0.25, 0.25),
        "size": F.ln("ci_market_value"),
        "margin": clamp(F.col("grossprofit_margin"), 0.0, 1.0),
        "momentum_1m": clipped_change("price", 1),
        "momentum_3m": clipped_change("price", 3),
        "pledged": clamp(F.col("pledge_ratio") / 100, 0.0, 1.0),
        "holder_change_3m": clipped_change("holder_number", 3),
        "net_buying": clamp(
            F.try_divide(monthly_net_volume, "float_share"), -0.02, 0.02
        ),
    }


def _fit_monthly_models(
    examples: DataFrame, signal_cols: Sequence[str], ridge: float
) -> DataFrame:
    """Return one row per month with ``weights`` (intercept first) fitted on all earlier months.

    A single pass aggregates each month's cross products. Their cumulative sums form the normal
    equations for every expanding training window.
    """
    target = clamp(F.col("forward_return"), -_MAX_RETURN, _MAX_RETURN)
    variables = [F.lit(1.0), *map(F.col, signal_cols), target]
    has_target = target.isNotNull()
    cross_products = [
        F.sum(F.when(has_target, left * right).otherwise(0.0))
        for left, right in combinations_with_replacement(variables, 2)
    ]
    monthly_sums = (
        examples.groupBy("rebalance_date").agg(F.array(*cross_products)).collect()
    )

    upper_gram = np.zeros((len(variables), len(variables)))
    models: list[tuple[date, int, list[float]]] = []
    for month, sums in sorted(monthly_sums):
        weights = (
            _solve_ridge(upper_gram, ridge)
            if upper_gram[0, 0]
            else [0.0] * (1 + len(signal_cols))
        )
        models.append((month, int(upper_gram[0, 0]), weights))
        upper_gram[np.triu_indices(len(variables))] += sums

    schema = pa.schema(
        {
            "rebalance_date": pa.date32(),
            "training_rows": pa.int64(),
            "weights": pa.list_(pa.float64()),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, model)) for model in models], schema
    )
    return examples.sparkSession.createDataFrame(table)


def _solve_ridge(upper_gram: np.ndarray, ridge: float) -> list[float]:
    """Solve ridge regression on standardized signals, leaving the intercept unpenalized."""
    gram = upper_gram + np.triu(upper_gram, 1).T
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    scales = np.sqrt(np.diag(xtx))
    # Avoid amplifying floating-point noise in signals that have had no variance so far.
    scales[scales < 1e-10] = 1.0
    penalty = np.diag([0.0] + [ridge] * (len(scales) - 1))
    standardized = xtx / np.outer(scales, scales) + penalty
    return (np.linalg.solve(standardized, xty / scales) / scales).tolist()
