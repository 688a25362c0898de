"""Grouped regressions. Spark aggregates the data points, and fits are solved from the sums."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.functions.ratios import clamp
from quartermark.operators.keyed import union_by_name, top_n_per_key
from quartermark.operators.lineage import BROADCAST_ROWS, broadcast_if_small, checkpoint
from quartermark.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Weight of outliers in the Hessian for each candidate step. 1 gives a reweighted least-squares
# step, which always reduces the loss. Near 0 gives a Newton step, exact once outliers are known.
_DAMPING_FACTORS = (1.0, 1e-1, 1e-2, 1e-9)

# A fit has converged when the mean gradient of its loss is within this tolerance.
_GRADIENT_TOLERANCE = 1e-10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


def least_squares_slope(x: str, y: str) -> Column:
    """Aggregate to the least-squares slope, or null if ``x`` has fewer than two distinct values."""
    return F.when(F.min(x) < F.max(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def fit_huber_regression(
    points_df: DataFrame,
    keys: Sequence[str],
    delta: float,
    min_points: int,
    max_passes: int = 200,
) -> DataFrame:
    """Fit a line of ``y`` on ``x`` per group, minimizing the Huber loss with threshold ``delta``.

    Returns the keys, ``points``, ``intercept``, ``slope`` and the total ``loss``. Each iteration
    evaluates a few candidate steps for every unconverged group and keeps the best one.
    Raises ConvergenceError if any group has not converged after ``max_passes`` iterations.
    """
    points_df = checkpoint(points_df.select(F.struct(*keys).alias("group"), "x", "y"))
    initial_fit = F.struct(
        F.avg("y").alias("level"), least_squares_slope("x", "y").alias("slope")
    )
    unconverged_df = checkpoint(
        points_df.groupBy("group")
        .agg(
            F.count("*").alias("points"),
            F.avg("x").alias("centre"),
            F.stddev_pop("x").alias("spread"),
            F.array(initial_fit).alias("trials"),
        )
        .where(
            (F.col("points") >= min_points) & F.col("trials")[0]["slope"].isNotNull()
        )
    )
    agg_exprs = _huber_sums(delta)
    gradient_norm = F.hypot("pull_0", F.col("pull_1") / F.col("spread")) / F.col(
        "points"
    )
    next_trials = F.array(*(_huber_step(damping) for damping in _DAMPING_FACTORS))

    converged_dfs = []
    num_groups = unconverged_df.count()
    for _ in range(max_passes):
        trials_df = unconverged_df.select(
            "group", "centre", "spread", F.inline(F.array_distinct("trials"))
        )
        scored_df = (
            points_df.join(
                F.broadcast(trials_df) if num_groups <= BROADCAST_ROWS else trials_df,
                "group",
            )
            .groupBy(*trials_df.columns)
            .agg(*agg_exprs)
            .withColumn("is_settled", gradient_norm <= _GRADIENT_TOLERANCE)
        )
        best_df = checkpoint(
            top_n_per_key(scored_df, ["group"], [F.desc("is_settled"), "loss"], 1)
        )
        converged_dfs.append(best_df.where("is_settled"))
        unconverged_df = best_df.where("NOT is_settled").withColumn(
            "trials", next_trials
        )
        if not (num_groups := unconverged_df.count()):
            break
    else:
        raise ConvergenceError(
            f"{num_groups} lines had not settled after {max_passes} passes"
        )

    intercept = F.col("level") - F.col("slope") * F.col("centre")
    return union_by_name(converged_dfs).select(
        "group.*", "points", intercept.alias("intercept"), "slope", "loss"
    )


def _huber_sums(delta: float) -> list[Column]:
    """Build aggregates for a candidate fit's loss, gradient, and inlier/outlier Hessian terms."""
    x_centred = F.col("x") - F.col("centre")
    residual = F.col("y") - F.col("level") - F.col("slope") * x_centred
    abs_error = F.abs(residual)
    is_inlier = abs_error <= delta
    loss = F.when(is_inlier, abs_error * abs_error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )
    weights = {
        "pull": clamp(residual, -delta, delta),
        "inliers": F.when(is_inlier, 1.0).otherwise(0.0),
        "outliers": F.when(is_inlier, 0.0).otherwise(delta / abs_error),
    }
    agg_exprs = [F.count("*").alias("points"), F.sum(loss).alias("loss")]
    for name, weight in weights.items():
        moments = (weight, weight * x_centred, weight * x_centred * x_centred)
        agg_exprs += [
            F.sum(moment).alias(f"{name}_{power}")
            for power, moment in enumerate(moments)
        ]
    return agg_exprs


def _huber_step(damping: float) -> Column:
    hess_00, hess_01, hess_11 = (
        F.col(f"inliers_{power}") + damping * F.col(f"outliers_{power}")
        for power in range(3)
    )
    determinant = hess_00 * hess_11 - hess_01 * hess_01
    level_step = F.try_divide(
        hess_11 * F.col("pull_0") - hess_01 * F.col("pull_1"), determinant
    )
    slope_step = F.try_divide(
        hess_00 * F.col("pull_1") - hess_01 * F.col("pull_0"), determinant
    )
    return F.struct(
        (F.col("level") + F.coalesce(level_step, F.lit(0.0))).alias("level"),
        (F.col("slope") + F.coalesce(slope_step, F.lit(0.0))).alias("slope"),
    )


def with_additive_fit(
    df: DataFrame,
    keys: Sequence[str],
    factors: tuple[str, str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's two-way fixed-effects least-squares fit of ``value_col`` as ``output_col``.

    Null is treated as its own factor level. The fit depends only on the count and sum for each
    pair of levels, so tasks receive these aggregated cells instead of the raw rows.
    """
    df = checkpoint(df)
    cell_cols = [*keys, *factors]
    cells_df = df.groupBy(*cell_cols).agg(
        F.count(value_col).alias("count"), F.sum(value_col).alias("total")
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        codes = [
            pd.factorize(pdf[factor], use_na_sentinel=False)[0] for factor in factors
        ]
        fitted = _fit_two_way_effects(
            *codes, pdf["count"].to_numpy(float), pdf["total"].to_numpy()
        )
        return pdf[cell_cols].assign(**{output_col: fitted})

    schema = cells_df.select(*cell_cols, F.col("total").alias(output_col)).schema
    cell_key = F.struct(*cell_cols).alias("_cell")
    fitted_df = (
        cells_df.groupBy(*keys)
        .applyInPandas(fit_group, schema)
        .select(cell_key, output_col)
    )
    return (
        df.select("*", cell_key)
        .join(broadcast_if_small(fitted_df), "_cell")
        .drop("_cell")
    )


def _fit_two_way_effects(
    first_codes: np.ndarray,
    second_codes: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations for factor ``b`` after eliminating ``a``, which has more levels."""
    a_codes, b_codes = sorted((first_codes, second_codes), key=np.max, reverse=True)
    a_counts = np.bincount(a_codes, counts)
    b_counts = np.bincount(b_codes, counts)
    a_means = np.bincount(a_codes, totals) / a_counts
    scaled_counts = np.zeros((len(a_counts), len(b_counts)))
    scaled_counts[a_codes, b_codes] = counts / np.sqrt(
        a_counts[a_codes] * b_counts[b_codes]
    )

    # The scaled system has eigenvalues in [0, 1]. Its null space only moves effects between factors.
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(len(b_counts)) - scaled_counts.T @ scaled_counts
    )
    eigvals, eigvecs = eigvals[eigvals > 1e-12], eigvecs[:, eigvals > 1e-12]
    scaled_residuals = np.bincount(
        b_codes, totals - counts * a_means[a_codes]
    ) / np.sqrt(b_counts)
    b_effects = eigvecs @ (eigvecs.T @ scaled_residuals / eigvals) / np.sqrt(b_counts)
    a_effects = a_means - np.bincount(a_codes, counts * b_effects[b_codes]) / a_counts
    return a_effects[a_codes] + b_effects[b_codes]
