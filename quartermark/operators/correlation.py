"""Exact top-k correlations for each series within its group, without a row for every pair.

Each group is split into blocks of bounded size. A task compares two blocks by matrix multiplication
and emits only each series' top partners, so a large group becomes many evenly sized tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermark.operators.keyed import top_n_per_key
from quartermark.operators.lineage import broadcast_if_small, checkpoint
from quartermark.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Average number of series per block.
BLOCK_SIZE = 512

# Matrix products only screen candidates. Pairs within this margin of the cutoff are recomputed
# exactly, as are those whose variance is so small relative to the sum of squares it may be noise.
_SCREEN_MARGIN = 1e-6

# Number of pairs per batch in the exact pass.
_EXACT_PAIRS = 256


def find_top_correlations(
    series: DataFrame,
    length: int,
    partners: int,
    min_common: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the top ``partners`` matches per series by Pearson correlation over shared positions.

    ``series`` has one row per ``id`` with its ``group`` and the arrays ``positions`` (each less than
    ``length``) and ``values``. A pair must share at least ``min_common`` positions, over which
    neither series is constant. Returns ``id``, ``partner``, ``common``, ``correlation`` and
    ``place``; ties are broken by ascending partner ID.
    """
    has_variance = F.array_min("values") < F.array_max("values")
    series = checkpoint(
        series.where((F.size("positions") >= min_common) & has_variance)
    )
    block_counts = series.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiles = (
        series.join(broadcast_if_small(block_counts), "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        low, high = (
            tile.filter(pc.equal(tile["block"], tile[name])) for name in ("low", "high")
        )
        block_pairs = (
            [(tile, tile)]
            if tile["low"][0] == tile["high"][0]
            else [(low, high), (high, low)]
        )
        return pa.concat_tables(
            _top_correlations_in_block(left, right, length, partners, min_common)
            for left, right in block_pairs
        )

    top_per_tile = tiles.groupBy("group", "low", "high").applyInArrow(
        correlate_tile, "id string, partner string, common bigint, correlation double"
    )
    return top_n_per_key(
        top_per_tile, ["id"], [F.desc("correlation"), "partner"], partners
    )


def _top_correlations_in_block(
    left_block: pa.Table,
    right_block: pa.Table,
    length: int,
    partners: int,
    min_common: int,
) -> pa.Table:
    """Find each ``left_block`` series' top partners in ``right_block``, which must be sorted by ID."""
    left = _to_dense_matrix(left_block, length)
    right = _to_dense_matrix(right_block, length)
    overlap, estimate = _screen_correlations(left, right)
    is_distinct_pair = (
        left_block["id"].to_numpy()[:, None] != right_block["id"].to_numpy()[None, :]
    )
    is_eligible = (overlap >= min_common) & is_distinct_pair

    valid_estimates = np.where(is_eligible & ~np.isnan(estimate), estimate, -np.inf)
    cutoff = (
        np.sort(valid_estimates, axis=1)[:, [-partners]]
        if len(right_block) >= partners
        else -np.inf
    )
    is_candidate = is_eligible & ~(estimate < cutoff - _SCREEN_MARGIN)
    exact = np.full(overlap.shape, np.nan)
    pairs = np.argwhere(is_candidate)
    for start in range(0, len(pairs), _EXACT_PAIRS):
        rows, columns = pairs[start : start + _EXACT_PAIRS].T
        exact[rows, columns] = _pearson(left[rows], right[columns])

    top_indices = np.argsort(-exact, axis=1, kind="stable")[:, :partners]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(exact, top_indices, axis=1)))
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "id": left_block["id"].take(rows),
            "partner": right_block["id"].take(columns),
            "common": overlap[rows, columns].astype(np.int64),
            "correlation": exact[rows, columns],
        }
    )


def _to_dense_matrix(series: pa.Table, length: int) -> np.ndarray:
    matrix = np.full((len(series), length), np.nan)
    rows = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["positions"]).to_numpy()
    )
    positions, values = (
        pc.list_flatten(series[name]) for name in ("positions", "values")
    )
    matrix[rows, positions.to_numpy()] = values.to_numpy()
    return matrix


def _screen_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise overlap counts and correlation estimates (NaN where numerically unstable)."""
    has_left = (~np.isnan(left)).astype(float)
    has_right = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    overlap = has_left @ has_right
    sum_x = x @ has_right
    sum_y = has_left @ y
    sum_sq_x = (x * x) @ has_right
    sum_sq_y = has_left @ (y * y)
    with np.errstate(all="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        estimate = (x @ y - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    is_stable = (sq_dev_x > _SCREEN_MARGIN * sum_sq_x) & (
        sq_dev_y > _SCREEN_MARGIN * sum_sq_y
    )
    return overlap, np.where(is_stable, estimate, np.nan)


def _pearson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise Pearson correlation, returning NaN if either series is constant.

    Results are bitwise identical regardless of argument order or block assignment.
    """
    mask = ~(np.isnan(x) | np.isnan(y))

    def demean(values: np.ndarray) -> np.ndarray:
        low = np.where(mask, values, np.inf).min(1)
        high = np.where(mask, values, -np.inf).max(1)
        mean = np.where(
            low < high, np.where(mask, values, 0).sum(1) / mask.sum(1), np.nan
        )
        return np.where(mask, values - mean[:, None], 0)

    x, y = demean(x), demean(y)
    return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
