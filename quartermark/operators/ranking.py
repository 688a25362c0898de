"""Exact ranks and medians for groups of any size.

A window processes each group in a single task, which fails for groups such as "every security on
one day", so group sizes are checked first. Small groups use a window. Large groups are range
partitioned into ordered slices, ranked per slice, and offset by the totals of preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.operators.lineage import broadcast_if_small, checkpoint
from quartermark.operators.sizing import spread, repartition_by_key_range
from quartermark.operators.windows import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
)

# Spark config key for the maximum group size, in rows, that is ranked in a single task.
GROUP_ROWS_SETTING = "spark.quartermark.ranking.groupRows"
DEFAULT_GROUP_ROWS = 200_000


@dataclass(frozen=True)
class Ranking:
    """An ascending ranking of a numeric column, with optional subgroups and tie-breakers."""

    value: str
    within: tuple[str, ...] = ()
    then_by: tuple[str, ...] = ()


def with_ranks(
    df: DataFrame, keys: Sequence[str], rankings: Mapping[str, Ranking]
) -> DataFrame:
    """Add one struct column per ranking with each row's rank within its ``keys`` group.

    ``below`` counts the rows ranked strictly lower, and ``through`` also includes the row and its
    ties. ``sum_through`` sums the values of the rows counted by ``through``, and ``size`` counts
    all ranked rows. Null values are not ranked and get a null struct.
    """
    df, group_key = checkpoint(df), F.struct(*keys)
    oversized_df = find_oversized_groups(
        df.groupBy(group_key.alias("_large")).count(), "count"
    )
    num_rows = df.count()
    if oversized_df is None:
        return rank_small_groups(df, keys, rankings, num_rows)
    is_large = group_key == F.col("_large")
    small_df = rank_small_groups(
        df.join(oversized_df, is_large, "left_anti"), keys, rankings, num_rows
    )
    large_df = rank_large_groups(
        df.join(oversized_df, is_large, "left_semi"), keys, rankings, num_rows
    )
    return small_df.unionByName(large_df)


def find_oversized_groups(groups_df: DataFrame, size_col: str) -> DataFrame | None:
    """Return the groups too large for one task as a join input, or None if there are none."""
    max_rows = int(
        groups_df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    oversized_df = groups_df.where(F.col(size_col) > max_rows)
    return None if oversized_df.isEmpty() else broadcast_if_small(oversized_df)


def rank_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    rankings: Mapping[str, Ranking],
    num_rows: int = 0,
) -> DataFrame:
    """Compute ``with_ranks`` for groups known to be small. All rankings share one shuffle.

    Each ranking needs its own sort, so partitions are sized for ``num_rows`` rows per ranking.
    """
    rank_cols = {}
    for name, ranking in rankings.items():
        rank = _window_rank([*keys, *ranking.within], ranking)
        rank_cols[name] = F.when(F.col(ranking.value).isNotNull(), rank)
    return spread(df, keys, num_rows * len(rankings)).withColumns(rank_cols)


def rank_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    rankings: Mapping[str, Ranking],
    num_rows: int = 0,
) -> DataFrame:
    """Compute ``with_ranks`` for groups of any size, in range partitions sized for ``num_rows``."""
    for name, ranking in rankings.items():
        df = _with_sliced_rank(df, keys, name, ranking, num_rows)
    return df


def median(value_col: str, rank_col: str) -> Column:
    """Aggregate a ranked group to its median, averaging the middle two values for an even size."""
    cumulative_count = F.col(f"{rank_col}.through")
    size = F.col(f"{rank_col}.size")
    lower = F.min(F.when(2 * cumulative_count >= size, F.col(value_col)))
    upper = F.min(F.when(2 * cumulative_count > size, F.col(value_col)))
    return (lower + upper) / 2


def share_below(rank_col: str) -> Column:
    """Return the fraction of the group's values that rank strictly below the row's value."""
    return F.col(f"{rank_col}.below") / F.col(f"{rank_col}.size")


def average_rank(rank_col: str) -> Column:
    """Return the 1-based rank, assigning tied rows the mean of their positions."""
    return (F.col(f"{rank_col}.below") + 1 + F.col(f"{rank_col}.through")) / 2


def _window_rank(keys: Sequence[str], ranking: Ranking) -> Column:
    window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last(ranking.value), *ranking.then_by
    )
    cumulative_window = window.rangeBetween(*CUMULATIVE_FRAME)
    unbounded_window = window.rowsBetween(*UNBOUNDED_FRAME)
    return F.struct(
        (F.rank().over(window) - 1).cast("long").alias("below"),
        F.count("*").over(cumulative_window).alias("through"),
        F.sum(ranking.value).over(cumulative_window).alias("sum_through"),
        F.count(ranking.value).over(unbounded_window).alias("size"),
    )


def _with_sliced_rank(
    df: DataFrame, keys: Sequence[str], output_col: str, ranking: Ranking, num_rows: int
) -> DataFrame:
    is_ranked = F.col(ranking.value).isNotNull()
    # The input partition ID is the last range key, so even a single skewed value is split.
    keyed_df = df.withColumns(
        {
            "_group": F.struct(*keys, *ranking.within),
            "_order": F.struct(ranking.value, *ranking.then_by),
            "_origin": F.spark_partition_id(),
        }
    )
    # Range bounds are sampled, so checkpoint to give all downstream reads the same slices.
    sliced_df = checkpoint(
        repartition_by_key_range(keyed_df, ["_group", "_order", "_origin"], num_rows)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", _window_rank(["_group", "_slice"], ranking))
    )
    offsets_df = broadcast_if_small(_slice_offsets(sliced_df, ranking.value))
    ranked_df = sliced_df.join(offsets_df, ["_group", "_slice"]).withColumns(
        {
            "_below": F.col("_rows_before") + F.col("_local.below"),
            "_through": F.col("_rows_before") + F.col("_local.through"),
            "_sum": F.col("_sum_before") + F.col("_local.sum_through"),
        }
    )
    # Only a slice's first and last values can have ties in other slices.
    is_boundary = (F.col("_local.below") == 0) | (
        F.col("_local.through") == F.col("_local.size")
    )
    boundaries_df = (
        ranked_df.where(is_ranked & is_boundary)
        .groupBy("_group", "_order")
        .agg(
            F.min("_below").alias("_edge_below"),
            F.max("_through").alias("_edge_through"),
            F.max_by("_sum", "_through").alias("_edge_sum"),
        )
    )
    rank = F.struct(
        F.coalesce("_edge_below", "_below").alias("below"),
        F.coalesce("_edge_through", "_through").alias("through"),
        F.coalesce("_edge_sum", "_sum").alias("sum_through"),
        F.col("_size").alias("size"),
    )
    joined_df = ranked_df.join(
        broadcast_if_small(boundaries_df), ["_group", "_order"], "left"
    )
    return joined_df.select(*df.columns, F.when(is_ranked, rank).alias(output_col))


def _slice_offsets(sliced_df: DataFrame, value_col: str) -> DataFrame:
    totals_df = sliced_df.groupBy("_group", "_slice").agg(
        F.count(value_col).alias("rows"), F.sum(value_col).alias("sum")
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(*PRECEDING_FRAME)
    return totals_df.select(
        "_group",
        "_slice",
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias(
            "_rows_before"
        ),
        F.coalesce(F.sum("sum").over(preceding_window), F.lit(0)).alias("_sum_before"),
        F.sum("rows").over(group_window).alias("_size"),
    )
