"""Validity intervals, represented by inclusive ``valid_from`` and ``valid_to`` dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import next_date_on_or_after
from quartermark.operators.windows import PRECEDING_FRAME, UNBOUNDED_FRAME

# Days per block in `value_changes`. Each day takes one bit of a 64-bit mask.
_BLOCK_DAYS = 60

# `daily_max` needs one column per day, so it uses smaller blocks.
_COLUMN_DAYS = 16


def value_spans(
    df: DataFrame, key_col: str, value_col: str, time_col: str
) -> DataFrame:
    """Return the span from the first to the last date of each distinct value per key, including null.

    Spans overlap when a value recurs. Values with identical spans collapse into one row with their
    maximum and a count in ``values``, so the number of dates bounds the row count per key.
    """
    spans = df.groupBy(key_col, value_col).agg(
        F.min(time_col).alias("valid_from"), F.max(time_col).alias("valid_to")
    )
    return spans.groupBy(key_col, "valid_from", "valid_to").agg(
        F.max(value_col).alias(value_col), F.count("*").alias("values")
    )


def value_runs(df: DataFrame, key_col: str, value_col: str, time_col: str) -> DataFrame:
    """Run-length encode each key's daily maximum into contiguous, non-overlapping intervals.

    ``days_seen`` counts the days in a run that have a row. ``valid_to`` is null for a key's last run.
    Runs are computed per block of days first, so the window that merges them avoids the daily rows.
    """
    time_window = Window.partitionBy(key_col).orderBy(time_col)
    days_before = F.coalesce(
        F.sum("days_seen").over(time_window.rowsBetween(*PRECEDING_FRAME)), F.lit(0)
    )
    numbered_runs = _runs_per_block(df, key_col, [value_col], time_col).select(
        key_col,
        time_col,
        value_col,
        days_before.alias("_number"),
        F.sum("days_seen")
        .over(time_window.rowsBetween(*UNBOUNDED_FRAME))
        .alias("_end"),
        F.lag(value_col).over(time_window).alias("_previous"),
    )
    run_starts = numbered_runs.where(
        (F.col("_number") == 0) | ~F.col(value_col).eqNullSafe(F.col("_previous"))
    )
    next_start = F.coalesce(F.lead("_number").over(time_window), "_end")
    return run_starts.select(
        key_col,
        F.col(time_col).alias("valid_from"),
        F.date_sub(F.lead(time_col).over(time_window), 1).alias("valid_to"),
        value_col,
        (next_start - F.col("_number")).alias("days_seen"),
    )


def daily_max(
    df: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    lookup_dates: Sequence[date] = (),
) -> DataFrame:
    """Return the maximum value per key and day.

    A hash aggregate stores a whole block of days in one entry, so each key is buffered and shuffled
    once per block. If sorted ``lookup_dates`` are given, a day is dropped when a later day in its
    block supersedes it by the next lookup date.
    """
    max_exprs = (
        F.max(F.when(F.col("place") == offset, F.col(value_col)))
        for offset in range(_COLUMN_DAYS)
    )
    blocks = (
        df.withColumn("place", F.expr(_day_offset_sql(time_col, _COLUMN_DAYS)))
        .groupBy(key_col, F.expr(f"{time_col} - place AS block"))
        .agg(
            F.expr("bit_or(1 << place) AS days"), F.array(*max_exprs).alias("greatest")
        )
    )
    daily_rows = (
        blocks.select(
            key_col, "block", "days", F.posexplode("greatest").alias("place", value_col)
        )
        .where("getbit(days, place) = 1")
        .withColumn(time_col, F.expr("block + place"))
    )
    days_to_lookup = F.least(
        F.datediff(next_date_on_or_after(time_col, lookup_dates), time_col),
        F.lit(_COLUMN_DAYS),
    )
    pruned = daily_rows.withColumn("wait", days_to_lookup).where(
        "((days >> (place + 1)) & ((1 << wait) - 1)) = 0"
    )
    return pruned.select(key_col, time_col, value_col)


def value_changes(
    df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
    time_col: str,
    since: date | None = None,
) -> DataFrame:
    """Deduplicate to the greatest row per key and day, then drop rows whose values are unchanged.

    A hash aggregate builds a bitmask of the days in a block on which each set of values occurs, so
    only those aggregates are shuffled. Values with the same bitmask collapse into one row, which
    keeps a hot key's blocks small. Blocks are independent, so each also keeps its first row.

    If ``since`` is given, the result is only valid from that date on: up to that date, only the
    last occurrence of each set of values is recorded.
    """
    return _runs_per_block(df, key_col, value_cols, time_col, since).drop("days_seen")


def day_end_versions(
    df: DataFrame, key_cols: Sequence[str], time_col: str, then_by: str
) -> DataFrame:
    """Keep the last row per key and day in ``then_by`` order, valid until the key's next version."""
    next_date = F.lead(time_col).over(
        Window.partitionBy(*key_cols).orderBy(time_col, then_by)
    )
    versions = df.withColumn("valid_to", F.date_sub(next_date, 1))
    is_last_of_day = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col(time_col))
    return versions.where(is_last_of_day).withColumnRenamed(time_col, "valid_from")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key_col: str,
    time_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to its key's intervals containing ``time_col``; null bounds are unbounded."""
    intervals = intervals.withColumnRenamed(key_col, "_interval_key")
    day = F.col(time_col)
    in_interval = day.between(
        F.coalesce("valid_from", day), F.coalesce("valid_to", day)
    )
    same_key = F.col(key_col) == F.col("_interval_key")
    return points.join(intervals, same_key & in_interval, how).drop("_interval_key")


def _runs_per_block(
    df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
    time_col: str,
    since: date | None = None,
) -> DataFrame:
    """Return the ``value_changes`` rows with ``days_seen``, each run's observed days in its block."""
    block_sql = f"{time_col} - {_day_offset_sql(time_col)}"
    if since:
        block_sql = f"IF({time_col} > DATE '{since}', {block_sql}, NULL)"
    day_masks = df.groupBy(key_col, F.expr(f"{block_sql} AS block"), *value_cols).agg(
        F.expr(f"bit_or(1L << {_day_offset_sql(time_col)}) AS days"),
        F.max(time_col).alias("_last"),
    )
    if since:
        day_masks = day_masks.withColumns(
            {
                "block": F.expr(f"coalesce(block, _last - {_day_offset_sql('_last')})"),
                "days": F.expr(
                    f"IF(block IS NULL, 1L << {_day_offset_sql('_last')}, days)"
                ),
            }
        )
    day_masks = day_masks.groupBy(key_col, "block", "days").agg(
        F.max(F.struct(*value_cols)).alias("row")
    )
    priority_window = Window.partitionBy(key_col, "block").orderBy(F.desc("row"))
    coverage_masks = day_masks.withColumns(
        {
            "taken": F.bit_or("days").over(
                priority_window.rowsBetween(*PRECEDING_FRAME)
            ),
            "seen": F.bit_or("days").over(
                priority_window.rowsBetween(*UNBOUNDED_FRAME)
            ),
        }
    )
    # A run ends before the first day with a different maximum, which is the lowest set bit of `lost`.
    run_length_sql = "bit_count((won >> place) & ((lost & -lost) - 1))"
    # Adding `~seen` carries each bit across gaps to the next observed day, where it marks a repeat.
    return (
        coverage_masks.selectExpr("*", "days & ~coalesce(taken, 0) AS won")
        .selectExpr("*", "won & ~((won << 1) + ~seen) AS starts")
        .selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS place")
        .where("getbit(starts, place) = 1")
        .selectExpr("*", "(seen & ~won) >> place AS lost")
        .selectExpr(
            key_col,
            f"block + place AS {time_col}",
            "row.*",
            f"{run_length_sql} AS days_seen",
        )
    )


def _day_offset_sql(time_col: str, block_days: int = _BLOCK_DAYS) -> str:
    return f"pmod(unix_date({time_col}), {block_days})"
