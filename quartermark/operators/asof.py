"""As-of lookups: each key's latest row on or before a date, with unbounded lookback.

All three operators first aggregate their input, which combines rows map-side before the shuffle
and distributes a hot key across its dates. The per-key window runs afterwards, so it holds at most
one row per day from each history. Rows are packed into structs so that a null in the latest row
stays null instead of being forward-filled from an older row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import next_date_on_or_after
from quartermark.operators.intervals import daily_max, value_changes
from quartermark.operators.keyed import union_by_name, prune_superseded_rows
from quartermark.operators.sizing import SlicePlan, spread
from quartermark.operators.windows import UNBOUNDED_FRAME, CUMULATIVE_FRAME

# Above this many lookup dates, dropping unchanged rows shrinks a slowly changing history the most.
_SPARSE_DAYS_THRESHOLD = 100

# Downsampling needs a lookup table entry for every day in its range, so the range is capped.
_MAX_DATE_RANGE = timedelta(days=20_000)


@dataclass(frozen=True)
class History:
    """Effective-dated rows, each valid from the date in ``time`` until the key's next row.

    Ties on the same date go to the row with the greatest values, compared in column order.

    Attributes:
        is_reduced: Rows are already unique per key and date, which saves a shuffle.
        is_steady: Values change slowly, so most rows repeat the previous day's. Unchanged rows are
            dropped early, so a lookup returns the same values but possibly with an earlier date.
        is_daily: There is a single value column that changes daily or weekly. Sorting every row is
            too expensive, so lookups on specific dates first scan for the few candidate rows.
    """

    rows: DataFrame
    time: str
    key: str = "ts_code"
    is_reduced: bool = False
    is_steady: bool = False
    read_days: tuple[date, ...] = ()
    is_daily: bool = False

    @property
    def values(self) -> list[str]:
        """Names of all columns except the key and time columns."""
        return [name for name in self.rows.columns if name not in (self.key, self.time)]

    def where(self, condition: Column) -> "History":
        """Return a copy of the history filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def read_on(self, lookup_dates: Sequence[date]) -> "History":
        """Roll each row's effective date forward to the next of the sorted lookup dates, if any.

        Lookups on these dates or after the last one are unaffected, and all rows between two
        consecutive dates collapse into one before the shuffle.
        """
        return replace(self, read_days=tuple(lookup_dates))

    def thinned_for(self, lookup_dates: Sequence[date]) -> "History":
        """Downsample, where beneficial, for lookups on these sorted dates or after the last one."""
        if not lookup_dates or (
            self.is_steady and len(lookup_dates) > _SPARSE_DAYS_THRESHOLD
        ):
            return self
        return self.read_on(
            lookup_dates
            if lookup_dates[-1] - lookup_dates[0] <= _MAX_DATE_RANGE
            else lookup_dates[:1]
        )


def get_latest_rows(histories: Sequence[History]) -> DataFrame:
    """Return one row per key with the columns of its latest row in each history."""
    key_col = histories[0].key
    struct_cols = _struct_column_names(histories)
    packed = union_by_name(
        map(_pack_history, map(_latest_row_candidates, histories), struct_cols)
    )
    latest = packed.groupBy(key_col).agg(
        *(F.max(name).alias(name) for name in struct_cols)
    )
    return latest.selectExpr(key_col, *(f"{name}.*" for name in struct_cols))


def build_timeline(histories: Sequence[History], expected_rows: int = 0) -> DataFrame:
    """Merge histories into one row per key and change date, forward-filling each history.

    Each row is valid from ``valid_from`` through ``valid_to``, which is null for the key's last row.
    Callers that explode the result should pass ``expected_rows`` to size the partitions.
    """
    key_col = histories[0].key
    struct_cols = _struct_column_names(histories)
    time_window = Window.partitionBy(key_col).orderBy("valid_from")
    cumulative_window = time_window.rowsBetween(*CUMULATIVE_FRAME)
    changes = union_by_name(map(_deduplicate_per_day, histories, struct_cols))
    if expected_rows:
        changes = spread(changes, [key_col], expected_rows)
    forward_filled = changes.select(
        key_col,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(time_window), 1).alias("valid_to"),
        *(F.max(name).over(cumulative_window).alias(name) for name in struct_cols),
    )
    end_of_day_rows = forward_filled.where("valid_to IS NULL OR valid_to >= valid_from")
    return end_of_day_rows.selectExpr(
        key_col, "valid_from", "valid_to", *(f"{name}.*" for name in struct_cols)
    )


def asof_join(
    points: DataFrame,
    history: History,
    time_col: str,
    *,
    or_earliest: bool = False,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Join each row of ``points`` to its key's latest history row on or before ``time_col``.

    Unmatched rows get nulls, or the key's earliest row if ``or_earliest`` is set. All points for a
    key go to one partition, so callers should first reduce them to a few per day.

    If ``slices`` of the points' dates are given, data is partitioned by slice instead and the result
    includes a ``slice`` column. The history must then have a ``valid_to`` column.
    """
    if slices and or_earliest:
        raise ValueError("a slice does not hold the earliest row of its keys")
    partition_cols = ["slice", history.key] if slices else [history.key]
    time_window = Window.partitionBy(*partition_cols).orderBy(
        "valid_from", F.col("_point").isNotNull()
    )
    match = F.max("_row").over(time_window.rowsBetween(*CUMULATIVE_FRAME))
    if or_earliest:
        # Disable downsampling, which keeps only the latest rows and would drop the earliest.
        history = history.read_on([])
        match = F.coalesce(
            match, F.min("_row").over(time_window.rowsBetween(*UNBOUNDED_FRAME))
        )

    payload_cols = [
        name for name in points.columns if name not in (history.key, time_col)
    ]
    payload = F.struct(*payload_cols) if payload_cols else F.lit(True)
    point_rows = points.select(
        history.key, F.col(time_col).alias("valid_from"), payload.alias("_point")
    )
    history_rows = _deduplicate_per_day(history, "_row")
    if slices:
        history_rows = slices.of_intervals(
            history_rows, history.key, "valid_from", "_row.valid_to"
        )
        point_rows = slices.of_points(point_rows, history.key, "valid_from")
        combined = union_by_name([history_rows, point_rows]).repartitionById(
            slices.count, "slice"
        )
    else:
        combined = union_by_name([history_rows, point_rows])
    # Keeping the window's key columns lets Spark reuse its partitioning downstream.
    key_exprs = {history.key: history.key, time_col: f"valid_from AS {time_col}"}
    point_exprs = (key_exprs.get(name, f"_point.{name}") for name in points.columns)
    matched = combined.withColumn("_match", match).where("_point IS NOT NULL")
    return matched.selectExpr(*point_exprs, "_match.*", *partition_cols[:-1])


def _struct_column_names(histories: Sequence[History]) -> list[str]:
    return [f"_history_{index}" for index in range(len(histories))]


def _pack_history(history: History, slot: str) -> DataFrame:
    """Select the key, the effective date ``valid_from``, and the row as a struct named ``slot``."""
    return history.rows.select(
        history.key,
        next_date_on_or_after(history.time, history.read_days).alias("valid_from"),
        F.expr(f"struct({', '.join([history.time, *history.values])}) AS {slot}"),
    )


def _latest_row_candidates(history: History) -> History:
    """Prune a dense history to a few rows per key, always including the latest."""
    df = history.rows
    key_col = history.key
    time_col = history.time
    if df.isStreaming:
        return history
    if history.is_steady:
        last_seen = df.groupBy(key_col, *history.values).agg(
            F.max(time_col).alias(time_col)
        )
        return replace(history, rows=last_seen)
    if history.is_daily:
        return replace(history, rows=prune_superseded_rows(df, key_col, time_col))
    return history


def _deduplicate_per_day(history: History, slot: str) -> DataFrame:
    """Return the packed history, deduplicated to at most one row per key and day."""
    if history.is_reduced:
        return _pack_history(history, slot)
    key_col = history.key
    time_col = history.time
    since = min(history.read_days, default=None)
    if history.is_steady:
        changes = value_changes(history.rows, key_col, history.values, time_col, since)
        return _pack_history(replace(history, rows=changes), slot)
    if history.is_daily and since:
        (value_col,) = history.values
        recent = prune_superseded_rows(history.rows, key_col, time_col, since)
        daily_rows = daily_max(recent, key_col, value_col, time_col, history.read_days)
        return _pack_history(replace(history, rows=daily_rows), slot)
    if len(history.values) == 1 and not history.read_days:
        # max() of a scalar can use a hash aggregate; max() of a struct needs a sort aggregate.
        (value_col,) = history.values
        daily_rows = history.rows.groupBy(history.key, history.time).agg(
            F.max(value_col).alias(value_col)
        )
        return _pack_history(replace(history, rows=daily_rows), slot)
    return (
        _pack_history(history, slot)
        .groupBy(history.key, "valid_from")
        .agg(F.max(slot).alias(slot))
    )
