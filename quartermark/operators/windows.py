"""Window function helpers for data already reduced to a few rows per key and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Frame bounds for `rowsBetween` and `rangeBetween`.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def value_at_offset(
    value_col: Column | str, key: str, order_col: str, offset: int
) -> Column:
    """Return the key's value exactly ``offset`` away in ``order_col``, or null if no row exists.

    Unlike ``lag``, the offset is measured on a shared index such as trading sessions, not in rows.
    """
    offset_window = (
        Window.partitionBy(key).orderBy(order_col).rangeBetween(offset, offset)
    )
    return F.max(value_col).over(offset_window)


def with_running_top_n(
    df: DataFrame,
    window: WindowSpec,
    item: Column,
    id_field: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the top N distinct items up to each row as ``output_cols``, in descending order.

    ``item`` is a struct identified by its first field, ``id_field``. Only the greatest version of
    each item is kept. Each rank is a running maximum over the items displaced from the rank above,
    so the cost is linear in the row count and all ranks share one sort.
    """
    preceding_window = window.rowsBetween(*PRECEDING_FRAME)
    candidate = F.col("_offered")
    prev_max = F.col("_holder")
    displaced = F.when(
        candidate[id_field] != prev_max[id_field], F.least(candidate, prev_max)
    )
    df = df.withColumn("_offered", item)
    for name in output_cols:
        df = df.withColumn("_holder", F.max(candidate).over(preceding_window))
        df = df.withColumns(
            {name: F.greatest(candidate, prev_max), "_offered": displaced}
        )
    return df.drop("_offered", "_holder")
