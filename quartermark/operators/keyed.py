"""Key-based deduplication and upsert operations."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import date_literal

# Number of 64-bit words in each daily key bitmap built by `prune_superseded_rows`.
_BITMAP_WORDS = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date or bucket."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def value_counts(df: DataFrame, column: str) -> dict:
    """Collect the row count for each value of a low-cardinality column, such as a date."""
    return dict(df.groupBy(column).count().collect())


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the maximum row per key, comparing ``by`` and then the other columns in order.

    Nulls sort lowest and the result is independent of input order. With a date as ``by``, this
    returns the latest row. Partial aggregation shuffles only one row per key and input partition.
    """
    order_cols = [*by, *(name for name in df.columns if name not in (*keys, *by))]
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_row"))
    return max_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def prune_superseded_rows(
    df: DataFrame, key: str, date_col: str, since: date = date.max
) -> DataFrame:
    """Drop most rows that are superseded by a later row with the same key as of ``since``.

    Rows on each key's latest date up to ``since`` are always retained, as are all later rows. An
    eager first pass finds those dates by hash aggregation and records the keys in one bitmap per
    date. The bitmaps are fixed-size, so they can be broadcast to avoid sorting or shuffling the
    history. Hash collisions retain a few extra rows, so the caller must still deduplicate.
    """
    is_past = F.col(date_col) <= date_literal(since)
    word_index = F.unix_date(date_col) * _BITMAP_WORDS + F.pmod(
        F.hash(key), F.lit(_BITMAP_WORDS)
    )
    indexed_df = df.withColumn("_word", word_index)
    bit = f"shiftrightunsigned(hash({key}), 26)"
    latest_df = (
        indexed_df.where(is_past).groupBy(key).agg(F.max("_word").alias("_word"))
    )
    bitmaps_df = latest_df.groupBy("_word").agg(
        F.expr(f"bit_or(1L << {bit}) AS _marks")
    )
    bitmaps_df = F.broadcast(df.sparkSession.createDataFrame(bitmaps_df.toArrow()))
    is_bit_set = F.expr(f"getbit(_marks, {bit}) = 1")
    pruned_df = indexed_df.join(bitmaps_df, "_word", "left").where(
        ~is_past | is_bit_set
    )
    return pruned_df.select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so no task receives all rows of a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose keys appear in ``changes`` and insert rows with new keys."""
    unchanged_df = current.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(changes.select(*current.columns)).select(
        *current.columns
    )


def add_distinct(
    current: DataFrame, arrived: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union and deduplicate two DataFrames. Replaces ``upsert`` when the whole row is the key."""
    return current.unionByName(arrived).distinct()
