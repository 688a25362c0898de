"""Column helpers that let the corpus operators accept tables with arbitrary ids and extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def fingerprint(*columns: str) -> Column:
    """Hash the given columns into a null-safe join key.

    Unlike an id, it is never null and never shared by rows with different values. Unlike a hash of
    the text alone, it spreads a large group of duplicate texts across partitions, avoiding skew.
    """
    hashes = (
        F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit("-"))
        for name in columns
    )
    return digest(F.concat(*hashes))


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)`` without its array functions recomputing or copying ``value`` per element."""
    return F.transform(F.array(value), fn)[0]


def nest_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns without name collisions."""
    aliased = (value.alias(name) for name, value in working_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo ``nest_columns`` and add ``results``, replacing input columns of the same name."""
    names = df.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    }
    return df.select(
        *(value.alias(name) for name, value in (input_columns | results).items())
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, independent of partitioning."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*keys), 1) / 2.0**63
    # Prefilter so that each partition does not send its own top `max_rows` rows.
    candidates = df.where(normalized_hash <= (2 * max_rows + 64) / max(df.count(), 1))
    return candidates.orderBy(normalized_hash, *keys).limit(max_rows)
