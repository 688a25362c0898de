"""The warehouse directory where jobs store their tables."""

import os

from pyspark.sql import SparkSession

from quartermark.operators.lineage import new_temp_path
from quartermark.sources.market import MarketData
from quartermark.sources.schemas import Feed, TableSpec
from quartermark.sources.tables import StoredTable


class Warehouse:
    """Tables stored under one root directory, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def table(self, spec: TableSpec) -> StoredTable:
        """Open the latest version of an output table."""
        return StoredTable(self.spark, f"{self.path}/{spec.name}", spec)

    def loaded(self, feed: Feed) -> StoredTable:
        """Open the typed table loaded from a feed."""
        return StoredTable(self.spark, f"{self.path}/feeds/{feed.name}", feed.typed)

    def quarantine(self, feed: Feed) -> StoredTable:
        """Open a feed's quarantine table, which holds raw rejected rows and their ``reason``."""
        spec = TableSpec(feed.name, {**feed.columns, "reason": "string"})
        return StoredTable(self.spark, f"{self.path}/quarantine/{feed.name}", spec)

    def market(self) -> MarketData:
        """Return the typed feed tables as a source for any batch job or query."""

        def read_feed(feed: Feed):
            table = self.loaded(feed)
            if not table.exists:
                raise FileNotFoundError(
                    f"{table.path} is missing; run load_market_tables first"
                )
            return table.read()

        return MarketData(self.spark, read_feed, typed=True)


Target = Warehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve ``target`` to a warehouse, using a new one in the shared directory if it is None."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(
        spark, new_temp_path(spark, "warehouse") if target is None else target
    )
