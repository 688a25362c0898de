"""Read feeds as file streams and run checkpointed streaming queries.

None of the streams use a watermark, because arbitrarily late rows must still be processed.
"""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quartermark.sources.market import MarketData, feed_path
from quartermark.sources.schemas import Feed

# Spark ignores files more than maxFileAge (default: 7 days) older than the latest file seen.
_NO_AGE_LIMIT = "3650000d"


@dataclass(frozen=True)
class Intake:
    """Options that control how a stream ingests feed files.

    Attributes:
        max_files: Maximum number of new files per feed in each micro-batch. Unlimited by default.
        every: Trigger interval, such as ``"1 minute"``, at which to poll for files indefinitely.
            By default the query stops after processing all available files.
    """

    max_files: int | None = None
    every: str | None = None

    def feeds(self, spark: SparkSession, source_dir: str | os.PathLike) -> MarketData:
        """Return the feeds in ``source_dir`` as streaming sources."""

        def read_feed(feed: Feed) -> DataFrame:
            reader = spark.readStream.schema(feed.ddl).option(
                "maxFileAge", _NO_AGE_LIMIT
            )
            if self.max_files:
                reader = reader.option("maxFilesPerTrigger", self.max_files)
            # Use a glob so that the path can match either a single file or a directory.
            parent, name = feed_path(source_dir, feed).rsplit("/", 1)
            return reader.parquet(f"{parent}/{{{name}}}")

        return MarketData(spark, read_feed)

    def run(self, writer: DataStreamWriter, table_path: str) -> None:
        """Run a streaming query, resuming from the checkpoint stored under ``table_path``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{table_path}/progress")
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


ALL_AVAILABLE = Intake()
