"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails, and a job cannot read
the data it is overwriting. Each write therefore goes to a new directory and is committed by a
small version file, written last, that lists the table's directories::

    <table>/data/<write>/...        immutable data files
    <table>/versions/00000007.json  the directory of each partition, and the job's progress
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.operators.keyed import distinct_values, upsert
from quartermark.sources.files import Files
from quartermark.sources.schemas import TableSpec

Partition = date | int | str
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


class StoredTable:
    """A snapshot of a table at the time it was opened, plus commits made through this instance.

    ``properties`` are committed atomically with the data. Jobs store their progress there so that
    it always stays consistent with the data.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._files = Files(spark, path)
        names = [
            name for name in self._files.names("versions") if name.endswith(".json")
        ]
        metadata = (
            json.loads(self._files.read(f"versions/{max(names)}")) if names else {}
        )
        self.version: int = metadata.get("version", 0)
        self.folders: Mapping[str, str] = metadata.get("folders", {})
        self.properties: Mapping[str, Any] = metadata.get("properties", {})

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version > 0

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later writes do not affect the result."""
        names = self.folders if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{self.folders[name]}"
            for name in names
            if name in self.folders
        ]
        if not paths:
            return self.layout.empty(self.spark)
        return self.spark.read.schema(self.layout.ddl).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return distinct_values(rows, F.expr(self.layout.partition))

    def overwrite(
        self, rows: DataFrame, *, arranged: bool = False, **properties: Any
    ) -> None:
        """Replace all rows and all properties. See ``replace_partitions`` for ``arranged``."""
        self._publish(self._write(rows, arranged), properties)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append to an unpartitioned table without rewriting data, and update the properties."""
        if self.layout.partition:
            raise ValueError(
                f"{self.layout.name} is partitioned; merge the rows instead"
            )
        (folder,) = self._write(rows).values()
        self._publish(
            {**self.folders, folder: folder}, {**self.properties, **properties}
        )

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        rows: DataFrame,
        *,
        arranged: bool = False,
        **properties: Any,
    ) -> None:
        """Overwrite the given partitions, even those with no new rows, and update the properties.

        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        """
        replaced = set(map(str, partitions))
        written = self._write(rows, arranged)
        if extra := written.keys() - replaced:
            raise ValueError(
                f"{self.layout.name}: rows outside the partitions: {sorted(extra)}"
            )
        unchanged = {
            name: folder
            for name, folder in self.folders.items()
            if name not in replaced
        }
        self._publish(unchanged | written, {**self.properties, **properties})

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction = upsert, **properties: Any
    ) -> None:
        """Merge changes into the table by key, rewriting only the affected partitions.

        ``changes`` is evaluated more than once, so it should be materialized or checkpointed.
        """
        if not self.layout.partition:
            merged = merge_fn(self.read(), changes, self.layout.keys)
            self.overwrite(merged, **{**self.properties, **properties})
            return
        affected_partitions = self.partitions_of(changes)
        merged = merge_fn(self.read(affected_partitions), changes, self.layout.keys)
        self.replace_partitions(affected_partitions, merged, **properties)

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by this version, for a retention policy to expire."""
        used = {folder.split("/")[1] for folder in self.folders.values()}
        unused = set(self._files.names("data")) - used
        return [f"{self.path}/data/{name}" for name in sorted(unused)]

    def _write(self, rows: DataFrame, arranged: bool = False) -> dict[str, str]:
        folder = f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows = self.layout.bind(rows)
        if not self.layout.partition:
            rows.write.parquet(f"{self.path}/{folder}")
            return {"all": folder}
        partitioned = rows.withColumn("part", F.expr(self.layout.partition))
        if not arranged:
            # Rebalance to write few files for small partitions and split large ones across tasks.
            partitioned = partitioned.hint("rebalance", "part")
        # Codes are unique per day, so dictionary encoding does not help, but zstd compresses well.
        writer = partitioned.write.option("compression", "zstd").partitionBy("part")
        writer.parquet(f"{self.path}/{folder}")
        partition_dirs = [
            name for name in self._files.names(folder) if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_dirs
        }

    def _publish(
        self, folders: Mapping[str, str], properties: Mapping[str, Any]
    ) -> None:
        version = self.version + 1
        metadata = {"version": version, "folders": folders, "properties": properties}
        metadata_json = json.dumps(metadata, indent=1, sort_keys=True)
        if not self._files.create(f"versions/{version:08d}.json", metadata_json):
            raise ConcurrentWriteError(
                f"{self.path} changed while this job ran; run it again"
            )
        self.version, self.folders, self.properties = version, folders, properties
