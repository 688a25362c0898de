"""Lookup tables materialized from static feeds to avoid rescanning them in every micro-batch."""

import json
import os
from collections.abc import Callable, Iterable
from hashlib import sha256

from pyspark.sql import DataFrame

from quartermark.sources.market import MarketData, list_feed_files
from quartermark.sources.tables import StoredTable


def get_or_build_lookup_table(
    table: StoredTable,
    source_dir: str | os.PathLike,
    feed_names: Iterable[str],
    build: Callable[[MarketData], DataFrame],
    *other_inputs: int,
) -> StoredTable:
    """Return the table, rebuilding it only if the feed files or ``other_inputs`` have changed."""
    files = [list_feed_files(table.spark, source_dir, name) for name in feed_names]
    digest = sha256(
        json.dumps([files, other_inputs], sort_keys=True).encode()
    ).hexdigest()
    if table.properties.get("built_from") != digest:
        table.overwrite(
            build(MarketData.from_folder(table.spark, source_dir)), built_from=digest
        )
    return table
