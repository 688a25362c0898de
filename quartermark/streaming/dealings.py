"""Streaming aggregation of shareholder trades."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dealings import trade_aggregates
from quartermark.operators.lineage import checkpoint
from quartermark.sources.schemas import TableSpec, columns
from quartermark.sources.warehouse import Target, Warehouse, open_warehouse
from quartermark.streaming.intake import ALL_AVAILABLE, Intake

WEEKLY_DEALINGS = TableSpec(
    "weekly_dealings",
    columns(
        """ts_code string, week_start date, dealings bigint, bought double, sold double,
        net_volume double, last_ann_date date"""
    ),
    keys=("ts_code", "week_start"),
    partition="trunc(week_start, 'quarter')",
)


def stream_weekly_dealings(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Target = None,
    *,
    intake: Intake = ALL_AVAILABLE,
) -> DataFrame:
    """Maintain weekly buy and sell totals per security and return the table.

    Each trade is counted exactly once. Weeks are never finalized, so the totals are stored in the
    table to avoid unbounded streaming state.
    """
    warehouse = open_warehouse(spark, warehouse)
    trades = intake.feeds(spark, source).table("stk_holdertrade")
    writer = trades.writeStream.foreachBatch(
        lambda batch_df, batch_id: update_weekly_dealings(batch_df, batch_id, warehouse)
    )
    intake.run(writer, warehouse.table(WEEKLY_DEALINGS).path)
    return warehouse.table(WEEKLY_DEALINGS).read()


def update_weekly_dealings(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse
) -> None:
    """Merge a micro-batch into the weekly totals, skipping it if it was already committed."""
    table = warehouse.table(WEEKLY_DEALINGS)
    if batch_id <= table.properties.get("batch_id", -1):
        return
    totals = batch_df.groupBy(
        "ts_code", F.trunc("ann_date", "week").alias("week_start")
    ).agg(*trade_aggregates(), F.max("ann_date").alias("last_ann_date"))
    table.merge(checkpoint(totals), _merge_totals, batch_id=batch_id)


def _merge_totals(
    stored: DataFrame, arrived: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("dealings", "bought", "sold")),
            (F.sum("bought") - F.sum("sold")).alias("net_volume"),
            F.max("last_ann_date").alias("last_ann_date"),
        )
    )
