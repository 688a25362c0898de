"""Streaming jobs for earnings forecasts, flash reports and financial statements."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.jobs.earnings import merge_earnings
from quartermark.operators.asof import History, asof_join
from quartermark.operators.intervals import value_changes
from quartermark.operators.keyed import add_distinct, union_by_name
from quartermark.operators.lineage import broadcast_if_small, checkpoint
from quartermark.plans import histories, updates
from quartermark.plans.earnings import STANDARD, EarningsRules
from quartermark.plans.filings import (
    PERIOD_KEYS,
    compare_to_guidance,
    get_bounded_forecasts,
    guidance_band_columns,
)
from quartermark.sources.market import MarketData
from quartermark.sources.schemas import PERIOD_INCOME, TableSpec, columns
from quartermark.sources.warehouse import Target, Warehouse, open_warehouse
from quartermark.streaming.intake import ALL_AVAILABLE, Intake
from quartermark.streaming.lookups import get_or_build_lookup_table

_SECURITY_BUCKET_EXPR = "pmod(xxhash64(ts_code), 32)"
_QUARTER_PARTITION_EXPR = "trunc(period, 'quarter')"

FILING_LOG = TableSpec(
    "filing_log",
    columns(
        """ts_code string, period date, ann_date date, step int, profit double, profit_l double,
        profit_u double"""
    ),
    partition=_SECURITY_BUCKET_EXPR,
)

SHARE_CHANGES = TableSpec(
    "share_changes",
    columns("ts_code string, share_date date, total_share double"),
    partition=_SECURITY_BUCKET_EXPR,
)

# Each row populates either the forecast columns or the flash report columns.
GUIDANCE_AND_FLASHES = TableSpec(
    "guidance_and_flashes",
    columns(
        """ts_code string, period date, forecast_date date, flash_date date, guidance_low double,
        guidance_high double, n_income double"""
    ),
    partition=_QUARTER_PARTITION_EXPR,
)

GUIDANCE_BREACHES = TableSpec(
    "guidance_breaches",
    {**GUIDANCE_AND_FLASHES.columns, "direction": "string"},
    partition=_QUARTER_PARTITION_EXPR,
)


def stream_period_income(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Target = None,
    *,
    rules: EarningsRules = STANDARD,
    intake: Intake = ALL_AVAILABLE,
) -> DataFrame:
    """Update ``period_income`` as filings arrive, possibly out of order, and return the table.

    The table always matches the result of running daily updates on the filings received so far.
    """
    warehouse = open_warehouse(spark, warehouse)
    filings = updates.get_announcements(intake.feeds(spark, source))
    writer = filings.writeStream.foreachBatch(
        lambda batch_df, _: apply_filings(batch_df, source, warehouse, rules)
    )
    intake.run(writer, warehouse.table(PERIOD_INCOME).path)
    return warehouse.table(PERIOD_INCOME).read()


def apply_filings(
    batch_df: DataFrame,
    source_dir: str | os.PathLike,
    warehouse: Warehouse,
    rules: EarningsRules,
) -> None:
    """Add a micro-batch to the filing log and replay the history of the affected securities.

    The replay is needed because a late filing can change every later row for its security. Only
    the affected buckets are read, and only years with changed rows are rewritten. The log is
    deduplicated, so reprocessing a batch is idempotent.
    """
    incoming = checkpoint(updates.deduplicate_announcements(batch_df))
    log = warehouse.table(FILING_LOG)
    if not (buckets := log.partitions_of(incoming)):
        return
    merged_log = updates.deduplicate_announcements(
        log.read(buckets).unionByName(incoming)
    )
    log.replace_partitions(buckets, merged_log)

    affected_securities = broadcast_if_small(incoming.select("ts_code").distinct())
    shares = get_or_build_lookup_table(
        warehouse.table(SHARE_CHANGES), source_dir, ["dailybasic"], _get_share_changes
    )
    table = warehouse.table(PERIOD_INCOME)
    filings, share_counts, existing = (
        df.join(affected_securities, "ts_code", "left_semi")
        for df in (log.read(buckets), shares.read(buckets), table.read())
    )
    history = asof_join(
        filings, History(share_counts, "share_date", is_reduced=True), "ann_date"
    )
    changes = updates.resolve_merge_actions(
        updates.compute_proposed_rows(history, rules), rules=rules
    )
    merge_earnings(
        table, checkpoint(updates.get_final_rows(changes).exceptAll(existing)), rules
    )


def stream_guidance_breaches(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Target = None,
    *,
    max_age_days: int = 180,
    intake: Intake = ALL_AVAILABLE,
) -> DataFrame:
    """Append an alert for each flash report profit outside recent guidance and return all alerts.

    Filings can arrive out of order and arbitrarily late, so they are stored in a table rather than
    in streaming state. Each micro-batch reads only the quarter partitions it affects.
    """
    warehouse, feeds = open_warehouse(spark, warehouse), intake.feeds(spark, source)
    guidance = (
        get_bounded_forecasts(feeds)
        .withColumns(guidance_band_columns())
        .select(*PERIOD_KEYS, "forecast_date", "guidance_low", "guidance_high")
    )
    flash_reports = (
        feeds.table("express")
        .withColumnsRenamed({"end_date": "period", "ann_date": "flash_date"})
        .where(F.col("n_income").isNotNull())
    )
    writer = union_by_name([guidance, flash_reports]).writeStream.foreachBatch(
        lambda batch_df, _: record_guidance_breaches(batch_df, warehouse, max_age_days)
    )
    intake.run(writer, warehouse.table(GUIDANCE_BREACHES).path)
    return warehouse.table(GUIDANCE_BREACHES).read()


def record_guidance_breaches(
    batch_df: DataFrame, warehouse: Warehouse, max_age_days: int
) -> None:
    """Store a micro-batch of forecasts and flash reports, and record new breaches in its periods.

    Both tables are deduplicated, so reprocessing a batch is idempotent.
    """
    incoming = checkpoint(batch_df.distinct())
    filings = warehouse.table(GUIDANCE_AND_FLASHES)
    if not (quarters := filings.partitions_of(incoming)):
        return
    filings.replace_partitions(quarters, add_distinct(filings.read(quarters), incoming))

    affected = filings.read(quarters).join(
        incoming.select(*PERIOD_KEYS), PERIOD_KEYS, "left_semi"
    )
    guidance_keys = [*PERIOD_KEYS, "forecast_date"]
    flash_keys = [*PERIOD_KEYS, "flash_date"]
    guidance = affected.select(*guidance_keys, "guidance_low", "guidance_high").dropna()
    flash_reports = affected.select(*flash_keys, "n_income").dropna()
    # Pair dates first so they are part of the join keys, spreading a skewed period across tasks.
    date_pairs = (
        guidance.select(*guidance_keys)
        .distinct()
        .join(flash_reports.select(*flash_keys).distinct(), PERIOD_KEYS)
        .where(F.datediff("flash_date", "forecast_date").between(0, max_age_days))
    )
    breaches = (
        date_pairs.join(guidance, guidance_keys)
        .join(flash_reports, flash_keys)
        .withColumn("direction", compare_to_guidance("n_income"))
        .where(F.col("direction") != "within")
    )
    alerts = warehouse.table(GUIDANCE_BREACHES)
    new_alerts = GUIDANCE_BREACHES.bind(breaches).exceptAll(alerts.read(quarters))
    alerts.merge(checkpoint(new_alerts), add_distinct)


def _get_share_changes(market: MarketData) -> DataFrame:
    history = histories.get_total_share_history(market)
    return value_changes(history.rows, history.key, history.values, history.time)
