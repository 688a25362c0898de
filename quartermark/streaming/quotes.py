"""Streaming jobs for closing prices and share counts."""

import os
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import date_literal
from quartermark.functions.valuation import (
    DEFAULT_MODEL,
    ValuationModel,
    float_market_value,
)
from quartermark.jobs.earnings import load_or_rebuild_period_income
from quartermark.operators.asof import (
    History,
    asof_join,
    get_latest_rows,
    build_timeline,
)
from quartermark.operators.keyed import union_by_name, value_counts
from quartermark.operators.lineage import checkpoint
from quartermark.operators.sizing import SlicePlan
from quartermark.plans import histories
from quartermark.plans.prices import get_daily_closes
from quartermark.plans.report import (
    fair_value_columns,
    valuation_inputs,
    with_target_multiple,
)
from quartermark.plans.universe import filter_to_universe
from quartermark.sources.market import MarketData
from quartermark.sources.schemas import PERIOD_INCOME, TableSpec, columns
from quartermark.sources.warehouse import Target, Warehouse, open_warehouse
from quartermark.streaming.intake import ALL_AVAILABLE, Intake
from quartermark.streaming.lookups import get_or_build_lookup_table

LATEST_QUOTES = TableSpec(
    "latest_quotes",
    columns(
        """ts_code string, price_date date, price double, share_date date, total_share double,
        float_share double, ci_market_value double"""
    ),
    keys=("ts_code",),
)

DAILY_VALUATIONS = TableSpec(
    "daily_valuations",
    columns("""ts_code string, trade_date date, price double, sum_pre_quarter double,
        ci_market_value double, curr_pe double, val_m double, pd double"""),
    keys=("ts_code", "trade_date"),
    partition="trade_date",
)

VALUATION_INPUTS = TableSpec(
    "valuation_inputs",
    columns("""ts_code string, valid_from date, valid_to date, sum_pre_quarter double,
        float_share double, grossprofit_margin double"""),
    partition="year(coalesce(valid_to, DATE '9999-12-31'))",
)


def stream_latest_quotes(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Target = None,
    *,
    intake: Intake = ALL_AVAILABLE,
) -> DataFrame:
    """Upsert each security's latest price, share counts and float market value; return the table.

    Recency is based on trade date, not arrival time. Streaming state holds one row per security.
    """
    warehouse, feeds = open_warehouse(spark, warehouse), intake.feeds(spark, source)
    latest = get_latest_rows(
        [histories.prices(feeds), histories.share_counts(feeds)]
    ).withColumn(
        "ci_market_value", float_market_value(F.col("price"), F.col("float_share"))
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: warehouse.table(LATEST_QUOTES).merge(checkpoint(batch_df))
    )
    intake.run(writer, warehouse.table(LATEST_QUOTES).path)
    return warehouse.table(LATEST_QUOTES).read()


def stream_valuations(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Target = None,
    *,
    model: ValuationModel = DEFAULT_MODEL,
    intake: Intake = ALL_AVAILABLE,
) -> DataFrame:
    """Compute the daily report's valuations as closing prices arrive and return the table."""
    warehouse = open_warehouse(spark, warehouse)
    closes = intake.feeds(spark, source).table("daily")
    writer = closes.writeStream.foreachBatch(
        lambda batch_df, _: update_daily_valuations(batch_df, source, warehouse, model)
    )
    intake.run(writer, warehouse.table(DAILY_VALUATIONS).path)
    return warehouse.table(DAILY_VALUATIONS).read()


def update_daily_valuations(
    batch_df: DataFrame,
    source_dir: str | os.PathLike,
    warehouse: Warehouse,
    model: ValuationModel,
) -> None:
    """Recompute valuations for a micro-batch's trade dates and overwrite only those partitions.

    Incoming and existing closing prices are combined, keeping the highest per security and date,
    so updates are idempotent and independent of batch order.

    Each price row is shuffled once, before columns are added, to the task that both computes and
    writes its valuation.
    """
    table = warehouse.table(DAILY_VALUATIONS)
    row_counts = Counter(value_counts(batch_df, "trade_date"))
    if not (dates := sorted(row_counts)):
        return
    market = MarketData.from_folder(warehouse.spark, source_dir)
    existing = table.read(dates).selectExpr("ts_code", "trade_date", "price AS close")
    row_counts.update(value_counts(existing, "trade_date"))

    inputs = filter_to_universe(
        _load_valuation_inputs(market, source_dir, warehouse, model, dates[0]), market
    )
    # Seed every security in the master with a placeholder row, so only unknown codes are unmatched.
    placeholders = market.securities().withColumn("valid_from", date_literal(date.min))
    inputs = union_by_name([inputs, placeholders]).withColumnRenamed(
        "valid_from", "changed"
    )
    joined = asof_join(
        existing.unionByName(batch_df),
        History(inputs, "changed", is_reduced=True),
        "trade_date",
        slices=SlicePlan(warehouse.spark, row_counts),
    ).where(F.col("changed").isNotNull())
    closes = get_daily_closes(
        joined, "slice", "sum_pre_quarter", "float_share", "grossprofit_margin"
    )
    result = with_target_multiple(closes, model)
    result = result.withColumns(
        fair_value_columns("sum_pre_quarter", "curr_pe", "val_m", "pd")
    )
    table.replace_partitions(dates, result, arranged=True)


def _load_valuation_inputs(
    market: MarketData,
    source_dir: str | os.PathLike,
    warehouse: Warehouse,
    model: ValuationModel,
    start_date: date,
) -> DataFrame:
    """Load the earnings, float and margin timeline, pruning years ending before ``start_date``."""
    earnings = load_or_rebuild_period_income(market, warehouse)
    table = get_or_build_lookup_table(
        warehouse.table(VALUATION_INPUTS),
        source_dir,
        ["dailybasic", "finaindicator"],
        lambda feeds: build_timeline(
            valuation_inputs(feeds, earnings, date.max, model)
        ),
        warehouse.table(PERIOD_INCOME).version,
        model.band_rank,
    )
    return table.read(year for year in table.folders if int(year) >= start_date.year)
