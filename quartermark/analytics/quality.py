"""Data quality checks for the source feeds and the stored earnings table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import DateLike, date_literal
from quartermark.jobs.earnings import catch_up_updates
from quartermark.operators.keyed import union_by_name
from quartermark.plans.earnings import STANDARD, EarningsRules, build_period_income
from quartermark.plans.universe import filter_to_universe
from quartermark.sources.market import MarketData, Source, open_market
from quartermark.sources.schemas import FEEDS, PERIOD_INCOME
from quartermark.sources.warehouse import Target, open_warehouse

# Feeds expected to be unique on security and date columns (plus report type for `income`).
KEYED_FEEDS = (
    "daily",
    "dailybasic",
    "income",
    "forecast",
    "express",
    "finaindicator",
    "pledge_stat",
    "stk_holdernumber",
)

# Feeds from which the report reads the latest row.
REPORT_FEEDS = (
    "daily",
    "dailybasic",
    "finaindicator",
    "pledge_stat",
    "stk_holdernumber",
    "stk_holdertrade",
)

# Tolerance for comparing earnings values: relative for magnitudes above 1, absolute otherwise.
TOLERANCE = 1e-9


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, keys with conflicting values and unknown securities in each feed."""
    market = open_market(spark, source)
    listed = market.securities().withColumn("is_listed", F.lit(True))
    per_security = union_by_name(_key_counts(market, name) for name in KEYED_FEEDS)
    is_orphan = F.col("is_listed").isNull()
    counts = per_security.join(listed, "ts_code", "left").withColumns(
        {
            "orphan_rows": F.when(is_orphan, F.col("row_count")),
            "orphan_codes": F.when(is_orphan, 1),
        }
    )
    all_feeds = spark.range(1).select(
        F.explode(F.lit(list(KEYED_FEEDS))).alias("table_name")
    )
    metric_cols = counts.drop("table_name", "ts_code", "is_listed").columns
    return (
        union_by_name([counts, all_feeds])
        .groupBy("table_name")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def _key_counts(market: MarketData, name: str) -> DataFrame:
    df = market.table(name)
    key_cols = [
        "ts_code",
        *FEEDS[name].date_columns,
        *(["report_type"] if name == "income" else []),
    ]
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key = distinct_rows.groupBy(*key_cols).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    return per_key.groupBy("ts_code").agg(
        F.lit(name).alias("table_name"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
    )


def report_input_staleness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the age of the report's input rows for each trading day and feed.

    A row is valid until the security's next update. Securities are counted per validity interval
    before the intervals are exploded into dates, which avoids a row per security per day.
    """
    market = open_market(spark, source)
    trading_days = market.trading_days()
    first_day = min(trading_days, default=date.max)
    last_day = max(trading_days, default=date.min)
    updates = union_by_name(
        market.through(last_day)
        .table(name)
        .select(
            F.lit(index).alias("feed"), "ts_code", F.col(FEEDS[name].clock).alias("day")
        )
        for index, name in enumerate(REPORT_FEEDS)
    )
    # Set size is bounded by the number of calendar days, regardless of a security's row count.
    update_dates = updates.groupBy("ts_code", "feed").agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )
    next_update = F.get("days", F.col("place") + 1)
    intervals = (
        filter_to_universe(update_dates, market)
        .select("feed", "days", F.posexplode("days").alias("place", "updated"))
        .withColumn(
            "used_until", F.least(F.date_sub(next_update, 1), date_literal(last_day))
        )
        .where(F.col("used_until") >= date_literal(first_day))
        .groupBy("feed", "updated", "used_until")
        .count()
    )

    interval_dates = F.sequence(
        F.greatest("updated", date_literal(first_day)), "used_until"
    )
    age = F.datediff("report_date", "updated")
    age_stats = (
        intervals.withColumn("report_date", F.explode(interval_dates))
        .groupBy("report_date", "feed")
        .agg(
            F.sum("count").alias("covered"),
            (F.sum(age * F.col("count")) / F.sum("count")).alias("mean_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )
    feeds = F.posexplode(F.lit(list(REPORT_FEEDS))).alias("feed", "source_table")
    date_spine = market.calendar.table(trading_days, "report_date").select(
        "report_date", feeds
    )
    n_covered = F.coalesce("covered", F.lit(0))
    n_securities = market.securities().agg(F.count("*")).scalar()
    return date_spine.join(age_stats, ["report_date", "feed"], "left").select(
        "report_date",
        "source_table",
        n_covered.alias("covered"),
        (n_securities - n_covered).alias("uncovered"),
        "mean_age_days",
        "max_age_days",
    )


def reconcile_period_income(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    *,
    after: DateLike | None = None,
    rules: EarningsRules = STANDARD,
) -> DataFrame:
    """Return the periods where the incrementally maintained earnings differ from a full rebuild.

    The incremental table is read from ``warehouse``. If no warehouse is given, it is derived by
    replaying daily updates on a table last rebuilt on the ``after`` date.
    """
    market = open_market(spark, source)
    if warehouse is None:
        updated = catch_up_updates(spark, market, after=after, rules=rules)
    else:
        updated = open_warehouse(spark, warehouse).table(PERIOD_INCOME).read()

    value_cols = ["income", "income_l", "income_u"]
    sides = {"updated": updated, "rebuilt": build_period_income(market, rules)}
    left, right = (
        df.select(*PERIOD_INCOME.keys, F.struct(*value_cols).alias(side))
        for side, df in sides.items()
    )
    status = (
        F.when(F.col("rebuilt").isNull(), "only_updated")
        .when(F.col("updated").isNull(), "only_rebuilt")
        .when(~_values_match("income"), "income_differs")
        .when(~(_values_match("income_l") & _values_match("income_u")), "bounds_differ")
    )
    comparison = left.join(right, list(PERIOD_INCOME.keys), "full").select(
        *PERIOD_INCOME.keys,
        status.alias("status"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in sides
            for name in value_cols
        ),
    )
    return comparison.where(F.col("status").isNotNull())


def _values_match(col_name: str) -> Column:
    updated = F.col(f"updated.{col_name}")
    rebuilt = F.col(f"rebuilt.{col_name}")
    scale = F.greatest(F.lit(1.0), F.abs(updated), F.abs(rebuilt))
    return F.coalesce(
        F.abs(updated - rebuilt) <= TOLERANCE * scale, updated.eqNullSafe(rebuilt)
    )
