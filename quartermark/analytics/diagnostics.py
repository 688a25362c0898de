"""Report diagnostics: missing inputs, look-ahead bias and inconsistent filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark import defaults
from quartermark.functions.dates import DateLike
from quartermark.functions.ratios import growth
from quartermark.operators.keyed import max_row_per_key
from quartermark.plans.filings import (
    PERIOD_KEYS,
    get_reported_periods,
    compute_year_to_date_actuals,
)
from quartermark.plans.report import (
    get_report_days,
    build_valuation_panel,
    build_valuation_snapshot,
)
from quartermark.sources.market import YEAR_TO_DATE, Source, open_market


def unvalued_securities(
    spark: SparkSession, source: Source, *, day: DateLike | None = None
) -> DataFrame:
    """Return the securities that the day's report cannot value, with one row per missing input."""
    input_checks = {
        "price": F.col("price") > 0,
        "float_share": F.col("float_share") > 0,
        "gross_margin": F.col("grossprofit_margin").isNotNull(),
        "trailing_earnings": F.col("sum_pre_quarter").isNotNull(),
    }
    missing_inputs = F.array(
        *(
            F.when(is_valid, None).otherwise(name)
            for name, is_valid in input_checks.items()
        )
    )
    market = open_market(spark, source)
    valuations = build_valuation_snapshot(market, market.day_or_last(day))
    return valuations.where(F.col("pd").isNull()).select(
        "ts_code",
        "name",
        F.explode(F.array_compact(missing_inputs)).alias("missing_input"),
    )


def report_look_ahead(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = defaults.BACKFILL_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Count the securities valued on a not-yet-announced period for each backfilled day.

    Reports use earnings from the period end date, which introduces look-ahead bias. Of the
    ``securities`` with a fair value, ``unannounced`` are early, by ``mean_days_early`` on average.
    """
    market = open_market(spark, source)
    valuations = build_valuation_panel(
        market, get_report_days(market, start, end)
    ).where("val_m IS NOT NULL")
    days_early = F.datediff("first_ann_date", "report_date")
    # Collapse to one row per security and period before the join. The calendar bounds the array.
    periods = valuations.groupBy(*PERIOD_KEYS).agg(
        F.collect_list("report_date").alias("days")
    )
    return (
        periods.join(get_reported_periods(market), PERIOD_KEYS, "left")
        .select("first_ann_date", F.explode("days").alias("report_date"))
        .groupBy("report_date")
        .agg(
            F.count("*").alias("securities"),
            F.count_if(days_early > 0).alias("unannounced"),
            F.avg(F.when(days_early > 0, days_early)).alias("mean_days_early"),
        )
    )


def year_to_date_mismatches(
    spark: SparkSession, source: Source, *, tolerance: float = 0.005
) -> DataFrame:
    """Return the periods whose year-to-date statement does not match the sum of their quarters.

    Forecast bands subtract earlier quarters from year-to-date guidance, so a mismatch makes that
    year's bands unreliable. The usual cause is a restatement of only one statement type.
    """
    market = open_market(spark, source)
    ytd_statements = (
        market.table("income")
        .where(F.col("report_type") == YEAR_TO_DATE)
        .withColumnsRenamed({"end_date": "period", "n_income_attr_p": "stated_total"})
    )
    stated_total = F.col("stated_total")
    sum_of_quarters = F.col("actual")
    return (
        compute_year_to_date_actuals(market)
        .join(
            max_row_per_key(ytd_statements, PERIOD_KEYS, by=["ann_date"]), PERIOD_KEYS
        )
        .where(F.abs(sum_of_quarters - stated_total) > tolerance * F.abs(stated_total))
        .select(
            *PERIOD_KEYS,
            stated_total,
            sum_of_quarters.alias("sum_of_quarters"),
            growth(sum_of_quarters, stated_total).alias("relative_gap"),
        )
    )
