"""Point-in-time backtests of the valuation model, using only earnings published as of each date.

Rebalancing happens on the last trading day of each month. Returns ignore splits and trading costs.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.functions.dates import month_number
from quartermark.functions.ratios import clamp, relative_change
from quartermark.functions.valuation import (
    DEFAULT_MODEL,
    ValuationModel,
    float_market_value,
)
from quartermark.operators.ranking import Ranking, average_rank, with_ranks
from quartermark.operators.windows import PRECEDING_FRAME
from quartermark.plans import histories, point_in_time
from quartermark.sources.market import Source, open_market


def point_in_time_valuations(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Value each security on each day it traded, using the earnings published as of that day."""
    return point_in_time.compute_valuations(
        open_market(spark, source), model=model
    ).select(
        "ts_code",
        "trade_date",
        "price",
        "trailing_eps",
        "ci_market_value",
        "co",
        "curr_pe",
        "val_m",
        "pd",
    )


def pe_history_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each security's last positive P/E of each month with its trailing 365-day range."""
    pe_ratios = point_in_time.compute_positive_pe_ratios(open_market(spark, source))
    # Array sizes are bounded: at most 31 observations per month, and 13 months per window.
    monthly = pe_ratios.groupBy(
        "ts_code", month_number("trade_date").alias("month")
    ).agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "curr_pe"))).alias(
            "observed"
        )
    )
    trailing_window = (
        Window.partitionBy("ts_code").orderBy("month").rangeBetween(-12, 0)
    )
    trailing = monthly.select(
        "ts_code",
        F.element_at("observed", -1).alias("last"),
        F.flatten(F.collect_list("observed").over(trailing_window)).alias("observed"),
    )
    in_window = F.filter(
        "observed", lambda obs: F.datediff("last.trade_date", obs["trade_date"]) < 365
    )
    pe_history = trailing.select(
        "ts_code", "last.*", F.sort_array(in_window["curr_pe"]).alias("sorted")
    )

    sorted_pe = F.col("sorted")
    size = F.size("sorted")
    median_low = sorted_pe[F.shiftright(size - 1, 1)]
    median_high = sorted_pe[F.shiftright(size, 1)]
    return pe_history.select(
        "ts_code",
        "trade_date",
        "curr_pe",
        size.cast("long").alias("observations"),
        sorted_pe[0].alias("pe_min"),
        ((median_low + median_high) / 2).alias("pe_median"),
        sorted_pe[size - 1].alias("pe_max"),
        ((F.array_position(sorted_pe, F.col("curr_pe")) - 1) / size).alias(
            "share_below"
        ),
    )


def undervalued_episodes(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Find each run of sessions in which a security traded below fair value, with its return."""
    valuations = point_in_time.compute_valuations(
        open_market(spark, source), model=model
    )
    is_undervalued = F.col("pd") > 0
    # Gaps and islands: an episode and its exit day share the count of prior non-undervalued days.
    preceding_window = (
        Window.partitionBy("ts_code")
        .orderBy("trade_date")
        .rowsBetween(*PRECEDING_FRAME)
    )
    daily = valuations.where(F.col("pd").isNotNull()).withColumn(
        "episode", F.count(F.when(~is_undervalued, 1)).over(preceding_window)
    )
    entry_price = F.min_by("price", "trade_date")
    exit_price = F.max(F.when(~is_undervalued, F.col("price")))
    episodes = daily.groupBy("ts_code", "episode").agg(
        F.min("trade_date").alias("start_date"),
        F.max(F.when(is_undervalued, F.col("trade_date"))).alias("end_date"),
        F.count_if(is_undervalued).alias("sessions"),
        entry_price.alias("entry_price"),
        F.max("pd").alias("peak_pd"),
        F.max(F.when(~is_undervalued, F.col("trade_date"))).alias("exit_date"),
        relative_change(exit_price, entry_price).alias("episode_return"),
    )
    return episodes.where(F.col("sessions") > 0).drop("episode")


def upside_quintile_backtest(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute returns and cumulative growth for upside quintile portfolios, rebalanced monthly."""
    constituents = point_in_time.get_rebalance_constituents(
        open_market(spark, source), model
    )
    ranked = with_ranks(
        constituents.select("rebalance_date", "ts_code", "pd", "forward_return"),
        ["rebalance_date"],
        {"rank": Ranking("pd", then_by=("ts_code",))},
    )
    quintile = F.expr("CAST(1 + 5 * rank.below DIV rank.size AS INT)")
    monthly = ranked.groupBy("rebalance_date", quintile.alias("quintile")).agg(
        F.count("*").alias("securities"),
        F.avg("pd").alias("mean_pd"),
        F.avg("forward_return").alias("mean_return"),
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("rebalance_date")
    return monthly.withColumn(
        "growth", F.product(1 + F.col("mean_return")).over(cumulative_window)
    )


def signal_rank_correlations(
    spark: SparkSession, source: Source, *, model: ValuationModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute monthly rank correlations of upside, earnings yield, size and margin with returns."""
    signals = {
        "upside": F.col("pd"),
        "earnings_yield": F.col("trailing_eps") / F.col("price"),
        "size": F.col("ci_market_value"),
        "margin": F.col("co"),
    }
    metric_cols = [*signals, "forward_return"]
    constituents = point_in_time.get_rebalance_constituents(
        open_market(spark, source), model
    )
    ranked = with_ranks(
        constituents.withColumns(signals).select("rebalance_date", *metric_cols),
        ["rebalance_date"],
        {f"{name}_rank": Ranking(name) for name in metric_cols},
    )
    ranks = ranked.select(
        "rebalance_date",
        *(average_rank(f"{name}_rank").alias(name) for name in metric_cols),
    ).unpivot(
        ["rebalance_date", "forward_return"], list(signals), "signal_name", "signal"
    )

    stddev_product = F.sqrt(F.var_pop("signal") * F.var_pop("forward_return"))
    correlation = clamp(
        F.try_divide(F.covar_pop("signal", "forward_return"), stddev_product), -1.0, 1.0
    )
    return ranks.groupBy("rebalance_date", "signal_name").agg(
        F.count("*").alias("securities"),
        F.when(F.count("*") >= 3, correlation).alias("rank_correlation"),
    )


def valuation_parameter_sweep(
    spark: SparkSession,
    source: Source,
    *,
    base_pes: Sequence[int] = (20, 30, 40),
    decay_pcts: Sequence[int] = (80, 90, 100),
    margin_pivot_pcts: Sequence[int] = (20, 30, 40),
) -> DataFrame:
    """Compute the returns of undervalued securities for each combination of model parameters.

    The whole parameter grid is evaluated in one pass and partially aggregated before the shuffle.
    """
    param_cols = ["base_pe", "decay_pct", "margin_pivot_pct"]
    param_grid = F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in zip(param_cols, values))
            )
            for values in product(base_pes, decay_pcts, margin_pivot_pcts)
        )
    )
    size_steps = DEFAULT_MODEL.size_steps(F.col("ci_market_value")).alias("size_steps")
    constituents = point_in_time.get_rebalance_constituents(
        open_market(spark, source)
    ).select(
        "rebalance_date", "price", "trailing_eps", "co", "forward_return", size_steps
    )
    fair_value = (
        F.col("base_pe")
        * F.pow(F.col("decay_pct") / 100, "size_steps")
        * (F.col("co") + DEFAULT_MODEL.margin_pivot - F.col("margin_pivot_pct") / 100)
        * F.col("trailing_eps")
    )
    is_selected = (F.col("trailing_eps") > 0) & (fair_value > F.col("price"))
    monthly = (
        constituents.select("*", F.inline(param_grid))
        .withColumn("pick_return", F.when(is_selected, F.col("forward_return")))
        .groupBy(*param_cols, "rebalance_date")
        .agg(
            F.count("pick_return").alias("picks"),
            F.avg("pick_return").alias("pick_return"),
            F.avg("forward_return").alias("market_return"),
        )
    )
    all_combinations = spark.range(1).select(
        F.inline(param_grid), F.lit(0).alias("picks")
    )
    return (
        monthly.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            F.sum("picks").alias("picks"),
            F.count("pick_return").alias("months"),
            F.avg("pick_return").alias("mean_return"),
            F.avg(F.col("pick_return") - F.col("market_return")).alias("mean_excess"),
        )
    )


def capped_index_weights(
    spark: SparkSession, source: Source, *, cap_multiple: float = 5.0
) -> DataFrame:
    """Compute month-end float market value weights, capped at ``cap_multiple`` times equal weight.

    Excess weight is redistributed pro rata to the uncapped securities. No iteration is needed:
    capping the top k securities and rescaling the rest so the weights sum to 1 gives a lower bound
    on the scale factor that is exact for the correct k, so the scale factor is the maximum over k.
    """
    if cap_multiple < 1:
        raise ValueError("Weights capped below the equal weight cannot sum to 1")
    market = open_market(spark, source)
    month_ends = market.calendar.month_ends()
    timeline = point_in_time.build_quote_timeline(
        market, [histories.share_counts(market)], month_ends
    )
    constituents = timeline.where(point_in_time.is_traded_on(month_ends)).select(
        F.col("trade_date").alias("rebalance_date"),
        "ts_code",
        float_market_value(F.col("price"), F.col("float_share")).alias(
            "ci_market_value"
        ),
    )
    constituents = constituents.where(F.col("ci_market_value") > 0)

    group_keys = ["rebalance_date"]
    ranked = with_ranks(constituents, group_keys, {"rank": Ranking("ci_market_value")})
    cap = cap_multiple / F.col("rank.size")
    n_larger = F.col("rank.size") - F.col("rank.through")
    scale_factors = ranked.groupBy(group_keys).agg(
        F.max(cap).alias("cap"),
        F.max((1 - n_larger * cap) / F.col("rank.sum_through")).alias("scale"),
    )
    weight = F.least("cap", F.col("scale") * F.col("ci_market_value"))
    # Safe to broadcast: there is only one scale factor per calendar month.
    return ranked.join(F.broadcast(scale_factors), group_keys).select(
        *constituents.columns, weight.alias("weight")
    )
