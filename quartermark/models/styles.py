"""Cluster similar securities into styles, as an alternative to manually maintained segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermark.functions.dates import DateLike
from quartermark.operators.lineage import checkpoint
from quartermark.plans.report import build_valuation_snapshot
from quartermark.sources.market import Source, open_market


def valuation_clusters(
    spark: SparkSession,
    source: Source,
    *,
    day: DateLike | None = None,
    styles: int = 6,
    seed: int = 7
) -> DataFrame:
    """Cluster profitable securities into at most ``styles`` groups by size, P/E and gross margin.

    Size and P/E are log-transformed, and all three features are standardized for k-means.
    """
    market = open_market(spark, source)
    columns = ["ts_code", "ci_market_value", "curr_pe", "grossprofit_margin"]
    raw_features = F.array(
        F.ln("ci_market_value"), F.ln("curr_pe"), "grossprofit_margin"
    )
    securities = checkpoint(
        build_valuation_snapshot(market, market.day_or_last(day))
        .where(
            "ci_market_value > 0 AND curr_pe > 0 AND grossprofit_margin BETWEEN 0 AND 1"
        )
        .select(*columns, array_to_vector(raw_features).alias("point"))
    )
    styles = securities.select(*columns[1:]).distinct().limit(styles).count()
    if styles < 2:
        return securities.select(*columns, F.lit(0).alias("cluster_id"))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(securities).transform(securities)
    k_means = KMeans(k=styles, seed=seed, maxIter=100, tol=0.01, solver="row")
    clustered = k_means.fit(scaled).transform(scaled)
    return clustered.select(*columns, F.col("prediction").alias("cluster_id"))
