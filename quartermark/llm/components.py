"""Connected components by repeated graph contraction, without collecting any whole component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermark.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (``node``, ``component``) for every endpoint in ``edges`` (``left``, ``right``).

    Each node takes the neighbour with the smallest hash, itself included, as its representative,
    and the algorithm recurses on the remaining edges between representatives. The expected number
    of passes is logarithmic (Bögeholz, Brand and Todor, 2020). Each component is labelled
    with the id of one of its nodes.
    """
    edges = scratch.store(edges.select("left", "right"))
    if edges.isEmpty():
        return edges.toDF("node", "component")
    endpoints = F.array("left", "right")
    min_endpoint = F.when(
        F.xxhash64("left") < F.xxhash64("right"), endpoints[0]
    ).otherwise(endpoints[1])
    representatives = scratch.store(
        edges.select(F.explode(endpoints).alias("node"), min_endpoint.alias("first"))
        .groupBy("node")
        .agg(F.min_by("first", F.xxhash64("first")).alias("component"))
    )
    contracted = relabel(
        relabel(edges, "left", representatives), "right", representatives
    )
    remaining = contracted.where(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return relabel(
        representatives,
        "component",
        connected_components(remaining.distinct(), scratch),
    )


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``node_col`` with component ids, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = df.join(labels, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        df.columns
    )
