"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to its least neighbour, itself included."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(least.withColumnRenamed("m", "v"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each vertex of the links (u, v) with the least vertex that it can reach: (node, root).

    Two rewirings alternate until nothing changes. The number of links never
    grows, and a vertex with very many links is reduced by partial aggregation
    and a join that can be split. Links with a null end or from a vertex to
    itself are ignored. A component's least vertex is not among the nodes.
    """
    links = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
