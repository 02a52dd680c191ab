"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import dropped, written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the smallest node
    of a component being its name.

    Alternates two steps until every node hangs directly on the smallest of its
    component: each node ties its larger neighbours, then its smaller ones, to
    the smallest node it knows. Links known to form such stars cost least. Only
    minima are gathered per node, never its neighbours, so a node with very
    many links is no burden. Each round is written to the shared folder.
    """
    edges = links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a <> b")
    edges = written(edges.distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "m")
        larger = larger.where("a <> m").distinct().withColumnRenamed("m", "b")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), "m")
        last, edges = edges, written(tied.unionAll(least).distinct().withColumnRenamed("m", "b"), "links")
        dropped(last)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either has one tie to a smaller one, or is such a smaller one."""
    ends = edges.select("a", F.lit(1).alias("ties"), F.lit(0).alias("root"))
    ends = ends.unionAll(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("ties").alias("ties"), F.max("root").alias("root"))
    return nodes.where("ties + root > 1").count() == 0
