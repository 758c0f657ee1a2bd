"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import join_split, materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    """For each ``a``: the least of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _few_files(links: DataFrame, count: int) -> DataFrame:
    """``links``, about ``count`` of them, in no more parts than they fill with a million each, but eight at least."""
    return links.coalesce(max(8, count // 1_000_000))


def _progress(links: DataFrame) -> tuple[int, bool]:
    """How many links there are, and whether a node is still linked to more than the least node of its component."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return tuple(nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.coalesce(F.max(F.expr("up > 0 AND links > 1")), F.lit(False))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until every node has one link, to the least of its component: each node passes its least
    neighbour to its larger ones, then to its smaller ones. Every step is a table in the shared folder; a node with
    very many neighbours is split over tasks.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        count, open_ = _progress(links)
        if not open_:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (join_split(both, _least_neighbours(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        larger = materialize(_few_files(larger, count), "links")
        least = _least_neighbours(larger)
        smaller = join_split(larger, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(_few_files(smaller.unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), count), "links")
