"""Connected components of links between rows, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionlens.llm.tables import saved, with_group_value


def _smallest_first(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different nodes, as (a, b) with a > b."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or up = 1 and least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links ``(a, b)``.

    Each round hands every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until only stars are left. Nodes with very many links are
    shared among tasks. Links with a null end are ignored; nodes without links to
    others do not appear.
    """
    edges = saved(_smallest_first(links.where("a is not null and b is not null").select("a", "b")), "links")
    while not _only_stars(edges):
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        near = with_group_value(both.select("e.*"), "a", "b", F.col("b"), F.min)
        large = _smallest_first(near.where("b > a").select("b", F.least("of_group", "a").alias("a")))
        near = with_group_value(large, "a", "b", F.col("b"), F.min)
        small = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("of_group").alias("b"))
        edges = saved(_smallest_first(small), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
