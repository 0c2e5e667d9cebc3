"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable from it.

    Each pass hangs the neighbours of a node on its smallest neighbour, first
    the larger ones, then the smaller ones, until only stars around the
    smallest ids are left; long chains shrink geometrically.  Minima are
    combined before the shuffle, so a node with very many links does not
    gather in one task.  Links with a null end and links of an id to itself
    are ignored; an empty table gives an empty table.
    """
    shared_root(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = (both.where("v > u").join(lowest, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = (hung.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").union(lowest.select("u", F.col("m").alias("v")))
                 .distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum, equal only if a pass changed nothing."""
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
