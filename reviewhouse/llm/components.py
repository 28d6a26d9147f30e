"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import saved


def _towards_minimum(edges: DataFrame, job: str) -> DataFrame:
    """Link each neighbour b of every node a to the smallest of a and its neighbours."""
    # Written first, so that both sides of the join are plain shuffles and a node
    # with very many neighbours can be split over several tasks.
    least = saved(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), job)
    return edges.join(least, "a")


def _large_star(edges: DataFrame, job: str) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_towards_minimum(both, job).where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame, job: str) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    linked = _towards_minimum(edges, job)
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
            .unionByName(linked.select("a", F.col("least").alias("b"))).distinct())


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``edges`` has two columns of one orderable type; NULLs, loops and repeated
    links are ignored.  Alternates two steps that link each node's neighbours to
    the smallest of them, which ends in a number of rounds that grows with the
    logarithm of the graph's size, also for long chains.  Each round is a saved
    table; the driver only sees a count and a checksum.
    """
    a, b = edges.columns
    edges = saved(edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), job)
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if now == seen or not now[0]:
            break
        seen = now
        edges = saved(_small_star(saved(_large_star(edges, job), job), job), job)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
