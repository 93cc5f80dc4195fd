"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``. Returns ``node`` and ``component``
    for every node of a link; links to itself or with a null are left out.

    Each pass hangs neighbours on the smallest node seen from them, first the
    larger ones, then the smaller ones, until every node hangs directly on its
    smallest; links that already do so need no pass. The number of passes grows
    with the logarithm of the graph, a
    node with very many links is combined before it is shuffled, and each pass
    is checkpointed, so losing an executor costs one pass at most.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a != b").select(high, low).distinct().checkpoint()
    while not _all_hang_directly(edges):
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                            .distinct())


def _all_hang_directly(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node at most, which itself hangs on none."""
    ends = edges.selectExpr("inline(array(struct(a node, 1 hangs), struct(b node, 0 hangs)))")
    return ends.groupBy("node").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("least")).where(
        "n > 1 or n = 1 and least = 0").agg(F.count("*")).first()[0] == 0


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on the smallest node next to it or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = (edges.join(least, "a").where("b != least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
