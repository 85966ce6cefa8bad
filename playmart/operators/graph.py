"""Iterative graph algorithms as DataFrame loops.

Each round is a few joins and aggregations over the edge and vertex tables;
the vertex table is checkpointed to reliable storage after every round, so the
plan stays one round deep and a lost executor recomputes at most one round.
Only a scalar (how many labels changed, how far ranks moved) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    ``vertices``: column ``v``; ``edges``: columns ``a``, ``b`` (undirected).
    Each round takes the least label among a vertex and its neighbours, then
    jumps each label to its own label's label, which roughly halves the
    distance labels still have to travel; rounds go on until no label changes.
    Returns ``v``, ``component``.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"),
                                                           F.col("a").alias("b")))
    both = both.where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint(eager=True)
    changed = 1
    while changed:
        offered = both.join(labels, both["a"] == labels["v"]).select(
            F.col("b").alias("v"), F.col("label"))
        stepped = (labels.unionByName(offered).groupBy("v")
                   .agg(F.min("label").alias("label")))
        parent = stepped.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("v", F.least(F.col("label"), F.coalesce("grand", "label"))
                          .alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).count())
        labels = jumped
    return labels.select("v", F.col("label").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 5e-4) -> DataFrame:
    """Weighted PageRank. ``vertices``: ``v``; ``edges``: ``src``, ``dst``, ``w`` (> 0).

    A vertex passes ``damping`` of its rank along its out-edges in proportion to
    their weights; rank held by vertices without out-edges is spread evenly, as
    is the ``1 - damping`` share. Ranks sum to 1. Stops when no rank changes by more
    than ``tolerance`` of itself in a round; what is left then shrinks by ``damping`` a
    round, so ranks end about ``tolerance / (1 - damping)`` from the fixed point.
    Returns ``v``, ``rank``.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    shares = (edges.join(out_w, "src")
              .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
              .checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    ranks = (vertices.join(has_out, "v", "left")
             .select("v", F.col("has_out").isNull().alias("ends"), F.lit(1.0 / n).alias("rank")).checkpoint(eager=True))
    delta = 1.0
    while delta > tolerance:
        dangling = ranks.where("ends").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (shares.join(ranks.withColumnRenamed("v", "src"), "src")
                .groupBy(F.col("dst").alias("v"))
                .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow")))
        new = (ranks.select("v", "ends").join(flow, "v", "left")
               .select("v", "ends", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0)))
                       .alias("rank"))
               .checkpoint(eager=True))
        delta = (new.join(ranks.select("v", F.col("rank").alias("old")), "v")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
        ranks = new
    return ranks.select("v", "rank")
