"""Iterative graph algorithms as DataFrame joins: connected components and PageRank.

Each round is a join of the edge list with the current node values followed by
a partial aggregation; the node table is checkpointed every round so lineage
stays one round long and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playstar.sources.work import saved


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each connected component.

    ``edges`` has columns src, dst (undirected); ``nodes`` has column node
    (isolated nodes form their own component). Alternates two steps until the
    links stay the same: every node hands the smallest node it knows to its
    larger neighbours, then to its smaller ones. Each component shrinks to a
    star around its smallest node in a number of rounds that grows with the
    logarithm of its size, so long chains end as surely as dense groups.
    """
    links = (edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
             .where("node > other").distinct().checkpoint(eager=True))
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        links = (larger.join(least, "node").where("other > least").select(F.col("other").alias("node"), "least")
                 .unionByName(least).distinct().withColumnRenamed("least", "other").checkpoint(eager=True))
    return (nodes.select("node").distinct().join(links, "node", "left")
            .select("node", F.coalesce("other", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and an order-free checksum, two scalars that change when any link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def _laid_out_shares(weighted: DataFrame, nodes: DataFrame, tasks: int) -> DataFrame:
    """(from, to, share): the part of a node's rank that each of its edges passes on, partitioned and sorted by source."""
    return (weighted.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from"), "out_weight"), "src")
            .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
            .select("from", "to", (F.col("weight") / F.col("out_weight")).alias("share"))
            .repartition(tasks, "from").sortWithinPartitions("from").checkpoint(eager=True))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
             max_rounds: int = 1000) -> DataFrame:
    """(node, pagerank) over a weighted directed graph (src, dst, weight).

    Nodes are the edge ends. A node passes its rank along out-edges in
    proportion to weight; a node without out-edges spreads its rank evenly
    over all nodes. Iterates to the fixed point (L1 change below
    ``tolerance``). Nodes are numbered and the edges laid out by source once, so
    a round moves only ranks and what flows into each node. Every round ends with
    a checkpoint, so a round's plan never references the previous one; the rank
    held by nodes without out-edges and the change are two scalars read from the
    checkpointed round.
    """
    weighted = saved(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    ends = weighted.select(F.col("src").alias("node"), "weight").unionByName(
        weighted.select(F.col("dst").alias("node"), F.lit(None).cast("double").alias("weight")))
    nodes = saved(ends.groupBy("node").agg(F.sum("weight").alias("out_weight"))
                  .withColumn("id", F.monotonically_increasing_id()))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    conf = edges.sparkSession.conf
    tasks, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
    # A checkpoint of an adaptive plan forgets how its rows are laid out, and every round would shuffle the edges.
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        share = _laid_out_shares(weighted, nodes, tasks)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
    ranks = nodes.select("id", F.col("out_weight").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(F.col("out_weight").isNull()).count() / n
    for _ in range(max_rounds):
        inflow = (share.join(ranks.select(F.col("id").alias("from"), "rank"), "from")
                  .select(F.col("to").alias("id"), (F.col("share") * F.col("rank")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        held = ranks.select("id", F.lit(0.0).alias("inflow"), "has_out", F.col("rank").alias("old"))
        new = (inflow.unionByName(held, allowMissingColumns=True).groupBy("id")
               .agg(F.sum("inflow").alias("inflow"), F.max("has_out").alias("has_out"), F.max("old").alias("old"))
               .select("id", "has_out", "old", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"))
               .checkpoint(eager=True))
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        ranks = new.select("id", "has_out", "rank")
        dangling = stats["dangling"]
        if stats["delta"] < tolerance:
            return nodes.join(ranks, "id").select("node", F.col("rank").alias("pagerank"))
    raise RuntimeError(f"PageRank still changes by {stats['delta']} after {max_rounds} rounds")
