"""Exact nearest neighbours by Euclidean distance, found with a k-d tree that Spark builds and searches.

Identical vectors are collapsed first, so a vector shared by a third of all points is
one vector. Each level of the tree splits every group that is still large at the median
of its widest feature, until groups are small (leaves). A search first looks at each
vector's own leaf, which bounds the distance of its k-th neighbour. Each vector then
descends the tree again and enters only boxes that are nearer than its own bound. It is
sent to the few leaves that remain, while the vectors of a leaf stay together and are
moved once, and numpy compares the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playstar.sources.work import saved

LEAF_VECTORS = 1000
VISITS_AT_ONCE = 2000


@dataclass
class VectorTree:
    points: DataFrame        # id, vid, m: every point, its vector, and how many points share that
    vectors: DataFrame       # vid (the smallest id of its points), the features, and the leaf as node
    levels: list[DataFrame]  # parent, node and the node's box, for each level below the first
    features: list[str]      # the internal names of the features


def build_tree(points: DataFrame, key: str, features: list[str]) -> VectorTree:
    """The tree of all points, which must have no NULL key or feature."""
    f = [f"f{i}" for i in range(len(features))]
    base = saved(points.select(F.col(key).alias("id"), *(F.col(c).cast("double").alias(n) for c, n in zip(features, f))))
    shared = saved(base.groupBy(*f).agg(F.min("id").alias("vid"), F.count("*").alias("m")))
    top = F.lit(1).cast("long")
    vectors, levels = shared.select("vid", *f, top.alias("parent"), top.alias("node")), []
    while True:
        nodes = saved(vectors.groupBy("parent", "node").agg(
            F.count("*").alias("n"), *(F.min(c).alias(f"lo_{c}") for c in f), *(F.max(c).alias(f"hi_{c}") for c in f),
            *(F.percentile_approx(c, 0.5).alias(f"mid_{c}") for c in f)))
        levels.append(nodes.select("parent", "node", *(f"lo_{c}" for c in f), *(f"hi_{c}" for c in f)))
        large = nodes.where(F.col("n") > LEAF_VECTORS).drop("parent", "n")
        if large.isEmpty():
            break
        width = {c: F.col(f"hi_{c}") - F.col(f"lo_{c}") for c in f}
        widest, above = F.greatest(*width.values()), F.lit(False)
        for c in f:
            # Where at least half of the values are the greatest one, these go above and the others below.
            high = F.when(F.col(f"mid_{c}") < F.col(f"hi_{c}"), F.col(c) > F.col(f"mid_{c}")).otherwise(F.col(c) == F.col(f"hi_{c}"))
            above = F.when(width[c] == widest, high).otherwise(above)
        child = F.when(F.col("mid_f0").isNull(), F.col("node")).otherwise(2 * F.col("node") + above.cast("long"))
        vectors = saved(vectors.drop("parent").join(large, "node", "left").select("vid", *f, F.col("node").alias("parent"), child.alias("node")))
    members = base.join(shared, f).select("id", "vid", "m")
    return VectorTree(members, vectors.select("vid", *f, "node"), levels[1:], f)


def _distances(asking: pd.DataFrame, others: pd.DataFrame, features: list[str]) -> np.ndarray:
    total = np.zeros((len(asking), len(others)))
    for name in features:
        difference = asking[name].to_numpy()[:, None] - others[name].to_numpy()[None, :]
        total += difference * difference
    return np.sqrt(total)


def _within_bounds(asking: pd.DataFrame, leaf: pd.DataFrame, features: list[str], k: int) -> pd.DataFrame:
    """(vid, other, distance): of each asking vector the k nearest in a leaf sorted by vid, none beyond its bound."""
    a, b, bound = asking[features].to_numpy(), leaf[features].to_numpy(), asking["bound"].to_numpy()
    size_a, size_b = (a * a).sum(axis=1)[:, None], (b * b).sum(axis=1)[None, :]
    # The product form is quick but rounded, so it only rules out what is clearly too far.
    row, column = np.nonzero(size_a + size_b - 2 * (a @ b.T) <= (bound * bound)[:, None] + 1e-9 * (size_a + size_b))
    total = np.zeros(len(row))
    for i in range(len(features)):
        difference = a[row, i] - b[column, i]
        total += difference * difference
    distance, vid, other = np.sqrt(total), asking["vid"].to_numpy(), leaf["vid"].to_numpy()
    near = np.flatnonzero((distance <= bound[row]) & (vid[row] != other[column]))
    near = near[np.lexsort((column[near], distance[near], row[near]))]
    place = np.arange(len(near)) - np.searchsorted(row[near], row[near])
    near = near[place < k]
    return pd.DataFrame({"vid": vid[row[near]], "other": other[column[near]], "distance": distance[near]})


def nearest_vectors(tree: VectorTree, k: int, asking: DataFrame | None = None) -> DataFrame:
    """(vid, other, distance): the k nearest other vectors of each vector, or of those in ``asking`` (column vid).

    Vectors at the same distance rank by id. A vector gets fewer rows if there are fewer others.
    """
    f, kind = tree.features, tree.vectors.schema["vid"].dataType.simpleString()
    columns = ", ".join(f"{name} double" for name in f)

    def bounds(leaf: pd.DataFrame) -> pd.DataFrame:
        found = leaf[leaf["asks"]]
        if found.empty or len(leaf) <= k:
            return found.assign(bound=np.inf)[["vid", *f, "bound"]]
        # The smallest distance is the vector's own to itself.
        return found.assign(bound=np.partition(_distances(found, leaf, f), k, axis=1)[:, k])[["vid", *f, "bound"]]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The vectors of a leaf come before those that visit it, so only one leaf is held at a time.
        node, leaf = None, None
        for batch in batches:
            for at, part in batch.groupby("at", sort=False):
                own = part[part["bound"].isna()]
                if at != node:
                    node, leaf = at, own
                elif len(own):
                    leaf = pd.concat([leaf, own])
                visits = part[part["bound"].notna()]
                if len(visits):
                    leaf = leaf.sort_values("vid")
                for start in range(0, len(visits), VISITS_AT_ONCE):
                    yield _within_bounds(visits.iloc[start:start + VISITS_AT_ONCE], leaf, f, k)

    if asking is None:
        marked = tree.vectors.withColumn("asks", F.lit(True))
    else:
        marked = (tree.vectors.join(asking.select("vid").distinct().withColumn("asked", F.lit(True)), "vid", "left")
                  .withColumn("asks", F.col("asked").isNotNull()).drop("asked"))
    bounded = saved(marked.groupBy("node").applyInPandas(bounds, f"vid {kind}, {columns}, bound double"))
    visits = bounded.withColumn("at", F.lit(1).cast("long"))
    for level in tree.levels:
        gaps = [F.greatest(F.col(f"lo_{c}") - F.col(c), F.col(c) - F.col(f"hi_{c}"), F.lit(0.0)) for c in f]
        # A little more than the bound, as sums of squares are rounded.
        near = F.sqrt(sum(gap * gap for gap in gaps)) <= F.col("bound") * (1 + 1e-9)
        visits = (visits.join(F.broadcast(level), F.col("at") == F.col("parent")).where(near)
                  .select(*bounded.columns, F.col("node").alias("at")))
    own = tree.vectors.select("vid", *f, F.lit(None).cast("double").alias("bound"), F.col("node").alias("at"))
    found = (own.unionByName(visits).repartition("at").sortWithinPartitions("at", F.asc_nulls_first("bound"))
             .mapInPandas(compared, f"vid {kind}, other {kind}, distance double"))
    order = Window.partitionBy("vid").orderBy("distance", "other")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def exact_knn(points: DataFrame, key: str, features: list[str], k: int = 5) -> DataFrame:
    """Rows (key, rank, neighbor_id, distance): the k nearest other points of each point.

    Order: distance ascending, ties by neighbour key ascending. ``points`` must have no
    NULL key or feature. Points that share a vector are each other's nearest, the
    smallest ids first, and are never all paired with each other.
    """
    tree = build_tree(points, key, features)
    members = saved(tree.points)

    def first(order: list[str], by: str, count: int, rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= count)

    heads = first(["id"], "vid", k + 1, members).select("vid", F.col("id").alias("nid"), "rank")
    offers = nearest_vectors(tree, k).join(heads.where(F.col("rank") <= k).select(F.col("vid").alias("other"), "nid"), "other")
    others = first(["distance", "nid"], "vid", k, offers).select("vid", "rank", "nid", "distance")
    twins = first(["nid"], "id", k, members.where("m > 1").join(heads.drop("rank"), "vid").where("nid != id"))
    rest = (members.where(F.col("m") <= k).join(others, "vid").withColumn("rank", F.col("rank") + F.col("m") - 1)
            .where(F.col("rank") <= k))
    return (twins.select("id", "rank", "nid", F.lit(0.0).alias("distance")).unionByName(rest.select("id", "rank", "nid", "distance"))
            .select(F.col("id").alias(key), F.col("rank").cast("int").alias("rank"), F.col("nid").alias("neighbor_id"), "distance"))
