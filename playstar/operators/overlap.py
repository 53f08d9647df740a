"""The nearest sets by Jaccard similarity, exactly and without comparing every two sets that share an element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playstar.operators.ordering import numbered
from playstar.sources.work import saved

BUCKET_SETS = 32  # about how many sets of one element are compared to find a first bound


def _at_least(shared: Column, left: Column, right: Column) -> Column:
    """Whether this many shared elements of sets of these sizes reach the bound ``near / of``, in whole numbers."""
    return shared * F.col("of") >= F.col("near") * (left + right - shared)


def _first_bounds(elements: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """For each set with enough partners, a similarity that at least ``k`` others reach: set_id, near, of.

    The sets of an element are dealt to buckets by the low bits of a hash, so that two sets
    that meet once tend to meet in all elements they share. What they share there is a part
    of what they share in all, which makes the similarity a lower bound.
    """
    bits = F.greatest(F.ceil(F.log2(F.col("popularity") / BUCKET_SETS)), F.lit(0)).cast("int")
    buckets = elements.withColumn("bucket", F.xxhash64("set_id").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1))
    other = buckets.select("element", "bucket", F.col("set_id").alias("other"))
    met = (buckets.join(other, ["element", "bucket"]).where("set_id <> other").groupBy("set_id", "other").agg(F.count("*").alias("near"))
           .join(sets.select("set_id", "size"), "set_id").join(sets.select(F.col("set_id").alias("other"), F.col("size").alias("other_size")), "other")
           .withColumn("of", F.col("size") + F.col("other_size") - F.col("near")))
    best = Window.partitionBy("set_id").orderBy((F.col("near") / F.col("of")).desc(), "other")
    return met.withColumn("n", F.row_number().over(best)).where(F.col("n") == k).select("set_id", "near", "of")


def _similar_sets(elements: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other sets of each set that has fewer than ``k`` copies: set_id, other, shared, similarity.

    To reach its bound a set must share ``needed`` elements with another one. Its
    ``needed - 1`` most popular elements can't do that alone, so partners are looked up by
    the others only, and what was found there rules out most of them before the popular
    elements are counted too.
    """
    searched = sets.where(F.col("copies") <= k).join(_first_bounds(elements, sets, k), "set_id", "left").fillna({"near": 0, "of": 1})
    searched = searched.withColumn("needed", F.greatest(F.ceil(F.col("near") * F.col("size") / F.col("of")), F.lit(1)))
    ranked = numbered(elements.withColumn("rarity", -F.col("popularity")), "set_id", ["rarity", "element"], "n")
    own = saved(ranked.select("set_id", "element", "n").join(searched.drop("copies"), "set_id"))
    other = elements.select("element", F.col("set_id").alias("other"), F.col("size").alias("other_size"))
    size, other_size = F.col("size"), F.col("other_size")
    possible = F.col("found") + F.least(F.col("needed") - 1, other_size - F.col("found"))
    pairs = saved(own.where("n >= needed").join(other, "element").where("set_id <> other").where(_at_least(F.least(size, other_size), size, other_size))
                  .groupBy("set_id", "other", "size", "other_size", "near", "of", "needed").agg(F.count("*").alias("found"))
                  .where(_at_least(possible, size, other_size)))
    popular = (pairs.select("set_id", "other").join(own.where("n < needed").select("set_id", "element"), "set_id")
               .join(other.select("element", "other"), ["element", "other"]).groupBy("set_id", "other").agg(F.count("*").alias("more")))
    shared = F.col("found") + F.coalesce("more", F.lit(0))
    best = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other")
    return (pairs.join(popular, ["set_id", "other"], "left").withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (size + other_size - F.col("shared")))
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).select("set_id", "other", "shared", "similarity"))


def closest_sets(members: DataFrame, owner: str, element: str, k: int) -> DataFrame:
    """The ``k`` other owners whose sets of elements are nearest to each owner's.

    ``members`` has one row per owner and element, neither NULL. Similarity is the number of
    shared elements divided by the number that at least one has; ties go to the smaller
    owner; owners that share nothing don't match. Owners with equal sets are searched for
    once, however many they are.

    Returns the owner, rank (from 1), match, shared and similarity.
    """
    members = saved(members.select(F.col(owner).alias("owner"), F.col(element).alias("element")))
    # Two 64-bit sums of hashes and the size tell sets apart, whatever the order of their elements.
    prints = ["size", "print", "print2"]
    owners = saved(members.groupBy("owner").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("element")).alias("print"), F.bit_xor(F.xxhash64("element", F.lit(1))).alias("print2")))
    sets = saved(owners.groupBy(*prints).agg(F.min("owner").alias("set_id"), F.count("*").alias("copies")))
    elements = members.withColumnRenamed("owner", "set_id").join(sets.select("set_id", "size"), "set_id")
    elements = saved(elements.join(elements.groupBy("element").agg(F.count("*").alias("popularity")), "element"))
    owners = saved(owners.join(sets, prints).select("owner", "set_id", "size"))

    first_owners = (owners.withColumn("n", F.row_number().over(Window.partitionBy("set_id").orderBy("owner")))
                    .where(F.col("n") <= k + 1).select(F.col("set_id").alias("other"), F.col("owner").alias("match"), "size"))
    similar = _similar_sets(elements, sets, k).join(first_owners.drop("size"), "other").select("set_id", "match", "shared", "similarity")
    equal = first_owners.select(F.col("other").alias("set_id"), "match", F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))
    # At most k + 1 owners of k + 1 sets each.
    nearest = similar.unionByName(equal).groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "match", "shared"))).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda one: one["match"] != F.col("owner")), 1, k)
    return (owners.join(nearest, "set_id").select("owner", F.posexplode(others).alias("place", "one"))
            .select(F.col("owner").alias(owner), (F.col("place") + 1).cast("int").alias("rank"), "one.match", "one.shared", (-F.col("one.order")).alias("similarity")))
