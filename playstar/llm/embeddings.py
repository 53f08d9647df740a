"""Link embedding vectors that point the same way, by sorted projection passes.

Each pass sorts all vectors by a fresh string of random hyperplane hashes, so
close vectors tend to meet, and compares every vector with a few neighbours by
short signatures. Pairs that pass are verified by their exact cosine, and the
links of all passes together form components. The number of passes follows from
the number of vectors, so that larger tables are searched as thoroughly. Where
more vectors are close than a vector has neighbours in a pass, these could hide
its links. Such a crowd is searched again by passes as seen from its centre, which
spreads out vectors that are merely similar. A crowd for which that takes more
comparisons than there are pairs, and one that is left after it, is compared in
full, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.operators.graph import connected_components
from playstar.sources.work import saved

COSINE = 0.95
NEIGHBOURS = 8
MISSED_SHARE = 1e-3
BLOCK_VECTORS = 2_000
_SIGNATURE_BITS = 256
_CROWD_SIGNATURE_BITS = 1024


def passes_needed(vectors: int, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> int:
    """Passes after which a pair at the threshold has met but for MISSED_SHARE of cases."""
    same_bit = 1 - math.acos(cosine) / math.pi
    meet = same_bit ** math.log2(max(2, vectors / neighbours))
    return max(4, math.ceil(math.log(MISSED_SHARE) / math.log(1 - meet)))


def _matrices(batch: pa.RecordBatch, column: str = "embedding"):
    """(rows, matrix) of the vectors of each length in a batch, as doubles."""
    vectors = batch.column(column)
    lengths = vectors.value_lengths().to_numpy()
    flat, ends = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[(ends[rows] - length)[:, None] + np.arange(length)]


def _hashed(signature_bits: int):
    """Each vector once for every pass of its crowd, hashed as seen from the crowd's centre."""
    def project(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                for rows, matrix in _matrices(part):
                    some, length = part.take(pa.array(rows)), matrix.shape[1]
                    centre = some.column("centre").flatten().to_numpy().reshape(len(rows), -1)
                    matrix = _unit(matrix) - centre if centre.size else _unit(matrix)
                    planes = np.random.default_rng(length).standard_normal((length, signature_bits))
                    angle = some.column("angle").to_numpy()
                    limit = signature_bits * angle + 5 * np.sqrt(signature_bits * angle * (1 - angle))
                    signed = pa.record_batch(
                        [some.column("crowd"), some.column("vec_id"),
                         pa.array([x.tobytes() for x in np.packbits(matrix @ planes > 0, axis=1)], pa.binary()),
                         pa.array(limit.astype(np.int32))], ["crowd", "vec_id", "signature", "most"])
                    passes = some.column("passes").to_numpy()
                    for turn in range(passes.max()):
                        going = np.flatnonzero(passes > turn)
                        planes = np.random.default_rng([length, turn]).standard_normal((length, 64))
                        keys = np.packbits(matrix[going] @ planes > 0, axis=1).view(">i8").astype(np.int64)[:, 0]
                        columns = signed.take(pa.array(going)).columns
                        yield pa.record_batch([pa.array(np.full(len(going), turn, np.int32)), pa.array(keys), *columns],
                                              ["turn", "key", *signed.schema.names])
    return project


def _neighbours(signature_bits: int, neighbours: int):
    """(src, dst) of rows at most ``neighbours`` apart whose signatures differ in few bits."""
    def compare(batches):
        rows = np.zeros((4, 0), np.int64)
        bits = np.zeros((0, signature_bits // 64), np.uint64)
        for batch in batches:
            old = rows.shape[1]
            rows = np.concatenate([rows, np.stack([batch.column(name).to_numpy().astype(np.int64)
                                                   for name in ("crowd", "turn", "most", "vec_id")])], axis=1)
            joined = b"".join(batch.column("signature").to_pylist())
            bits = np.concatenate([bits, np.frombuffer(joined, np.uint64).reshape(-1, bits.shape[1])])
            found, size = [], rows.shape[1]
            for step in range(1, min(neighbours, size - 1) + 1):
                start = max(0, old - step)
                here, there = slice(start, size - step), slice(start + step, size)
                close = ((np.bitwise_count(bits[here] ^ bits[there]).sum(axis=1) <= rows[2, here])
                         & (rows[:2, here] == rows[:2, there]).all(axis=0))
                found.append(np.stack([rows[3, here][close], rows[3, there][close]]))
            if found:
                pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])
            rows, bits = rows[:, -neighbours:], bits[-neighbours:]
    return compare


def _near_pairs(placed: DataFrame, signature_bits: int, neighbours: int) -> DataFrame:
    """(src, dst) that are neighbours in any pass and look like links."""
    return saved(placed.mapInArrow(_hashed(signature_bits),
                                   "turn int, key long, crowd long, vec_id long, signature binary, most int")
                 .repartitionByRange("crowd", "turn", "key").sortWithinPartitions("crowd", "turn", "key")
                 .mapInArrow(_neighbours(signature_bits, neighbours), "src long, dst long").distinct())


def _crowds(pairs: DataFrame, neighbours: int) -> DataFrame:
    """(node, component): vectors with as many near pairs as a pass shows them, grouped by these pairs."""
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    crowded = saved(ends.groupBy("node").count().where(F.col("count") >= neighbours).select("node"))
    near = saved(pairs.join(crowded.withColumnRenamed("node", "src"), "src").join(
        crowded.withColumnRenamed("node", "dst"), "dst").select("src", "dst"))
    return saved(connected_components(near, crowded))


def _unit_sums(batches):
    """(crowd, vectors, added, total): the sum of the unit vectors that a batch has of each crowd, and their number."""
    for batch in batches:
        for rows, matrix in _matrices(batch):
            crowd, sizes = (batch.column(name).to_numpy()[rows] for name in ("crowd", "vectors"))
            order = np.argsort(crowd, kind="stable")
            _, head, added = np.unique(crowd[order], return_index=True, return_counts=True)
            total = np.add.reduceat(_unit(matrix)[order], head, axis=0)
            yield pa.record_batch([pa.array(crowd[order][head]), pa.array(sizes[order][head]), pa.array(added), pa.array(list(total))],
                                  ["crowd", "vectors", "added", "total"])


def _centres(crowds: DataFrame, vectors: DataFrame, cosine: float, neighbours: int) -> DataFrame:
    """(crowd, centre, passes, angle) of the crowds that passes search with fewer comparisons than there are pairs.

    A centre is the mean of all unit vectors of its crowd. Seen from there, two vectors of a link are as far apart as before
    but nearer to the eye, so that their ``angle`` (as a share of a half turn) is wider.
    """
    sizes = crowds.groupBy(F.col("component").alias("crowd")).agg(F.count("*").alias("vectors")).where(
        F.col("vectors") > 2 * neighbours * passes_needed(2, cosine, neighbours))
    members = (crowds.select(F.col("node").alias("vec_id"), F.col("component").alias("crowd")).join(sizes, "crowd")
               .join(vectors, "vec_id").select("crowd", "vectors", "embedding"))
    means = (members.mapInArrow(_unit_sums, "crowd long, vectors long, added long, total array<double>")
             .select("crowd", "vectors", "added", F.posexplode("total")).groupBy("crowd", "vectors", "pos")
             .agg((F.sum("col") / F.sum("added")).alias("mean")))
    centres = means.groupBy("crowd", "vectors").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "mean"))), lambda x: x["mean"]).alias("centre"),
        (1 - F.sum(F.col("mean") * F.col("mean"))).alias("spread"))
    meet = F.pow(1 - F.col("angle"), F.log2(F.col("vectors") / neighbours))
    return (centres.where(F.col("spread") > 1 - cosine)
            .withColumn("angle", F.acos(1 - (1 - cosine) / F.col("spread")) / math.pi)
            .withColumn("passes", F.ceil(math.log(MISSED_SHARE) / F.log1p(-meet)).cast("int"))
            .where(2 * neighbours * F.col("passes") < F.col("vectors"))
            .select("crowd", "centre", "passes", "angle"))


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verified(cosine: float):
    def verify(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            other = {row: x for rows, matrix in _matrices(batch, "b") for row, x in zip(rows.tolist(), matrix)}
            for rows, matrix in _matrices(batch, "a"):
                same = np.array([len(other[row]) == matrix.shape[1] for row in rows.tolist()], bool)
                if same.any():
                    partner = np.stack([other[row] for row in rows[same].tolist()])
                    keep[rows[same]] = (_unit(matrix[same]) * _unit(partner)).sum(axis=1) >= cosine
            yield batch.select(["src", "dst"]).filter(pa.array(keep))
    return verify


def _link_counts(cosine: float):
    """(vec_id, links) within each pair of blocks of one component; copies count as often as they occur."""
    def count(frame):
        import pandas as pd

        out = []
        for (_, one, two), part in frame.groupby(["component", "one", "two"]):
            for _, same in part.groupby(part["embedding"].map(len)):
                unit, copies = _unit(np.stack(same["embedding"]).astype(np.float64)), same["copies"].to_numpy()
                first = (same["block"] == one).to_numpy()
                second = (same["block"] == two).to_numpy()
                linked = unit[first] @ unit[second].T >= cosine
                ids = same["vec_id"].to_numpy()
                if one == two:
                    np.fill_diagonal(linked, False)
                else:
                    out.append(pd.DataFrame({"vec_id": ids[second], "links": linked.T @ copies[first]}))
                out.append(pd.DataFrame({"vec_id": ids[first], "links": linked @ copies[second]}))
        return pd.concat(out)
    return count


def _spanning_links(cosine: float):
    """(src, dst): enough links of each pair of blocks to connect all vectors that its links connect."""
    def span(frame):
        import pandas as pd

        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for (_, one, two), part in frame.groupby(["component", "one", "two"]):
            for _, same in part.groupby(part["embedding"].map(len)):
                unit, ids = _unit(np.stack(same["embedding"]).astype(np.float64)), same["vec_id"].to_numpy()
                first, second = (same["block"] == one).to_numpy(), (same["block"] == two).to_numpy()
                linked, a, b = unit[first] @ unit[second].T >= cosine, ids[first], ids[second]
                new_a, new_b = np.ones(len(a), bool), np.ones(len(b), bool)
                for start in range(len(a)):
                    waiting = [start] if new_a[start] else []
                    new_a[start] = False
                    while waiting:
                        row = waiting.pop()
                        columns = np.flatnonzero(linked[row] & new_b)
                        new_b[columns] = False
                        src.append(np.full(len(columns), a[row]))
                        dst.append(b[columns])
                        for column in columns:
                            rows = np.flatnonzero(linked[:, column] & new_a)
                            new_a[rows] = False
                            src.append(a[rows])
                            dst.append(np.full(len(rows), b[column]))
                            waiting.extend(rows)
        links = pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})
        return links[links["src"] != links["dst"]]
    return span


def _block_pairs(parts: DataFrame, vectors: DataFrame):
    """The vectors of each component, grouped into tasks that hold whole pairs of its blocks."""
    sizes = parts.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = (parts.join(sizes, "component").withColumnRenamed("node", "vec_id").join(vectors, "vec_id")
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")))
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "embedding", "copies", "component", "block",
        F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    tasks = max(1, parts.count() // BLOCK_VECTORS)
    return paired.groupBy(F.pmod(F.xxhash64("component", "one", "two"), F.lit(tasks)).alias("task"))


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors link at a cosine of ``cosine`` or more, in double precision. Null,
    empty and zero vectors, and those with a null or non-finite component, link
    with nothing. ``component_id`` is the smallest vec_id reachable by links and
    ``kept`` marks the vector that has it. Equal vectors are compared once. Every
    row gets its own row in the result; rows that repeat a vec_id count as one
    vector, and if their embeddings differ, one of them stands for all.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    number = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & number & F.exists("embedding", lambda x: x != 0))
    hashes = F.struct(F.xxhash64("embedding").alias("hash1"), F.xxhash64(F.lit(1), "embedding").alias("hash2"))
    ids = saved(usable.select("vec_id", hashes.alias("hashes")).groupBy("vec_id").agg(F.min("hashes").alias("hashes"))
                .select("vec_id", "hashes.*"))
    leaders = saved(ids.groupBy("hash1", "hash2").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies")))
    distinct = saved(usable.withColumn("hashes", hashes)
                     .join(leaders.select(F.col("leader").alias("vec_id"), F.struct("hash1", "hash2").alias("hashes"), "copies"),
                           ["vec_id", "hashes"]).dropDuplicates(["vec_id"]).select("vec_id", "embedding", "copies"))
    passes = passes_needed(distinct.count(), cosine, neighbours)
    whole = distinct.select("vec_id", "embedding", F.lit(0).cast("long").alias("crowd"), F.array().cast("array<double>").alias("centre"),
                            F.lit(passes).alias("passes"), F.lit(math.acos(cosine) / math.pi).alias("angle"))
    pairs = _near_pairs(whole, _SIGNATURE_BITS, neighbours)
    crowds = _crowds(pairs, neighbours)

    centres = saved(_centres(crowds, distinct, cosine, neighbours))
    members = crowds.select(F.col("node").alias("vec_id"), F.col("component").alias("crowd")).join(centres, "crowd")
    seen_from_centre = (members.join(distinct, "vec_id").where(F.size("embedding") == F.size("centre"))
                        .select("vec_id", "embedding", "crowd", "centre", "passes", "angle"))
    inner_pairs = _near_pairs(seen_from_centre, _CROWD_SIGNATURE_BITS, neighbours)
    full = saved(crowds.join(centres.select(F.col("crowd").alias("component")), "component", "left_anti")
                 .select("node", "component").unionByName(_crowds(inner_pairs, neighbours)))

    a, b = (distinct.select(F.col("vec_id").alias(end), F.col("embedding").alias(side))
            for end, side in (("src", "a"), ("dst", "b")))
    met = (pairs.unionByName(inner_pairs).distinct().join(a, "src").join(b, "dst")
           .mapInArrow(_verified(cosine), "src long, dst long"))
    links = saved(met.unionByName(_block_pairs(full, distinct).applyInPandas(
        _spanning_links(cosine), "src long, dst long")))
    linked = links.select("src").unionByName(links.select(F.col("dst").alias("src"))).select(F.col("src").alias("node"))
    parts = saved(connected_components(links, linked))

    # The passes show who belongs together; the links of each vector are then counted within its component.
    counts = (_block_pairs(parts, distinct)
              .applyInPandas(_link_counts(cosine), "vec_id long, links long")
              .groupBy("vec_id").agg(F.sum("links").alias("links")))
    found = (leaders.join(parts.withColumnRenamed("node", "leader"), "leader", "left")
             .join(counts.withColumnRenamed("vec_id", "leader"), "leader", "left")
             .select("hash1", "hash2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "leader").alias("component_id")))
    found = ids.join(found, ["hash1", "hash2"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near copies and the component it belongs to."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
