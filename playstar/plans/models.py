"""Models over the warehouse and the feed: similarity, clusters, communities, flow and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playstar.operators.clustering import kmeans
from playstar.operators.graph import connected_components, pagerank
from playstar.operators.listening import listener_plays
from playstar.operators.ordering import numbered
from playstar.operators.recommending import best_unplayed
from playstar.operators.similarity import build_tree, exact_knn, nearest_vectors
from playstar.operators.unnest import unnest_items, valid_items
from playstar.plans.common import feed, tables
from playstar.plans.listening_reports import compute_next_track_transitions
from playstar.schemas import PLAY_FIELDS, RATIO_FEATURES
from playstar.sources.work import saved


def feature_points(dim_tracks: DataFrame) -> DataFrame:
    """Stored tracks with an id and all seven ratio features, one row per track id."""
    known = F.col("track_id").isNotNull()
    for c in RATIO_FEATURES:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return dim_tracks.where(known).select("track_id", *RATIO_FEATURES).dropDuplicates(["track_id"])


def track_similarity_knn(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored track, its five nearest tracks by the seven ratio features."""
    points = feature_points(tables(spark, folder, "dim_tracks")[0])
    return exact_knn(points, "track_id", RATIO_FEATURES, k=5)


def compute_unplayed_neighbours(pages: DataFrame, dim_tracks: DataFrame, count: int = 5) -> DataFrame:
    """For each listener, the stored tracks they have not played that sound most like one they have.

    Each played vector is first searched for its two nearest vectors. A search goes four
    times as far, again and again, while the farthest vector it reached is no farther than
    the last track its listener would get, as it could then still miss something. That
    soon leaves a few searches per listener, so what is compared grows with the plays.
    Distances are rounded to 9 decimals and ties go to the smaller track id.
    """
    tree = build_tree(feature_points(dim_tracks), "track_id", RATIO_FEATURES)
    points = numbered(tree.points, "vid", ["id"], "place")
    played = saved(unnest_items(pages, keep=("listener_id",)).select("listener_id", F.col("track.id").alias("id")).distinct()
                   .join(points, "id"))
    vectors = saved(played.groupBy("listener_id", "vid").agg(
        F.min("id").alias("least_played"), F.count("*").alias("played"), F.max("m").alias("m")))
    shared = points.where("m > 1").select(F.col("vid").alias("other"), "place", "id")
    sizes = points.where("m > 1 AND place = 1").select(F.col("vid").alias("other"), "m")
    own = vectors.where("m > 1").select("listener_id", F.col("vid").alias("other"), F.col("played").alias("skip"))
    best = Window.partitionBy("listener_id").orderBy("best.distance", "id")

    def unplayed(offers: DataFrame) -> DataFrame:
        """(listener_id, id, best): the tracks of the offered vectors, without played ones."""
        single = offers.where("m IS NULL").select("listener_id", F.col("other").alias("id"), "distance", "least_played")
        # Of the points that share a vector, the first ``count`` unplayed ones are among the first played + count.
        places = F.explode(F.sequence(F.lit(1).cast("long"), F.least("m", F.coalesce("skip", F.lit(0)) + count)))
        several = (offers.where("m IS NOT NULL").groupBy("listener_id", "other", "m")
                   .agg(F.min(F.struct("distance", "least_played")).alias("best"))
                   .join(own, ["listener_id", "other"], "left").withColumn("place", places).join(shared, ["other", "place"])
                   .select("listener_id", "id", "best.*"))
        return (single.unionByName(several).join(played.select("listener_id", "id"), ["listener_id", "id"], "left_anti")
                .groupBy("listener_id", "id").agg(F.min(F.struct("distance", "least_played")).alias("best")))

    # The copies of a played vector are at no distance from it.
    found = unplayed(vectors.where("m > played").select(
        "listener_id", F.col("vid").alias("other"), F.lit(0.0).alias("distance"), "least_played", "m"))
    pending, reach = vectors.select("listener_id", "vid", "least_played"), 2
    while True:
        near = saved(nearest_vectors(tree, reach, pending).withColumn("distance", F.round("distance", 9)).join(sizes, "other", "left"))
        offers = pending.join(near, "vid").select("listener_id", "other", "distance", "least_played", "m")
        found = found.unionByName(unplayed(offers)).groupBy("listener_id", "id").agg(F.min("best").alias("best"))
        found = saved(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))
        # A search that got fewer vectors than it asked for has seen them all.
        horizon = near.groupBy("vid").agg(F.count("*").alias("reached"), F.max("distance").alias("horizon")).where(F.col("reached") >= reach)
        last = found.where(F.col("rank") == count).select("listener_id", F.col("best.distance").alias("last"))
        pending = saved(pending.join(horizon, "vid").join(last, "listener_id", "left")
                        .where(F.col("last").isNull() | (F.col("horizon") <= F.col("last"))).select("listener_id", "vid", "least_played"))
        if pending.isEmpty():
            break
        found, reach = found.drop("rank"), 4 * reach
    return found.select("listener_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("track_id"), "best.distance",
                        F.col("best.least_played").alias("nearest_played_id"))


def track_similarity_knn_unplayed(spark: SparkSession, folder: str) -> DataFrame:
    """For each listener, the five unplayed tracks that sound most like one they have played."""
    return compute_unplayed_neighbours(feed(spark, folder, "track.id"), tables(spark, folder, "dim_tracks")[0])


UNPLAYED_NEIGHBOURS_SQL = f"""
WITH p AS (SELECT DISTINCT track_id, {", ".join(RATIO_FEATURES)} FROM dim_tracks
           WHERE track_id IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in RATIO_FEATURES)}),
played AS (SELECT DISTINCT listener_id, it.track.id AS track_id FROM (SELECT listener_id, unnest(items) AS it FROM feed_pages) JOIN p ON p.track_id = it.track.id),
d AS (SELECT a.track_id AS a, b.track_id AS b, round(sqrt({" + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in RATIO_FEATURES)}), 9) AS distance
      FROM p a, p b WHERE a.track_id <> b.track_id),
c AS (SELECT l.listener_id, d.b AS track_id, min(row(d.distance, d.a)) AS best FROM played l JOIN d ON d.a = l.track_id
      WHERE NOT EXISTS (SELECT 1 FROM played o WHERE o.listener_id = l.listener_id AND o.track_id = d.b) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY best[1], track_id) AS rank FROM c)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, best[1] AS distance, best[2] AS nearest_played_id FROM r WHERE rank <= 5
"""


def track_feature_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Eight sound clusters of stored tracks (k-means from the eight smallest track ids)."""
    points = feature_points(tables(spark, folder, "dim_tracks")[0]).checkpoint(eager=True)
    return kmeans(points, "track_id", RATIO_FEATURES, k=8)


def compute_artist_collaboration_components(pages: DataFrame) -> DataFrame:
    credits = (valid_items(pages, keep=())
               .select(F.col("track.album.artists").alias("artists"))
               .select(F.filter(F.transform("artists", lambda a: a.getField("id")), lambda i: i.isNotNull())
                       .alias("ids"))
               .where(F.size("ids") > 0))
    # A star from each credit list's smallest id joins the list into one
    # component without forming every pair of co-credited artists.
    hub = F.array_min("ids")
    edges = credits.select(hub.alias("src"), F.explode("ids").alias("dst")).distinct()
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size"))


def artist_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Artists grouped into communities connected by shared album credits."""
    return compute_artist_collaboration_components(feed(spark, folder, "track.album.artists.id"))


def compute_track_transition_pagerank(pages: DataFrame) -> DataFrame:
    transitions = compute_next_track_transitions(listener_plays(pages).checkpoint(eager=True))
    edges = (transitions.where(F.col("from_track_id").isNotNull() & F.col("to_track_id").isNotNull()
                               & (F.col("from_track_id") != F.col("to_track_id")))
             .select(F.col("from_track_id").alias("src"), F.col("to_track_id").alias("dst"),
                     F.col("transitions").cast("double").alias("weight")))
    return pagerank(edges).select(F.col("node").alias("track_id"), "pagerank")


def track_transition_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks ranked by how listeners flow into them (PageRank over session transitions)."""
    return compute_track_transition_pagerank(feed(spark, folder, *PLAY_FIELDS))


def compute_popularity_from_features(dim_tracks: DataFrame, answers: DataFrame, seed: int = 7) -> DataFrame:
    """Fit popularity on the ten audio features of stored tracks; score unstored tracks.

    Training rows: stored tracks with a popularity and all ten features.
    Scored rows: tracks the feature service answered (latest answer, all ten
    features known) that the warehouse does not hold. A gradient-boosted tree
    ensemble from Spark ML trains on the executors; prediction is a
    distributed transform.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from playstar.operators.features import latest_features
    from playstar.schemas import FEATURE_COLUMNS

    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    train = (dim_tracks.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull() & complete)
             .select("track_id", F.col("popularity").cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]))
    stored = dim_tracks.select("track_id").where(F.col("track_id").isNotNull())
    unseen = (latest_features(answers).where(complete)
              .select(F.col("id").alias("track_id"), *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
              .join(stored, "track_id", "left_anti"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=4, maxIter=30, seed=seed),
    ]).fit(train)
    return (model.transform(unseen)
            .select("track_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
                    .alias("predicted_popularity")))


def popularity_from_features(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted popularity of tracks the service knows but the warehouse does not."""
    return compute_popularity_from_features(*tables(spark, folder, "dim_tracks", "audio_features"))


def _numbered(ids: DataFrame, number: str) -> DataFrame:
    """The distinct ids, numbered from 0 without gaps.

    The places within partitions are written before they are used, as another
    evaluation could order the rows differently.
    """
    placed = saved(ids.distinct().select("*", F.spark_partition_id().alias("part"),
                                         F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return placed.join(starts, "part").select(*ids.columns, (F.col("start") + F.col("at")).alias(number))


def compute_next_track_recommendations(pages: DataFrame, per_listener: int = 10, seed: int = 7) -> DataFrame:
    """Top tracks per listener that they have not played, by implicit-feedback ALS.

    Play counts per (listener, track) are the implicit ratings. Track ids get
    dense integer numbers, which are written once so that every join sees the same.
    Listeners and tracks are scored block by block, and what a listener played is left
    out there, so only ``per_listener`` tracks per listener leave each block.
    """
    from pyspark.ml.recommendation import ALS

    plays = listener_plays(pages).where(F.col("track_id").isNotNull())
    counts = plays.groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    indexed, users = _numbered(counts.select("track_id"), "item"), _numbered(counts.select("listener_id"), "user")
    ratings = (counts.join(indexed, "track_id").join(users, "listener_id")
               .select(F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), "plays")
               .checkpoint(eager=True))
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=16,
                maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop").fit(ratings)
    user_factors, item_factors = (factors.select(F.col("id").alias(name), "features")
                                  for factors, name in ((model.userFactors, "user"), (model.itemFactors, "item")))
    top = best_unplayed(user_factors, item_factors, ratings.select("user", "item"), per_listener)
    return (top.join(users, "user").join(indexed, "item")
            .select("listener_id", F.col("rank").cast("int").alias("rank"), "track_id", F.col("score").cast("double").alias("score")))


def next_track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each listener, ten tracks they have not played, from all listeners' histories."""
    return compute_next_track_recommendations(feed(spark, folder, *PLAY_FIELDS))
