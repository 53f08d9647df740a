"""Graph and model operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from playstar.operators import recommending, similarity
from playstar.operators.clustering import kmeans
from playstar.operators.graph import connected_components, pagerank
from playstar.operators.similarity import exact_knn

FEATURES = ["a", "b", "c", "d"]


def _points(rng, n, dups=0):
    x = rng.random((n, len(FEATURES))).round(3)
    if dups:
        x[:dups] = x[0]  # a group of identical vectors
    ids = [f"p{i:04d}" for i in range(n)]
    return ids, x


def test_knn_matches_brute_force_with_copies(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAF_VECTORS", 20)
    rng = np.random.default_rng(3)
    ids, x = _points(rng, 300, dups=40)
    x[100:200, 0] = 1.0  # More than half of the points share the greatest value of a feature.
    x[200:260, 0] = 1.0
    df = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES).assign(id=ids))
    got = exact_knn(df, "id", FEATURES, k=5).toPandas()
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    expected = []
    for i, pid in enumerate(ids):
        order = sorted((dist[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        expected += [(pid, r + 1, n, d) for r, (d, n) in enumerate(order)]
    exp = pd.DataFrame(expected, columns=["id", "rank", "neighbor_id", "distance"])
    merged = got.merge(exp, on=["id", "rank"], suffixes=("", "_e"))
    assert len(got) == len(exp) == len(merged)
    assert (merged.neighbor_id == merged.neighbor_id_e).all()
    assert np.allclose(merged.distance, merged.distance_e, atol=1e-12)


def test_knn_sends_a_vector_only_to_the_leaves_it_may_have_neighbours_in(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAF_VECTORS", 50)
    # Made-up vectors: one in a hundred lies far from all others, which must not send its whole leaf far too.
    x = np.random.default_rng(4).random((4000, 2))
    x[::100] *= 30
    df = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES[:2]).assign(id=np.arange(len(x))))
    compared = spark.sparkContext.accumulator(0)
    within = similarity._within_bounds

    def counted(asking, leaf, features, k):
        compared.add(len(asking))
        return within(asking, leaf, features, k)
    monkeypatch.setattr(similarity, "_within_bounds", counted)
    got = exact_knn(df, "id", FEATURES[:2], k=3).toPandas().sort_values(["id", "rank"])
    distance = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(distance, np.inf)
    assert (got.neighbor_id.to_numpy().reshape(-1, 3) == np.argsort(distance, axis=1)[:, :3]).all()
    assert len(x) <= compared.value < 4 * len(x)


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(5)
    ids, x = _points(rng, 200)
    df = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES).assign(id=ids))
    got = kmeans(df, "id", FEATURES, k=4).toPandas().set_index("id").loc[ids]
    centres, previous = x[:4].copy(), None
    for _ in range(50):
        assign = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
        centres = np.array([x[assign == i].mean(0) if (assign == i).any() else centres[i] for i in range(4)])
        if previous is not None and (assign == previous).all():
            break
        previous = assign
    assert (got.cluster.to_numpy() == assign).all()
    assert np.allclose(got.distance.to_numpy(), np.sqrt(((x - centres[assign]) ** 2).sum(-1)))


def test_components_are_min_labelled(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y"), ("e", "e")], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in "bcdxyez"], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "x", "e": "e", "z": "z"}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.pagerank for r in pagerank(df).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, wt in edges:
        w[idx[s], idx[d]] += wt
    out = w.sum(1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        flow = sum(r[i] * w[i] / out[i] for i in range(len(nodes)) if out[i] > 0)
        r = 0.15 / len(nodes) + 0.85 * (flow + r[out == 0].sum() / len(nodes))
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-10


def test_pagerank_rounds_do_not_move_the_edges(spark, monkeypatch):
    edges = spark.range(300).selectExpr("cast(id % 40 as string) src", "cast(id * 7 % 41 as string) dst", "1.0D weight")
    plans, kind = [], type(edges)
    checkpoint = kind.checkpoint

    def noted(table, eager=True):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpoint(table, eager)
    monkeypatch.setattr(kind, "checkpoint", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert abs(pagerank(edges, tolerance=1e-3).agg({"pagerank": "sum"}).first()[0] - 1) < 1e-9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[-1].count("Exchange hashpartitioning") == 2  # The ranks by source, and the flow by target.


def test_best_unplayed_matches_brute_force_over_blocks(spark, monkeypatch):
    for name, size in (("USER_BLOCK", 7), ("ITEM_BLOCK", 11), ("SCORED_USERS", 3)):
        monkeypatch.setattr(recommending, name, size)
    rng = np.random.default_rng(8)
    a, b = rng.integers(-3, 4, (20, 4)).astype(np.float32), rng.integers(-3, 4, (50, 4)).astype(np.float32)
    played = rng.random((20, 50)) < 0.3
    played[3, 2:] = True  # Only two items are left for this user.
    users, items = (spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(m)], f"{name} int, features array<float>")
                    for name, m in (("user", a), ("item", b)))
    pairs = spark.createDataFrame([(int(u), int(i)) for u, i in np.argwhere(played)], "user int, item int")
    got = sorted((r["user"], r["rank"], r["item"], r["score"]) for r in recommending.best_unplayed(users, items, pairs, 4).collect())
    expected = []
    for u, scores in enumerate(a @ b.T):
        ranked = sorted((-float(s), i) for i, s in enumerate(scores) if not played[u, i])[:4]
        expected += [(u, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    assert got == expected


def test_session_pairs_split_into_blocks_match_single_block(spark):
    import datetime as dt

    from playstar.plans.listening_reports import compute_session_track_pairs
    rng = np.random.default_rng(11)
    start = dt.datetime(2022, 9, 11)
    rows = []
    for listener in range(3):
        for s in range(4):
            for j, track in enumerate(rng.choice(40, size=25, replace=False)):
                rows.append((listener, f"p{listener}-{s}-{j}", f"t{track:02d}",
                             start + dt.timedelta(days=s, minutes=j)))
    plays = spark.createDataFrame(rows, "listener_id long, play_id string, track_id string, played_at timestamp_ntz")
    one = {tuple(r) for r in compute_session_track_pairs(plays, block=1000).collect()}
    many = {tuple(r) for r in compute_session_track_pairs(plays, block=3).collect()}
    assert one == many and len(one) > 0
