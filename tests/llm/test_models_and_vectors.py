"""Classifiers by held-out accuracy, linked vectors by brute force, URL verdicts by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np

from playstar.llm import embeddings, quality, toxicity, url_filters


def test_pairs_of_features_can_be_learned():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.train(x[:3000], y[:3000])
    assert ((quality.predict(model, x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert quality.predict(quality.train(x[:0], y[:0]), x[:2]).tolist() == [0.5, 0.5]


def test_group_names_do_not_make_a_text_toxic():
    # Made-up labels in which one group is mostly named in toxic texts.
    rng = np.random.default_rng(1)
    plain = toxicity.term_hashes([f"word{i}" for i in range(50)])
    insult, group, other = toxicity.term_hashes(["insult", "muslim", "christian"])
    examples, labels = [], []
    for _ in range(2000):
        toxic = rng.random() < 0.3
        own = list(rng.choice(plain, 8))
        own += [insult] * bool(toxic and rng.random() < 0.8) + [group] * bool(rng.random() < (0.6 if toxic else 0.05))
        own += [other] * bool(rng.random() < 0.05)
        examples.append(np.unique(np.array(own, np.uint64)))
        labels.append(float(toxic))

    def weight(model):
        return dict(zip(model.vocabulary.tolist(), model.weights.tolist())).get(int(group), 0.0)

    fair = toxicity.train(examples, np.array(labels), indifference=10.0)
    biased = toxicity.train(examples, np.array(labels), indifference=0.0)
    assert abs(weight(fair)) < 0.3 * weight(biased)


def test_scores_of_held_out_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").toPandas()
    got = quality.quality_scores(spark, small_dir).toPandas().merge(labels, on="doc_id")
    assert len(got) and (got["predicted"] == got["quality"])[got["held_out"]].mean() > 0.85
    scores = toxicity.toxicity_scores(spark, small_dir).toPandas()
    assert len(scores) == documents.count() and scores["score"].between(0, 1).all()


def test_vectors_link_by_exact_cosine(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    rows = [(i, [float(v) for v in centres[i % 20] + 0.12 * rng.standard_normal(16)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(5)]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [None] + [1.0] * 15), (304, [float("nan")] * 16), (305, [1.0])]
    got = {r.vec_id: r for r in embeddings.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    component = np.array(ids)
    while True:
        spread = np.minimum(component, np.where(linked, component[None], 10 ** 9).min(axis=1))
        if (spread == component).all():
            break
        component = spread
    assert [got[i].component_id for i in ids] == component.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_links_in_a_crowd_of_almost_linked_vectors_are_found(spark):
    rng = np.random.default_rng(7)
    centre = rng.standard_normal(64)
    crowd = centre / np.linalg.norm(centre) + np.sqrt(0.1 / 64) * rng.standard_normal((3000, 64))
    unit = np.concatenate([crowd, rng.standard_normal((3000, 64))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(unit)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embeddings.linked_vectors(table).collect()}
    expected = (unit @ unit.T >= embeddings.COSINE).sum(axis=1) - 1
    assert [got[i] for i in range(len(unit))] == expected.tolist()


def test_vectors_that_are_merely_similar_are_not_all_compared(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(128)
    unit = centre / np.linalg.norm(centre) + np.sqrt(0.1765 / 128) * rng.standard_normal((6000, 128))
    unit[5000:5010] = unit[:10] + 0.15 / np.sqrt(128) * rng.standard_normal((10, 128))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    compared_in_full, block_pairs = [], embeddings._block_pairs

    def counted(parts, vectors):
        compared_in_full.append(sum(r["count"] ** 2 for r in parts.groupBy("component").count().collect()))
        return block_pairs(parts, vectors)

    monkeypatch.setattr(embeddings, "_block_pairs", counted)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(unit)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embeddings.linked_vectors(table).collect()}
    expected = (unit @ unit.T >= embeddings.COSINE).sum(axis=1) - 1
    assert expected.sum() == 20 and [got[i] for i in range(len(unit))] == expected.tolist()
    assert sum(compared_in_full) < len(unit) ** 2 / 100


def test_repeated_rows_count_as_one_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (3, 0, 3)]


def test_captures_follow_the_lists_of_their_day(spark):
    def day(d):
        return dt.datetime(2026, 1, d)

    entries = spark.createDataFrame(
        [("ads", "Example.com", "add", day(5)), ("ads", "example.com", "remove", day(10)),
         ("spam", "blog.example.com/buy", "add", day(1)), ("spam", None, "add", day(1)), ("spam", "x.org", "add", None)],
        "list_name string, pattern string, action string, effective_at timestamp_ntz")
    urls = [("http://example.com/a", 4), ("http://example.com/a", 5), ("https://WWW.example.com:80", 9),
            ("http://example.com/a", 10), ("http://blog.example.com/buy/now?x=1", 7), ("http://notexample.com", 7),
            ("junk", 7), (None, 7)]
    got = url_filters.judge_captures(spark.createDataFrame(
        [(i, u, day(d)) for i, (u, d) in enumerate(urls)], "id int, url string, fetched_at timestamp_ntz"), entries)
    assert [r.matched_lists for r in got.orderBy("id").collect()] == [[], ["ads"], ["ads"], [], ["ads", "spam"], [], [], []]


def test_the_centre_of_a_crowd_is_the_mean_of_all_its_vectors(spark):
    x = np.random.default_rng(6).standard_normal((1500, 8)) * 0.7 + 1  # Made-up vectors around one direction.
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    crowds = spark.range(len(x)).selectExpr("id AS node", "0L AS component")
    centre = embeddings._centres(crowds, vectors, 0.95, 8).first()["centre"]
    assert np.allclose(centre, (x / np.linalg.norm(x, axis=1, keepdims=True)).mean(axis=0), atol=1e-12)
