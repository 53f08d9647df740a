"""Songs, missed albums and similar listeners, against SQL, brute force and by hand. Listening data is made up for the tests."""

from __future__ import annotations

import random

import pytest

from playstar.operators.overlap import closest_sets
from playstar.plans import discovery
from playstar.plans.common import feed
from playstar.sources.versions import VersionedTable
from tests.compare import same
from tests.conftest import duck
from tests.feeds import item, pages

CASES = [
    (discovery.unheard_new_releases, discovery.UNHEARD_NEW_RELEASES_SQL),
    (discovery.listener_taste_matches, discovery.LISTENER_TASTE_MATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_reports_match_sql(spark, small_dir, odd_dir, query, sql):
    for folder in (small_dir, odd_dir):
        assert same(query(spark, folder).toPandas(), duck(folder, sql))


def test_songs_match_sql(spark, small_dir, odd_dir, tmp_path):
    songs = VersionedTable(spark, str(tmp_path / "songs"))
    for folder in (small_dir, odd_dir):
        got = discovery.merge_track_releases(feed(spark, folder, *discovery.SONG_FIELDS), songs)
        assert same(got.toPandas(), duck(folder, discovery.MERGE_TRACK_RELEASES_SQL))
        assert songs.read().columns == ["track_id", "song_id", "releases"]


def test_only_case_and_white_space_are_ignored_in_names(spark, tmp_path):
    named = {"t1": ("Été  Bleu", "p"), "t2": (" éTÉ　bleu ", "p"), "t3": ("Ete Bleu", "p"), "t4": ("Été Bleu (Live)", "p"),
             "t5": ("Été Bleu", "q"), "t6": ("  ", "p"), "t7": (" ", "p"), "t8": (None, "p"), "t9": ("Été Bleu", None)}
    items = []
    for track, (name, performer) in named.items():
        items.append(item(track, 1, "a", "2020", ["r"], "2022-09-11T08:00:00Z"))
        items[-1]["track"] |= {"name": name, "artists": performer and [{"id": performer}]}
    rows = discovery.merge_track_releases(pages(spark, [items, items[:1]]), VersionedTable(spark, str(tmp_path / "songs"))).collect()
    assert {r.track_id: r.song_id for r in rows} == {track: "t1" if track == "t2" else track for track in named}
    assert {(r.releases, r.plays, r.song_plays) for r in rows if r.song_id == "t1"} == {(2, 1, 2)}


def test_an_album_of_the_day_of_the_first_play_is_not_new(spark):
    heard = [item("t1", 1, "old", "2020", ["r"], "2022-09-11T23:59:59Z")]
    out = [item(f"t{release}", 1, release, release, ["r"], "2022-09-12T08:00:00Z") for release in ("2022-09-11", "2022-09-12", "2022-13")]
    landed = pages(spark, [heard], listener=1).union(pages(spark, [out], listener=2))
    rows = discovery.compute_unheard_new_releases(landed).collect()
    assert [(r.listener_id, r.album_id, r.artist_plays) for r in rows] == [(1, "2022-09-12", 1)]


def nearest(sets: dict[int, set[str]], k: int) -> list[tuple]:
    found = []
    for one, mine in sets.items():
        others = sorted((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs))
                        for other, theirs in sets.items() if other != one and mine & theirs)
        found += [(one, rank, other, shared, -order) for rank, (order, other, shared) in enumerate(others[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_closest_sets_equal_brute_force(spark, seed):
    """One element is in nearly every set, a third of all sets are equal, and some share nothing."""
    chance = random.Random(seed)
    sets = {i: {"hit"} if i % 3 == 0 else {"hit", *(f"e{int(chance.paretovariate(0.6))}" for _ in range(chance.randint(1, 40)))}
            for i in range(240)}
    sets |= {1000 + i: {f"family{i // 3}", f"own{i}"} for i in range(9)} | {2000: {"alone"}}
    members = spark.createDataFrame([(i, e) for i, elements in sets.items() for e in elements], "who long, what string")
    for k in (1, 5):
        assert sorted(map(tuple, closest_sets(members, "who", "what", k).collect())) == nearest(sets, k)


def test_no_sets_have_no_neighbours(spark):
    assert closest_sets(spark.createDataFrame([], "who long, what string"), "who", "what", 5).count() == 0
