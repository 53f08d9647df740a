"""Properties of the insert-if-absent load, on generated batches (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playstar.operators.incremental import pick_one_per_key
from playstar.plans import loading
from playstar.schemas import ARTISTS
from playstar.sources.warehouse import Warehouse

TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "A", "b", " a", "é", "Ω", "a  b"]))
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["r1", "r2", "r3", "R1"])), TEXT, TEXT),
                min_size=0, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _first(rows):
    """Brute force: per key, the row first by (name, type), ascending, NULLs last, code-point order."""
    best = {}
    for key, name, kind in rows:
        rank = ((name is None, name or ""), (kind is None, kind or ""))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, name, kind))
    return sorted((v[1] for v in best.values()), key=repr)


@SETTINGS
@given(ROWS)
def test_pick_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "artist_id string, name string, artist_type string")
    got = sorted((tuple(r) for r in pick_one_per_key(df, "artist_id", ["name", "artist_type"]).collect()), key=repr)
    assert got == _first(rows)


@SETTINGS
@given(ROWS, st.integers(min_value=0, max_value=12))
def test_replay_split_and_uniqueness(spark, tmp_path_factory, rows, cut):
    root = str(tmp_path_factory.mktemp("props") / uuid.uuid4().hex[:8])
    day = dt.date(2022, 9, 11)
    schema = "artist_id string, name string, artist_type string, run_date date"
    whole = Warehouse(spark, f"{root}/whole")
    split = Warehouse(spark, f"{root}/split")
    whole.create_star_schema((ARTISTS,))
    split.create_star_schema((ARTISTS,))
    batch = spark.createDataFrame([(*r, day) for r in rows], schema)
    first = loading.load_artists(spark, whole, batch).inserted_rows
    stored = sorted((tuple(r) for r in whole.read(ARTISTS.name).collect()), key=repr)
    assert loading.load_artists(spark, whole, batch).inserted_rows == 0
    assert sorted((tuple(r) for r in whole.read(ARTISTS.name).collect()), key=repr) == stored
    assert first == len({r[0] for r in rows})
    for part in (rows[:cut], rows[cut:]):
        loading.load_artists(spark, split, spark.createDataFrame([(*r, day) for r in part], schema))
    keys = [r[0] for r in split.read(ARTISTS.name).collect()]
    assert len(keys) == len(set(keys)) and set(keys) == {r[0] for r in rows}
