from __future__ import annotations

import os

import duckdb
import pytest

from playstar.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["feed_pages", "audio_features", "dim_tracks", "dim_albums", "dim_artists", "fct_plays",
          "staged_albums", "staged_artists", "staged_tracks", "staged_plays"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="playstar-tests",
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{DATA_DIR}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()
