"""Incremental loads of staged batches into the warehouse (insert if absent).

One generic loader serves all four tables, driven by their specifications.
Per table: check staged and stored layouts by name before any work, keep one
deterministic row per key, drop keys already stored, convert release dates and
play times, and append. Running a load twice inserts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.functions import complete_release_date, parse_played_at
from playstar.operators.incremental import absent_keys, conform, known_keys, pick_one_per_key
from playstar.schemas import ALBUMS, ARTISTS, PLAYS, TRACKS, TableSpec
from playstar.session import checkpoint_root
from playstar.sources.warehouse import MissingTable, Warehouse
from playstar.sources.work import saved

ON_INVALID = ("fail", "null")


class InvalidValues(ValueError):
    """New rows whose date or time cannot be converted, under ``on_invalid='fail'``."""


@dataclass
class LoadResult:
    table: str
    staged_rows: int
    inserted_rows: int
    inserted: DataFrame  # the appended rows, materialised in the checkpoint folder


def batch_of(spec: TableSpec, staged: DataFrame) -> DataFrame:
    """Staged rows bound by name and cast to the stored types; run_date is dropped."""
    return conform(staged, spec.staged, f"staged batch for {spec.name}", keep=("run_date",)).drop("run_date")


def to_warehouse_rows(spec: TableSpec, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The final projection: completes album dates and parses play times; ``keep`` columns follow unchanged."""
    if spec is ALBUMS:
        rows = rows.withColumn("release_date", complete_release_date("release_date"))
    elif spec is PLAYS:
        rows = rows.withColumn("played_at", parse_played_at("played_at"))
    return rows.select(*spec.columns, *keep)


def _converted_invalid(spec: TableSpec) -> F.Column | None:
    if spec is ALBUMS:
        return complete_release_date("release_date").isNull()
    if spec is PLAYS:
        return parse_played_at("played_at").isNull()
    return None


def new_rows(spec: TableSpec, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows the load appends: first row per key, keys absent from ``stored``, converted.

    Conversion runs after the anti join, so a bad value on a stored key never
    fails a load (it is not inserted anyway).
    """
    picked = pick_one_per_key(batch, spec.key, spec.order_columns)
    return absent_keys(picked, stored, spec.key, spec.null_safe_key)


def plan_load(spec: TableSpec, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Lazy plan of the rows a load of ``staged`` into ``stored`` would append."""
    conform(stored, spec.stored, f"stored table {spec.name}")
    return to_warehouse_rows(spec, new_rows(spec, batch_of(spec, staged), stored))


def load_table(spark: SparkSession, warehouse: Warehouse, spec: TableSpec, staged: DataFrame,
               on_invalid: str = "fail") -> LoadResult:
    """Append the staged rows whose key the warehouse table does not hold yet."""
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    checkpoint_root(spark)
    batch = batch_of(spec, staged)  # column check before any work
    if not warehouse.exists(spec.name):
        raise MissingTable(f"table {warehouse.namespace}.{spec.name} does not exist")
    stored = warehouse.read(spec.name)
    # One pass over the batch: the first row per key plus how many staged rows the key had.
    picked = saved(pick_one_per_key(batch, spec.key, spec.order_columns, count_as="_rows"))
    staged_rows = picked.agg(F.sum("_rows")).first()[0] or 0
    known = known_keys(picked, stored, spec.key, spec.null_safe_key)
    delta = absent_keys(picked.drop("_rows"), known, spec.key, spec.null_safe_key)
    invalid = _converted_invalid(spec)
    marked = delta.withColumn("_invalid", invalid if invalid is not None else F.lit(False))
    marked = marked.checkpoint(eager=True)
    counts = marked.agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(F.col("_invalid"), F.lit(1))).alias("bad")).first()
    if on_invalid == "fail" and counts["bad"]:
        raise InvalidValues(f"{counts['bad']} new rows of {spec.name} have a value that cannot be converted")
    inserted = to_warehouse_rows(spec, marked.drop("_invalid"))
    if counts["rows"]:
        warehouse.append(spec, inserted)
    return LoadResult(spec.name, staged_rows, counts["rows"], inserted)


def load_albums(spark: SparkSession, warehouse: Warehouse, staged: DataFrame,
                on_invalid: str = "fail") -> LoadResult:
    """Append unseen albums, completing partial release dates into dates."""
    return load_table(spark, warehouse, ALBUMS, staged, on_invalid)


def load_artists(spark: SparkSession, warehouse: Warehouse, staged: DataFrame,
                 on_invalid: str = "fail") -> LoadResult:
    """Append unseen artists; at most one NULL-key artist is ever stored."""
    return load_table(spark, warehouse, ARTISTS, staged, on_invalid)


def load_tracks(spark: SparkSession, warehouse: Warehouse, staged: DataFrame,
                on_invalid: str = "fail") -> LoadResult:
    """Append unseen tracks with their features; stored tracks are never updated."""
    return load_table(spark, warehouse, TRACKS, staged, on_invalid)


def load_plays(spark: SparkSession, warehouse: Warehouse, staged: DataFrame,
               on_invalid: str = "fail") -> LoadResult:
    """Append unseen plays, parsing the raw play time."""
    return load_table(spark, warehouse, PLAYS, staged, on_invalid)
