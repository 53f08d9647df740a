"""Insert-if-absent: the incremental load shared by all four warehouse tables.

Plan per table: check columns by name, cast to the stored types, keep one
deterministic row per key, drop keys the warehouse already holds, convert.
Loads never update stored rows (a key's first stored version stays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch or table whose column names differ from the expected layout."""


def check_columns(df: DataFrame, expected: T.StructType, what: str,
                  extra_allowed: tuple[str, ...] = ()) -> None:
    """Raise before any work when a column is missing or unexpected."""
    names = [f.name for f in expected.fields]
    actual = [c for c in df.columns if c not in extra_allowed]
    missing = [c for c in names if c not in actual]
    extra = [c for c in actual if c not in names]
    if missing or extra or len(actual) != len(set(actual)):
        raise SchemaMismatch(f"{what}: missing columns {missing}, unexpected columns {extra}")


def conform(df: DataFrame, expected: T.StructType, what: str,
            keep: tuple[str, ...] = (), required: tuple[str, ...] = ()) -> DataFrame:
    """Bind columns by name and cast them to ``expected``.

    ``required`` columns, which must be there, and those of ``keep`` that are
    there follow unchanged.
    """
    keep = (*required, *keep)
    if missing := [c for c in required if c not in df.columns]:
        raise SchemaMismatch(f"{what}: missing columns {missing}")
    check_columns(df, expected, what, extra_allowed=keep)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields],
                     *[F.col(c) for c in keep if c in df.columns])


def _ascending_nulls_last(columns: list[str]) -> Column:
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def pick_one_per_key(df: DataFrame, key: str, order: list[str], count_as: str | None = None,
                     within: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (NULL keys form one group): the row first by ``order``; with ``within``, one for each owner of keys.

    Each order column sorts ascending with NULLs last, strings in binary order.
    This is ``min`` over a struct, a partial aggregate, so a key carried by a
    third of the batch is reduced map-side instead of landing in one task.
    ``count_as`` adds the number of input rows of each key under that name.
    """
    aggregates = [F.min(_ascending_nulls_last(order)).alias("_first")]
    if count_as is not None:
        aggregates.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*within, key).agg(*aggregates)
    extra = [F.col(count_as)] if count_as is not None else []
    return picked.select(*within, F.col(key), *[F.col("_first").getField(c).alias(c) for c in order], *extra)


def key_match(left: DataFrame, right: DataFrame, key: str, null_safe: bool) -> Column:
    return left[key].eqNullSafe(right[key]) if null_safe else left[key] == right[key]


def absent_keys(batch: DataFrame, stored: DataFrame, key: str, null_safe: bool) -> DataFrame:
    """Batch rows whose key the stored table does not hold."""
    stored_keys = stored.select(key)
    return batch.join(stored_keys, key_match(batch, stored_keys, key, null_safe), "left_anti")


def known_keys(batch: DataFrame, stored: DataFrame, key: str, null_safe: bool) -> DataFrame:
    """The stored keys that the batch has too.

    An anti join cannot broadcast its left side, so a small batch would shuffle
    every key of a huge table. This semi join can, and Spark decides by the
    batch's size, which it knows when the batch was saved. Give the result to
    ``absent_keys`` as the stored side.
    """
    stored_keys, batch_keys = stored.select(key), batch.select(key)
    return stored_keys.join(batch_keys, key_match(stored_keys, batch_keys, key, null_safe), "left_semi")
