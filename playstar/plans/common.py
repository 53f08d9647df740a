"""Helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playstar.sources.feed import read_feed_pages
from playstar.sources.tables import read_table, table_path


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def feed(spark: SparkSession, folder: str, *item_fields: str) -> DataFrame:
    """The landed feed pages, read with the named item fields only."""
    return read_feed_pages(spark, table_path(folder, "feed_pages"), item_fields=item_fields)


def play_date(col: str = "played_at") -> Column:
    """Calendar date of a zone-less timestamp (the wall-clock date, no zone shift)."""
    return F.to_date(F.col(col))


def lookup(small: DataFrame, dimension: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Attach dimension columns to a small result, reading only the rows it needs.

    The dimension is first semi-joined to the small side's keys, so only
    matching rows reach the final left join; a key held by several copies of
    one dimension row is reduced to one row.
    """
    keys = small.select(key).where(F.col(key).isNotNull()).distinct()
    needed = (dimension.select(key, *columns)
              .join(F.broadcast(keys), key, "left_semi")
              .dropDuplicates([key]))
    return small.join(needed, key, "left")


def ranked(df: DataFrame, order: list[Column], limit: int, rank_col: str = "rank") -> DataFrame:
    """Global top-``limit`` rows with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best rows), so only ``limit`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
