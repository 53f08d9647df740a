"""Reads of table snapshots laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.sources.feed import read_feed_pages


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One snapshot table; the column selection of the caller is pushed into the scan."""
    if name == "feed_pages":
        return read_feed_pages(spark, table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))
