"""Scan of landed feed pages with an explicit nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.schemas import feed_page_schema


def read_feed_pages(spark: SparkSession, path: str, fmt: str = "parquet",
                    item_fields: tuple[str, ...] = ()) -> DataFrame:
    """Read landed feed pages (one row per page) with the item fields that a job names, or all the warehouse uses.

    Other fields are never read from Parquet; absent nested fields read as NULL. JSON landing files are read with
    ``FAILFAST`` so that a malformed page fails the job instead of vanishing.
    """
    reader = spark.read.schema(feed_page_schema(*item_fields))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported feed format: {fmt}")


def stream_feed_pages(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, item_fields: tuple[str, ...] = ()) -> DataFrame:
    """The same scan as a stream over a landing folder: each new file is a batch of pages."""
    reader = spark.readStream.schema(feed_page_schema(*item_fields))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported feed format: {fmt}")
