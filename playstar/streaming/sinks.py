"""A keyed sink for ``foreachBatch``: every micro-batch keeps its own rows, readers take the newest per key.

Streaming aggregations in update mode emit, per micro-batch, the new value of
every key that changed. Each batch becomes a data folder of a versioned table.
A batch that is replayed after a restart replaces its own folder, so a crash at
any step loses nothing and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.sources.versions import VersionedTable

MERGE_AFTER = 50


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    columns = [c for c in rows.columns if c != "batch"]
    rest = F.struct(*(c for c in columns if c not in key))
    newest = rows.groupBy(*key).agg(F.max_by(rest, "batch").alias("newest"))
    return newest.select(*(F.col(c) if c in key else F.col(f"newest.{c}").alias(c) for c in columns))


def upsert(batch: DataFrame, batch_id: int, path: str, key: list[str]) -> None:
    """Store the new values of a micro-batch; after many batches the earlier ones are merged into one."""
    table = VersionedTable(batch.sparkSession, path)
    earlier = [folder for folder in table.folders() if not folder.endswith(f"/batch={batch_id}")]
    if len(earlier) >= MERGE_AFTER:
        last = max(int(folder.rpartition("=")[2]) for folder in earlier)
        newest = _newest(table.read(earlier), key).withColumn("batch", F.lit(last))
        merged = table.write(newest, f"/batch={last}")
        table.rewrite(earlier, merged)
    table.replace(batch.withColumn("batch", F.lit(batch_id)), f"/batch={batch_id}")


def read_upserted(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """One row per key, with its newest value."""
    return _newest(VersionedTable(spark, path).read(), key)
