"""The staging area: one versioned table per staged table, with data folders per run date and arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playstar.sources.versions import VersionedTable, without

STAGED_TABLES = ("staged_albums", "staged_artists", "staged_tracks", "staged_plays")


def _day(run_date: dt.date) -> str:
    return f"/day={run_date.isoformat()}"


class StagingArea:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def stage(self, table: str, rows: DataFrame, run_date: dt.date, arrival: str | None = None) -> None:
        """Write a batch of a day; what was staged before stays readable until the new batch is whole.

        Without ``arrival`` it replaces all that was staged for the run date, also
        when it has no rows. A named arrival replaces only an earlier one of the
        same name, so several batches of one day stay side by side.
        """
        target, day = self.table(table), _day(run_date)
        new = target.write(rows.withColumn("run_date", F.lit(run_date)), f"{day}/arrival={arrival}" if arrival else day)
        target.commit(lambda folders: [*without(folders, f"{day}/arrival={arrival}" if arrival else day), new])

    def stage_days(self, table: str, rows: DataFrame, run_dates: list[dt.date]) -> None:
        """Replace several days at once by rows that carry their ``run_date``; a day without rows becomes empty."""
        target = self.table(table)
        new = target.write_by(rows.withColumn("day", F.col("run_date")), "day")

        def replaced(folders: list[str]) -> list[str]:
            for run_date in run_dates:
                folders = without(folders, _day(run_date))
            return [*folders, *new.values()]
        target.commit(replaced)

    def read(self, table: str, run_date: dt.date | None = None, schema: T.StructType | None = None,
             arrival: str | None = None) -> DataFrame:
        """A staged table, one day of it or one arrival. With ``schema`` (the staged
        columns), a day that staged no rows reads as an empty batch."""
        wanted = (_day(run_date) if run_date else "") + (f"/arrival={arrival}" if arrival else "")
        target = self.table(table)
        folders = [folder for folder in target.folders() if f"{wanted}/" in f"{folder}/"]
        if schema is not None:
            schema = T.StructType([*schema.fields, T.StructField("run_date", T.DateType())])
        return target.read(folders, schema)
