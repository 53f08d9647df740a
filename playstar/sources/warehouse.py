"""The star-schema warehouse: one versioned table per table name under a root.

Tables must exist before a load appends to them. Appends, replacements and
compactions take effect when a new table version is published, so readers see
the old rows or the new ones, never a part of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playstar.operators.incremental import check_columns, conform
from playstar.schemas import SPECS, STAR_SCHEMA, TableSpec
from playstar.sources.versions import VersionedTable


class MissingTable(FileNotFoundError):
    """An append to a table that was never created."""


class Warehouse:
    """Tables of one namespace (for example ``core`` or ``development``) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "core"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{self.namespace}/{name}")

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def create_star_schema(self, specs: tuple[TableSpec, ...] = STAR_SCHEMA) -> None:
        """Create each table, empty, when it does not exist yet."""
        for spec in specs:
            if not self.exists(spec.name):
                self.table(spec.name).append(self.spark.createDataFrame([], spec.stored).coalesce(1))

    def read(self, name: str, check: bool = True) -> DataFrame:
        """The current version of the table; later changes don't show in it."""
        if not self.exists(name):
            raise MissingTable(f"table {self.namespace}.{name} does not exist")
        df = self.table(name).read()
        if check and name in SPECS:
            check_columns(df, SPECS[name].stored, f"{self.namespace}.{name}")
        return df

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append typed rows; fails when the table is missing or its layout differs."""
        self.read(spec.name)
        self.table(spec.name).append(conform(rows, spec.stored, f"rows for {spec.name}"))

    def append_by_day(self, rows: dict[str, DataFrame], run_dates: list[dt.date]) -> dict[tuple[dt.date, str], int]:
        """Append rows that carry a ``run_date`` to several tables, one day after the other.

        Every table's rows are written by one job. The days then take effect in
        order, and within a day the tables in the order of ``rows``, so a run that
        stops leaves whole earlier days. Returns the rows by (run_date, table name).
        """
        written, counts = {}, {}
        for name, new in rows.items():
            self.read(name)
            typed = conform(new, SPECS[name].stored, f"rows for {name}", required=("run_date",))
            written[name] = self.table(name).write_by(typed, "run_date")
            if written[name]:
                whole = next(iter(written[name].values())).partition("/")[0]
                counts |= {(row["run_date"], name): row["count"]
                           for row in self.table(name).read([whole]).groupBy("run_date").count().collect()}
        for run_date in run_dates:
            for name, by_day in written.items():
                if folder := by_day.get(run_date.isoformat()):
                    self.table(name).commit(lambda folders: [*folders, folder])
        return counts

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Create or wholly replace a table; the rows may be read from the table itself."""
        self.table(spec.name).replace(conform(rows, spec.stored, f"rows for {spec.name}"))

    def compact(self, name: str, files: int) -> dict[str, int]:
        """Rewrite a table into ``files`` files without changing its rows; rows appended meanwhile stay."""
        self.read(name)
        table = self.table(name)
        old, files_before = table.folders(), table.file_count()
        rows_before = table.read(old).count()
        new = table.write(table.read(old).repartition(files))
        rows_after = table.read([new]).count()
        if rows_after != rows_before:
            raise RuntimeError(f"compaction of {name} changed the row count: {rows_before} -> {rows_after}")
        table.rewrite(old, new)
        return {"rows": rows_after, "files_before": files_before, "files_after": table.file_count()}
