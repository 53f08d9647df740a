"""Tables made of data folders that never change, named by small numbered version files.

``_versions`` in the table's folder holds one text file per version; the highest
number is the current one and lists the data folders that make up the table.
A writer first writes a new data folder and then publishes a version that names
it. Until then nobody sees the new rows, afterwards everybody does, so a crash
at any step leaves the old table or the new one. Two writers can't publish the
same number: the second one applies its change to the newer version.

Data folders that no version names any more stay for readers that began earlier;
remove them by age with the storage's own clean-up rules.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playstar.sources import fs

# Keys are hashes and random ids, which Spark's default codec hardly shrinks.
COMPRESSION = "zstd"


class ConcurrentChange(RuntimeError):
    """A table lost data folders that a rewrite had read, so the rewrite can't take effect."""


def without(folders: list[str], values: str) -> list[str]:
    """The data folders that don't hold rows of these values; none without values."""
    return [folder for folder in folders if f"{values}/" not in f"{folder}/"] if values else []


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self) -> tuple[int, list[str]]:
        numbers = [int(name) for name in fs.list_names(self.spark, f"{self.path}/_versions") if name.isdigit()]
        if not numbers:
            return 0, []
        text = fs.read_text(self.spark, f"{self.path}/_versions/{max(numbers):010d}")
        return max(numbers), text.splitlines()

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def folders(self) -> list[str]:
        """The data folders of the current version, relative to the table's folder."""
        return self._latest()[1]

    def write(self, rows: DataFrame, values: str = "") -> str:
        """Write rows to a new data folder, which stays invisible until it is committed.

        ``values``, such as ``/day=2026-06-01``, goes into the folder's name, by which it can be found and replaced.
        """
        folder = f"data-{uuid4().hex}{values}"
        rows.write.parquet(f"{self.path}/{folder}", compression=COMPRESSION)
        return folder

    def write_by(self, rows: DataFrame, column: str) -> dict[str, str]:
        """Write rows to one new data folder per value of ``column``, in one job; returns them by value.

        The column is stored in the folders' names only. Rows of one value may fill
        several tasks: Spark joins small partitions and splits large ones.
        """
        folder = f"data-{uuid4().hex}"
        rows.hint("rebalance", column).write.partitionBy(column).parquet(f"{self.path}/{folder}", compression=COMPRESSION)
        return {name.partition("=")[2]: f"{folder}/{name}" for name in fs.list_names(self.spark, f"{self.path}/{folder}")
                if name.startswith(f"{column}=")}

    def commit(self, change: Callable[[list[str]], list[str]]) -> None:
        """Publish the version that ``change`` makes of the current list of data folders."""
        while True:
            number, folders = self._latest()
            text = "".join(f"{folder}\n" for folder in change(folders))
            if fs.publish_text(self.spark, f"{self.path}/_versions/{number + 1:010d}", text):
                return

    def append(self, rows: DataFrame) -> None:
        new = self.write(rows)
        self.commit(lambda folders: [*folders, new])

    def replace(self, rows: DataFrame, values: str = "") -> None:
        """Replace the table, or only the data folders with these ``values``; the rows may be read from them."""
        new = self.write(rows, values)
        self.commit(lambda folders: [*without(folders, values), new])

    def erase(self, keys: DataFrame) -> list[str]:
        """Remove the rows that match ``keys`` on all its columns; returns the paths of the folders that still hold them.

        Only data folders with such rows are written again, each to a folder of the same
        values. The table stops naming the old ones, but their files stay until the storage
        removes them: to erase the rows for good, delete the returned paths.
        """
        columns, fresh = keys.columns, {}
        for folder in self.folders():
            rows = self.read([folder])
            if not rows.join(keys, columns, "left_semi").isEmpty():
                _, slash, values = folder.partition("/")
                fresh[folder] = self.write(rows.join(keys, columns, "left_anti").select(*rows.columns), slash + values)

        def swapped(folders: list[str]) -> list[str]:
            if not set(fresh) <= set(folders):
                raise ConcurrentChange(f"{self.path} was replaced while rows were erased")
            return [fresh.get(folder, folder) for folder in folders]
        if fresh:
            self.commit(swapped)
        return [f"{self.path}/{folder}" for folder in fresh]

    def rewrite(self, old: list[str], new: str) -> None:
        """Put one data folder in the place of those it was made from; later arrivals stay."""
        def swapped(folders: list[str]) -> list[str]:
            if not set(old) <= set(folders):
                raise ConcurrentChange(f"{self.path} was replaced during a rewrite")
            return [new, *(folder for folder in folders if folder not in old)]
        self.commit(swapped)

    def read(self, folders: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The table as it is now, or the given data folders of it."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema or T.StructType([]))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def file_count(self) -> int:
        return sum(not name.startswith(("_", ".")) for folder in self.folders()
                   for name in fs.list_names(self.spark, f"{self.path}/{folder}"))
