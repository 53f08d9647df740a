"""Positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playstar.sources.work import saved


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add the position, from 1, that each row has in its group.

    Rows are dealt to tasks by ranges of (group, order), numbered within their range,
    and moved on by the number of rows that the group has in earlier ranges. A group
    that holds a third of all rows thus spreads over a third of the tasks. Rows that
    are equal in group and order take their positions in any order.
    """
    ranged = saved(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = (ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
              .select(group, "_range", (F.sum("_rows").over(Window.partitionBy(group).orderBy("_range")) - F.col("_rows")).alias("_before")))
    in_range = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    return (ranged.withColumn("_in_range", in_range).join(before, [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_in_range")).select(*rows.columns, name))
