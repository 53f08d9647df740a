"""Work tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from playstar.session import checkpoint_root


def saved(table: DataFrame) -> DataFrame:
    """``table`` written as Parquet under the checkpoint folder and read back.

    Later steps then survive the loss of executors, never recompute it, and are
    planned with its true size. The folder's own clean-up rule removes such
    tables; readers may still need them when this process ends.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
