"""Answers of the audio-feature service, kept from the moment a request is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playstar.operators.features import FeatureService
from playstar.schemas import FEATURE_SCHEMA
from playstar.sources import fs
from playstar.sources.work import saved

KEPT_SCHEMA = T.StructType([*FEATURE_SCHEMA.fields, T.StructField("fetched_at", T.TimestampNTZType())])


class Unanswered(RuntimeError):
    """The service failed for some ids; the answers that it did give are kept."""


class AnswerStore:
    """A table of answers that is looked up before the service is asked.

    An id is asked once, whether the service knows it or not. Every task's answers
    stay when the task ends, even if the job fails later, so a retry asks only for
    ids without a kept answer. Only requests under way when an executor is lost are
    made again. Don't run two jobs on one store at once, nor with speculative tasks,
    as both would ask for the same ids. To refresh all answers, begin a new store.
    """

    def __init__(self, spark: SparkSession, path: str, service: FeatureService):
        self.spark = spark
        self.path = path.rstrip("/")
        self.service = service

    def read(self) -> DataFrame:
        """All kept answers, in the layout of the service's answers with the time of each."""
        if not fs.list_names(self.spark, self.path):
            return self.spark.createDataFrame([], KEPT_SCHEMA)
        return self.spark.read.schema(KEPT_SCHEMA).parquet(self.path)

    def ask(self, ids: DataFrame) -> DataFrame:
        """Ask for the ids (column ``id``) that have no kept answer; returns those ids.

        Raises ``Unanswered`` when requests failed; ask again to repeat only these.
        """
        wanted = ids.where("id is not null").select("id").distinct()
        # Saved, so that retried tasks are given the same ids and the kept answers below don't change the list.
        missing = saved(wanted.join(self.read().select("id"), "id", "left_anti"))
        if not missing.isEmpty():
            # Version 2 of the committer moves a task's file into the table when the task ends, not when the job does.
            (self.service(missing).withColumn("fetched_at", F.localtimestamp()).select(*KEPT_SCHEMA.names)
             .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.path))
            failed = missing.join(self.read().select("id"), "id", "left_anti").count()
            if failed:
                raise Unanswered(f"the feature service failed for {failed} ids; the executors' logs say why")
        return missing
