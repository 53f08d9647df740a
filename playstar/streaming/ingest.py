"""Continuous ingest: every micro-batch of landed pages is staged and loaded like a batch ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from playstar.plans.jobs import check_warehouse, ingest_feed
from playstar.schemas import STAR_SCHEMA
from playstar.sources.feed import stream_feed_pages
from playstar.sources.staging import StagingArea
from playstar.sources.warehouse import Warehouse


def run_ingest_stream(spark: SparkSession, landing: str, checkpoint: str, answers: DataFrame,
                      staging: StagingArea, warehouse: Warehouse, available_now: bool = True) -> StreamingQuery:
    """Stage and load each micro-batch of new pages, dimensions before plays.

    Progress lives in ``checkpoint``: a restart skips files already loaded and
    replays at most the unfinished batch, which inserts nothing twice because
    every load appends only unseen keys. Late plays are loaded like any other.
    A micro-batch is staged under the date of its latest page and its own
    number, so that a day keeps all its arrivals.
    """
    check_warehouse(warehouse, tuple(spec.name for spec in STAR_SCHEMA))

    def load_batch(pages: DataFrame, batch_id: int) -> None:
        run_date = pages.agg(F.to_date(F.max("fetched_at"))).first()[0]
        if run_date is None:
            return
        ingest_feed(spark, pages, answers, staging, warehouse, run_date, on_invalid="null",
                    arrival=f"stream-{batch_id}")

    writer = (stream_feed_pages(spark, landing).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(load_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
