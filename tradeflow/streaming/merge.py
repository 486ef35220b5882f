"""One table of current trades, kept up to date by a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode_header_changes, decode_leg_changes
from tradeflow.operators.increment import merge_changes, read_trades
from tradeflow.plans.changes import HEADER_FEED, LEG_FEED
from tradeflow.session import new_work_dir
from tradeflow.sources.buckets import BucketStore
from tradeflow.sources.feeds import Reader, stream_feed
from tradeflow.streaming.runner import run_available


def both_changes(headers: DataFrame, legs: DataFrame) -> DataFrame:
    """Header and leg changes as one stream, each in a struct of its own."""
    header, leg = F.struct(*headers.columns), F.struct(*legs.columns)
    return headers.select(header.alias("header"), F.lit(None).cast(legs.schema).alias("leg")).unionByName(
        legs.select(F.lit(None).cast(headers.schema).alias("header"), leg.alias("leg")))


def merge_trades(spark: SparkSession, read: Reader, work_dir: str, buckets: int = 16) -> BucketStore:
    """Merge what has arrived into the table under ``work_dir``, one micro-batch
    after the other, then stop; a later call resumes.

    After every micro-batch the table is current and readable.  A micro-batch that
    is merged again after a failure changes nothing, so nothing counts twice.
    """
    table = BucketStore(spark, os.path.join(work_dir, "table"), buckets)
    changes = both_changes(decode_header_changes(read(HEADER_FEED), distinct=False), decode_leg_changes(read(LEG_FEED), distinct=False))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_changes(table, batch.where("header is not null").select("header.*"), batch.where("leg is not null").select("leg.*"), note=batch_id)
        finally:
            batch.unpersist()

    run_available(changes, os.path.join(work_dir, "checkpoint"), merge, output_mode="append")
    return table


def stream_merge_trade_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current-trades table after the last micro-batch of both feeds."""
    work_dir = work_dir or new_work_dir(spark, "merged-trades")
    return read_trades(merge_trades(spark, lambda name: stream_feed(spark, data_dir, name, max_files_per_trigger), work_dir))
