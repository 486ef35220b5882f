"""Following every topic whose name matches a pattern."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.audit import topics_matching
from tradeflow.plans.changes import ALL_FEEDS
from tradeflow.schemas import FEED_SCHEMA
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import stream_feed
from tradeflow.streaming.runner import batch_folder_writer, folders, read_batches, run_available

PATTERN = ".*etrm.public.trade.*"


def follow_topics(feeds: Iterable[DataFrame], pattern: str, work_dir: str) -> None:
    """Copy the records of matching topics that have arrived, each once, to one
    folder per topic; a later call resumes.

    The pattern is applied to records, not to a list of topics taken at the
    start.  So a topic that appears while the job runs, or between two runs, is
    followed from its first record.
    """
    checkpoint, sink = folders(work_dir)
    matching = topics_matching(reduce(DataFrame.unionByName, feeds), pattern)
    run_available(matching, checkpoint, batch_folder_writer(sink, partition_by=["topic"]), output_mode="append")


def stream_topics_by_pattern(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None, pattern: str = PATTERN
) -> DataFrame:
    """All records of the matching topics of the four feeds, repeated
    deliveries included."""
    work_dir = work_dir or new_work_dir(spark, "followed-topics")
    follow_topics([stream_feed(spark, data_dir, name, max_files_per_trigger) for name in ALL_FEEDS], pattern, work_dir)
    return read_batches(spark, folders(work_dir)[1], schema=FEED_SCHEMA).select(*FEED_SCHEMA.names)
