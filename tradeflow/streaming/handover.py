"""Copying tables that keep changing, then following their changes.

A table is read in chunks while its change log is already followed.  Before a
chunk is read the log's position is noted: the low mark.  Whatever the chunk shows
holds at that position or later, and every change after the mark still comes
through the log.  So a row read from the table counts as a change at its low
mark, and per key the latest change wins.  A late read undoes nothing, and
deleted rows stay in the replica as markers, so none comes back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode_header_changes, decode_leg_changes
from tradeflow.operators.encode import encode_rows
from tradeflow.plans.changes import HEADER_FEED, LEG_FEED
from tradeflow.schemas import HEADER_COLUMNS, LEG_COLUMNS
from tradeflow.sources.buckets import BucketStore
from tradeflow.sources.feeds import Reader
from tradeflow.streaming.runner import run_available

REPLICA = "source_table string, record_id long, row string, position long, op string, last_seq long"
ROWS = "rows"

# Reads chunk ``n`` of the source tables: the log position noted before reading,
# and the rows (source_table, record_id, row).
ChunkReader = Callable[[int], tuple[int, DataFrame]]


def table_changes(headers: DataFrame, legs: DataFrame) -> DataFrame:
    """Changes of both trade tables in the replica's form."""

    def changes(rows: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
        return rows.select(F.lit(table).alias("source_table"), F.col(key).alias("record_id"), encode_rows(rows, columns).alias("row"),
                           F.col("seq").alias("position"), "op", F.col("seq").alias("last_seq"))

    return changes(headers, "trade_header", "key_trade_id", HEADER_COLUMNS).unionByName(changes(legs, "trade_leg", "key_trade_leg_id", LEG_COLUMNS))


def merge_rows(store: BucketStore, changes: DataFrame, note) -> None:
    """Bring the replica up to date with changes of any age, in the buckets
    they touch.  ``changes`` are read twice."""
    touched = [r[0] for r in changes.select(store.bucket_of("record_id")).distinct().collect()]  # no more than there are buckets
    known = store.read(ROWS, REPLICA, touched).unionByName(changes)
    latest = known.groupBy("source_table", "record_id").agg(
        F.max_by(F.struct("row", "op"), "position").alias("last"), F.max("position").alias("position"), F.max("last_seq").alias("last_seq"))
    rows = latest.select("source_table", "record_id", "last.row", "position", "last.op", "last_seq")
    store.publish({ROWS: store.replace(ROWS, rows, "record_id", touched)} if touched else {}, note)


def copy_and_follow(spark: SparkSession, read: Reader, start: int, read_chunk: ChunkReader, chunks: int, work_dir: str, buckets: int = 16) -> DataFrame:
    """Keep a replica of the trade tables: merge the changes after the log
    position ``start`` that have arrived, and one chunk of the tables after every
    micro-batch; then the chunks still missing.  A later call resumes.

    Returns the replica: ``source_table``, ``record_id``, ``row`` (JSON, null
    fields included) and ``last_seq``, the offset of the row's latest change
    after ``start`` (null: none).
    """
    store = BucketStore(spark, os.path.join(work_dir, "replica"), buckets)
    headers = decode_header_changes(read(HEADER_FEED).where(F.col("offset") > start), distinct=False)
    legs = decode_leg_changes(read(LEG_FEED).where(F.col("offset") > start), distinct=False)

    def chunks_read() -> int:
        return store.note or 0

    def merge_chunk() -> None:
        low_mark, rows = read_chunk(chunks_read())
        read_rows = rows.select("source_table", "record_id", "row", F.lit(low_mark).cast("long").alias("position"), F.lit("r").alias("op"),
                                F.lit(None).cast("long").alias("last_seq"))
        merge_rows(store, read_rows, chunks_read() + 1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        merge_rows(store, batch, chunks_read())
        batch.unpersist()
        if chunks_read() < chunks:
            merge_chunk()

    run_available(table_changes(headers, legs), os.path.join(work_dir, "checkpoint"), merge, output_mode="append")
    while chunks_read() < chunks:
        merge_chunk()
    return store.read(ROWS, REPLICA).where("op <> 'd'").select("source_table", "record_id", "row", "last_seq")
