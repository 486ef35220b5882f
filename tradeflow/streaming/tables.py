"""Streaming latest-row tables and marker filters: built-in streaming
aggregations and deduplication, no user code in the state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators import transactions as tx
from tradeflow.operators.decode import decode_header_changes, decode_leg_changes, decode_markers
from tradeflow.operators.latest import latest_by_key
from tradeflow.schemas import LEG_COLUMNS
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import stream_feed
from tradeflow.streaming.runner import batch_folder_writer, folders, read_batches, run_available

HEADER_FIELDS = ["start_date", "end_date", "execution_timestamp", "trade_type_id", "op", "seq"]


def _latest_of_batches(rows: DataFrame, key: str) -> DataFrame:
    """Each batch holds the updated state rows of the keys it touched; the
    current table is, per key, the row with the highest offset."""
    cols = [c for c in rows.columns if c not in (key, "batch_id")]
    return latest_by_key(rows, [key], cols)


def stream_latest_headers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest header row per trade id, maintained as header changes arrive.
    A replayed or older change never overwrites a newer one (highest offset
    wins), so the table is the same for any split into micro-batches."""
    work_dir = work_dir or new_work_dir(spark, "latest-headers")
    checkpoint, sink = folders(work_dir)
    changes = decode_header_changes(stream_feed(spark, data_dir, "header_feed", max_files_per_trigger), distinct=False)
    state = changes.groupBy(F.col("key_trade_id").alias("trade_id")).agg(
        F.max_by(F.struct(*HEADER_FIELDS), F.col("seq")).alias("r")
    ).select("trade_id", "r.*")
    run_available(state, checkpoint, batch_folder_writer(sink))
    return _latest_of_batches(read_batches(spark, sink), "trade_id").select("trade_id", *HEADER_FIELDS)


def stream_latest_legs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest leg row per leg id (message key), maintained as leg changes
    arrive; deletes stay rows."""
    work_dir = work_dir or new_work_dir(spark, "latest-legs")
    checkpoint, sink = folders(work_dir)
    changes = decode_leg_changes(stream_feed(spark, data_dir, "leg_feed", max_files_per_trigger), distinct=False)
    leg = F.struct(*[F.col(c) for c in LEG_COLUMNS]).alias("leg")
    state = changes.groupBy(F.col("key_trade_leg_id").alias("trade_leg_id")).agg(
        F.max_by(F.struct(leg, "op", "seq"), F.col("seq")).alias("r")
    ).select("trade_leg_id", "r.*")
    run_available(state, checkpoint, batch_folder_writer(sink))
    return _latest_of_batches(read_batches(spark, sink), "trade_leg_id").select("trade_leg_id", "leg", "op", "seq")


def stream_completed_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """END markers of transactions touching a trade table, appended to a sink
    as markers arrive; a repeated delivery of a position passes once."""
    work_dir = work_dir or new_work_dir(spark, "completed-transactions")
    checkpoint, sink = folders(work_dir)
    markers = decode_markers(stream_feed(spark, data_dir, "txn_feed", max_files_per_trigger), distinct=False)
    kept = tx.completed_transactions(markers).dropDuplicates(["topic", "partition", "seq"])
    run_available(
        kept.select("id", "tx_id", "event_count", "data_collections", "ts_ms", "seq", "partition", "topic"),
        checkpoint, batch_folder_writer(sink), output_mode="append",
    )
    return read_batches(spark, sink).select("id", "tx_id", "event_count", "data_collections", "ts_ms", "seq")


def stream_transaction_markers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-transaction event counts per table, maintained from both change
    feeds as changes arrive (snapshot rows excluded, repeats counted once)."""
    work_dir = work_dir or new_work_dir(spark, "transaction-markers")
    checkpoint, sink = folders(work_dir)
    h = decode_header_changes(stream_feed(spark, data_dir, "header_feed", max_files_per_trigger), distinct=False)
    legs = decode_leg_changes(stream_feed(spark, data_dir, "leg_feed", max_files_per_trigger), distinct=False)
    cols = ["topic", "partition", "seq", "tx_id", "op", "source_table"]
    changes = h.select(*cols).unionByName(legs.select(*cols)).where(~F.col("op").eqNullSafe("r"))
    counts = (
        changes.dropDuplicates(["topic", "partition", "seq"])
        .groupBy("tx_id", F.concat(F.lit("public."), F.col("source_table")).alias("data_collection"))
        .agg(F.count("*").alias("event_count"))
    )
    run_available(counts, checkpoint, batch_folder_writer(sink))
    rows = read_batches(spark, sink)
    latest = rows.groupBy("tx_id", "data_collection").agg(F.max_by("event_count", "batch_id").alias("event_count"))
    return latest.groupBy("tx_id").agg(
        F.sum("event_count").alias("event_count"),
        F.array_sort(F.collect_list(F.struct("data_collection", F.col("event_count").cast(T.LongType()).alias("event_count")))).alias("data_collections"),
    )
