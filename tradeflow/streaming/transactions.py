"""Streaming reconciliation of transaction markers with the change feeds,
and trades built only from whole transactions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import transactions as tx
from tradeflow.operators.decode import decode_header_changes, decode_leg_changes, decode_markers
from tradeflow.operators.latest import latest_by_key
from tradeflow.schemas import HEADER_COLLECTION, LEG_COLLECTION, TRADE_COLUMNS
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import stream_feed
from tradeflow.streaming.documents import documents, fold, header_fold_rows, leg_fold_rows
from tradeflow.streaming.runner import BATCH_COLUMN, batch_folder_writer, folders, read_batches, run_available
from tradeflow.streaming.trade_state import RECORD, RELEASED, RevisedTradeFold


def _position() -> F.Column:
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("seq").cast("string"))


def _end_rows(markers: DataFrame) -> DataFrame:
    ends = tx.completed_transactions(markers)
    return ends.select(
        "tx_id", "seq",
        tx.collection_count(F.col("data_collections"), HEADER_COLLECTION).alias("eh"),
        tx.collection_count(F.col("data_collections"), LEG_COLLECTION).alias("el"),
    )


def _streams(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    h = decode_header_changes(stream_feed(spark, data_dir, "header_feed", max_files_per_trigger), distinct=False)
    legs = decode_leg_changes(stream_feed(spark, data_dir, "leg_feed", max_files_per_trigger), distinct=False)
    markers = decode_markers(stream_feed(spark, data_dir, "txn_feed", max_files_per_trigger), distinct=False)
    return h, legs, markers


def stream_transaction_completeness(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each transaction's status kept current as markers and changes arrive:
    counts of its latest END against distinct changes seen, with no watermark.
    State is a few numbers per transaction, however many changes it has."""
    work_dir = work_dir or new_work_dir(spark, "transaction-completeness")
    checkpoint, sink = folders(work_dir)
    h, legs, markers = _streams(spark, data_dir, max_files_per_trigger)

    def counted(rows: DataFrame, kind: str, change: F.Column, end: F.Column) -> DataFrame:
        return rows.select("tx_id", "topic", "partition", "seq", F.lit(kind).alias("kind"), change.alias("change"), end.alias("end"))

    counts = F.struct("seq", tx.collection_count(F.col("data_collections"), HEADER_COLLECTION).alias("headers"),
                      tx.collection_count(F.col("data_collections"), LEG_COLLECTION).alias("legs"))
    no_end = F.lit(None).cast("struct<seq:bigint,headers:int,legs:int>")
    live = ~F.col("op").eqNullSafe("r")
    rows = counted(tx.completed_transactions(markers), "end", F.lit(False), counts)
    rows = rows.unionByName(counted(h, "h", live, no_end)).unionByName(counted(legs, "l", live, no_end))
    seen = rows.dropDuplicates(["topic", "partition", "seq"]).groupBy("tx_id").agg(
        F.count_if(F.col("kind") == "h").alias("seen_header"), F.count_if(F.col("kind") == "l").alias("seen_leg"),
        F.max("change").alias("changed"), F.max("end").alias("end"),
    )
    # A snapshot has no marker and is no transaction to reconcile.
    run_available(seen.where("changed or end is not null"), checkpoint, batch_folder_writer(sink))
    latest = read_batches(spark, sink).groupBy("tx_id").agg(
        F.max_by(F.struct("seen_header", "seen_leg", "end"), F.col(BATCH_COLUMN)).alias("r")).select("tx_id", "r.*")
    whole = (F.col("end.headers") == F.col("seen_header")) & (F.col("end.legs") == F.col("seen_leg"))
    status = F.when(F.col("end").isNull(), "missing_end").when(whole, "complete").otherwise("count_mismatch")
    return latest.select(
        "tx_id", F.col("end.headers").alias("expected_header"), F.col("end.legs").alias("expected_leg"),
        "seen_header", "seen_leg", status.alias("status"),
    )


def released_changes(changes: DataFrame, ends: DataFrame) -> DataFrame:
    """Changes of transactions that one of their END markers shows to be whole,
    and, as not ``active``, those of transactions that may have been whole before
    more changes came.  The others are held in state."""
    columns = [c for c in changes.columns if c != "tx_id"]
    rows = changes.select("tx_id", F.struct(*columns).alias("change")).unionByName(
        ends.select("tx_id", F.struct("eh", "el").alias("end")), allowMissingColumns=True)
    held = rows.groupBy("tx_id").agg(F.collect_set("change").alias("changes"), F.collect_set("end").alias("ends"))
    headers = F.size(F.filter("changes", lambda c: c["is_header"]))
    held = held.withColumn("h", headers).withColumn("l", F.size("changes") - F.col("h"))
    whole = F.exists("ends", lambda e: (e["eh"] == F.col("h")) & (e["el"] == F.col("l")))
    passed = F.exists("ends", lambda e: (e["eh"] <= F.col("h")) & (e["el"] <= F.col("l")))
    return held.where(passed).select(whole.alias("active"), F.explode("changes").alias("c")).select("c.*", "active").drop("position")


def stream_whole_transaction_trades(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Trades built only from whole transactions, in two streaming hops.

    Hop 1 holds each transaction's changes in state until one of its END markers
    fits their number, then releases them to a folder, and withdraws them if a
    later change shows that the transaction was not whole.  Snapshot changes need
    no marker and pass at once.  Hop 2 streams what was released and withdrawn
    through the trade fold.  Incomplete transactions stay held.
    """
    work_dir = work_dir or new_work_dir(spark, "whole-transaction-trades")
    hold_checkpoint, released = folders(os.path.join(work_dir, "hold"))
    h, legs, markers = _streams(spark, data_dir, max_files_per_trigger)
    extra = ("tx_id", "position")
    changes = header_fold_rows(h.withColumn("position", _position()), extra).unionByName(leg_fold_rows(legs.withColumn("position", _position()), extra))
    snapshot = F.col("op").eqNullSafe("r")
    ends = _end_rows(markers).select("tx_id", "eh", "el")
    held = released_changes(changes.where(~snapshot), ends)
    passed = changes.where(snapshot).drop(*extra).withColumn("active", F.lit(True))
    write = batch_folder_writer(released)
    # The last word on a change counts.
    run_available(held.unionByName(passed), hold_checkpoint, lambda batch, n: write(batch.withColumn("round", F.lit(n).cast("long")), n))
    stream = spark.readStream.schema(RELEASED).parquet(os.path.join(released, f"{BATCH_COLUMN}=*"))
    checkpoint, sink = folders(os.path.join(work_dir, "fold"))
    run_available(fold(stream, RevisedTradeFold()), checkpoint, batch_folder_writer(sink))
    # A trade whose changes were withdrawn may be left without a header or legs.
    records = read_batches(spark, sink, schema=f"{RECORD}, {BATCH_COLUMN} int")
    latest = latest_by_key(records, ["trade_id"], ["seq", "has_header", "deleted", "header", "legs"], order=BATCH_COLUMN)
    return documents(latest.where("has_header and legs is not null and not deleted")).select(*TRADE_COLUMNS)
