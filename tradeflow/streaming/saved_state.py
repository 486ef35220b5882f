"""The state of the trade stream outside of it: built by a batch job for a
stream to start from, and read back from a checkpoint to be audited."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.json import parse_wrapped, text, unwrap_payload
from tradeflow.functions.time import iso_to_epoch_ms
from tradeflow.operators.decode import decode_header_changes, decode_leg_changes
from tradeflow.operators.increment import changed_trades, merge_states, table_from_state, written_states
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import HEADER_FEED, LEG_FEED
from tradeflow.plans.increment import SPLIT
from tradeflow.schemas import TRADE_COLUMNS, TRADE_DOC
from tradeflow.session import new_work_dir, stored
from tradeflow.sources.buckets import BucketStore
from tradeflow.sources.feeds import Reader, read_feed, read_feeds, stream_feed
from tradeflow.streaming.documents import run_trade_fold, trade_changes
from tradeflow.streaming.merge import both_changes
from tradeflow.streaming.runner import BATCH_COLUMN, batch_folder_writer, folders, read_batches, run_available

COMMIT_TIME = T.StructType([T.StructField("__source_ts_ms", T.LongType())])


def state_entries(changes: DataFrame) -> DataFrame:
    """The entries that the trade stream would hold after ``changes`` (rows in
    the fold's input form): one per trade for its header and one per leg."""
    named = changes.where("trade_id is not null")
    headers = latest_by_key(named.where("is_header"), ["trade_id"], ["seq", "op", "payload"]).select(
        "trade_id", F.lit(True).alias("is_header"), F.lit(0).cast("long").alias("leg_id"), "seq", "op",
        F.array().cast("array<long>").alias("since"), "payload", F.lit(-1).cast("long").alias("deleted"))
    is_delete = F.col("op").eqNullSafe("d")
    legs = named.where("not is_header").groupBy("trade_id", "leg_id").agg(
        F.max_by(F.struct("seq", "op", "payload"), "seq").alias("last"), F.coalesce(F.max(F.when(is_delete, F.col("seq"))), F.lit(-1)).alias("deleted"),
        F.array_sort(F.collect_set(F.when(~is_delete, F.col("seq")))).alias("kept"))
    return headers.unionByName(legs.select(
        "trade_id", F.lit(False).alias("is_header"), "leg_id", "last.seq", "last.op", F.expr("filter(kept, s -> s > deleted)").alias("since"),
        "last.payload", "deleted"))


def save_state(spark: SparkSession, read: Reader, path: str, position: int) -> None:
    """Save the state of all trades after the changes up to the log ``position``,
    and that position, which appear together once both are complete.  All changes
    up to the position must have arrived by then."""
    store = BucketStore(spark, path)
    headers, legs = (decode(read(feed).where(F.col("offset") <= position), distinct=False)
                     for feed, decode in ((HEADER_FEED, decode_header_changes), (LEG_FEED, decode_leg_changes)))
    with stored(headers, "saved-headers") as headers, stored(legs, "saved-legs") as legs:
        store.publish(merge_states(store, headers, legs, list(range(store.state["buckets"]))), note=position)


def trades_from_state(spark: SparkSession, read: Reader, saved: str, work_dir: str) -> DataFrame:
    """Run the trade stream from a saved state over the changes after it; a
    later call resumes.  Returns the records published so far, the last one
    of each trade.

    The state lies in buckets of trades, of which a micro-batch reads and writes
    those that it changes.  One that runs again after a failure finds its changes
    known and publishes the same records."""
    start = BucketStore(spark, saved)
    position = start.note
    if position is None:
        raise ValueError(f"no saved state in {saved}")
    state = BucketStore(spark, os.path.join(work_dir, "trades"))
    if not state.state["version"]:
        state.start_from(start)
    checkpoint, sink = folders(work_dir)
    write = batch_folder_writer(sink)

    def later(feed: str) -> DataFrame:
        # They lie together at the end of the log, so they are spread before they are parsed.
        return read(feed).where(F.col("offset") > position).repartition("offset")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            headers, legs = batch.where("header is not null").select("header.*"), batch.where("leg is not null").select("leg.*")
            changed = changed_trades(headers, legs).distinct()
            touched = state.buckets_of(changed, "trade_id")
            if touched:
                updates = merge_states(state, headers, legs, touched)
                state.publish(updates, note=position)
                new = [rows.join(changed, "trade_id", "left_semi") for rows in written_states(state, updates)]
                write(table_from_state(*new, keep_tombstones=True).select(*TRADE_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    changes = both_changes(decode_header_changes(later(HEADER_FEED), distinct=False), decode_leg_changes(later(LEG_FEED), distinct=False))
    run_available(changes, checkpoint, publish, output_mode="append")
    records = read_batches(spark, sink, schema=T.StructType([*TRADE_DOC.fields, T.StructField(BATCH_COLUMN, T.IntegerType())]))
    return latest_by_key(records, ["tradeId"], TRADE_COLUMNS, order=BATCH_COLUMN).select(*TRADE_COLUMNS)


def last_position(spark: SparkSession, data_dir: str, before_ms: int) -> int:
    """The highest offset among changes committed before a time (-1: none)."""
    feeds = read_feeds(spark, data_dir, [HEADER_FEED, LEG_FEED]).where("value is not null")
    # Only the time is parsed here; whoever applies the changes reads and checks them whole.
    times = feeds.select("offset", parse_wrapped(text("value"), COMMIT_TIME).alias("row"))
    # As a filter the condition would parse each value several times.
    early = F.when(unwrap_payload(F.col("row"))["__source_ts_ms"] < before_ms, F.col("offset"))
    position = times.agg(F.max(early)).first()[0]
    return -1 if position is None else position


def stream_trades_from_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None, split: str = SPLIT
) -> DataFrame:
    """Trades changed after ``split``, from a stream that starts with a state
    built by a batch job instead of a replay of the earlier log."""
    work_dir = work_dir or new_work_dir(spark, "trades-from-state")
    saved = os.path.join(work_dir, "state")
    if BucketStore(spark, saved).note is None:
        save_state(spark, lambda name: read_feed(spark, data_dir, name), saved, last_position(spark, data_dir, iso_to_epoch_ms(split)))
    return trades_from_state(spark, lambda name: stream_feed(spark, data_dir, name, max_files_per_trigger), saved, work_dir)


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The entries in a trade stream's checkpoint, in the form of :func:`state_entries`."""
    held = spark.read.format("statestore").option("stateVarName", "entries").load(checkpoint).select("value.*")
    return held.select(F.inline(F.arrays_zip(*held.columns)))


def compare_states(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Trade by trade, whether two sets of entries hold the same latest header
    and the same live legs in the same order."""

    def per_trade(entries: DataFrame, name: str) -> DataFrame:
        live = F.when(~F.col("is_header") & ~F.col("op").eqNullSafe("d"), F.struct(F.array_min("since").alias("place"), "leg_id", "payload"))
        header = F.max(F.when(F.col("is_header"), F.struct("seq", "op", "payload")))
        legs = F.transform(F.array_sort(F.collect_list(live)), lambda leg: F.struct(leg["leg_id"], leg["payload"]))
        return entries.groupBy("trade_id").agg(F.struct(header.alias("header"), legs.alias("legs")).alias(name))

    both = per_trade(expected, "expected").join(per_trade(found, "found"), "trade_id", "full")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").when(
        F.col("expected").eqNullSafe(F.col("found")), "match").otherwise("different")
    return both.select("trade_id", F.col("expected.header.seq").alias("header_seq"), F.size("expected.legs").cast("long").alias("live_legs"), status.alias("status"))


def audit_stream_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the trade stream, then check the state it saved against what the
    change log gives for every trade."""
    work_dir = work_dir or new_work_dir(spark, "audited-trades")
    run_trade_fold(spark, trade_changes(lambda name: stream_feed(spark, data_dir, name, max_files_per_trigger)), work_dir)
    expected = state_entries(trade_changes(lambda name: read_feed(spark, data_dir, name)))
    return compare_states(expected, read_state(spark, folders(work_dir)[0]))
