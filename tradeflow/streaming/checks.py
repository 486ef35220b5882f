"""Streaming validation, routing and flattening of raw records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import audit
from tradeflow.operators import envelopes as env
from tradeflow.schemas import HEADER_COLUMNS, LEG_COLUMNS, METADATA_NAMES
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import stream_feed
from tradeflow.streaming.runner import BATCH_COLUMN, batch_folder_writer, folders, has_output, read_batches, run_available

INCLUDE = "public.trade_header, public.trade_leg"


def stream_feed_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Header and leg records checked as they arrive.  Per position, a
    streaming aggregate keeps the row count and the reason bits, so a copy
    arriving in a later micro-batch still turns the position into
    ``repeated``.  The quarantine sink holds the flagged positions per batch;
    the result is its latest state, expanded into (position, reason) rows."""
    work_dir = work_dir or new_work_dir(spark, "feed-validation")
    checkpoint, sink = folders(work_dir)
    h = audit.validation_masks(stream_feed(spark, data_dir, "header_feed", max_files_per_trigger), "trade_id", HEADER_COLUMNS, METADATA_NAMES)
    legs = audit.validation_masks(stream_feed(spark, data_dir, "leg_feed", max_files_per_trigger), "trade_leg_id", LEG_COLUMNS, METADATA_NAMES)
    per_pos = audit.masks_per_position(h.unionByName(legs))
    flagged = per_pos.where("mask <> 0 or records > 1")
    run_available(flagged, checkpoint, batch_folder_writer(sink))
    rows = read_batches(spark, sink)
    latest = rows.groupBy("topic", "partition", "offset").agg(
        F.max_by(F.struct("records", "mask"), F.col(BATCH_COLUMN)).alias("r")
    ).select("topic", "partition", "offset", "r.records", "r.mask")
    return audit.reasons_of_positions(latest)


def stream_route_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
    prefix: str = "etrm", partitions: int = 3,
) -> DataFrame:
    """Envelopes routed into one folder per topic as they arrive (stateless)."""
    work_dir = work_dir or new_work_dir(spark, "route-changes")
    checkpoint, sink = folders(work_dir)
    routed = env.route(env.parse_envelopes(stream_feed(spark, data_dir, "envelope_feed", max_files_per_trigger)), prefix, partitions)
    run_available(routed, checkpoint, batch_folder_writer(sink, partition_by=["topic"]), output_mode="append")
    # A feed without any routable record leaves no file to take the columns from.
    return read_batches(spark, sink, schema=routed.schema).select("topic", "partition", "key", "value", "offset")


def stream_unwrap_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
    include: str = INCLUDE,
) -> DataFrame:
    """Envelopes of the listed tables flattened as they arrive, each table to
    its own feed folder; malformed values go to a quarantine folder.  A
    repeated position passes once (streaming deduplication)."""
    work_dir = work_dir or new_work_dir(spark, "unwrap-envelopes")
    checkpoint, sink = folders(work_dir)
    parsed = env.parse_envelopes(
        stream_feed(spark, data_dir, "envelope_feed", max_files_per_trigger).dropDuplicates(["topic", "partition", "offset"])
    )
    flat_sink, quarantine_sink = os.path.join(sink, "flat"), os.path.join(sink, "quarantine")
    write_flat = batch_folder_writer(flat_sink, partition_by=["source_table"])
    write_bad = batch_folder_writer(quarantine_sink)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_flat(env.unwrap(batch, include), batch_id)
        write_bad(env.quarantined(batch), batch_id)
        batch.unpersist()

    run_available(parsed, checkpoint, process, output_mode="append")
    if not has_output(spark, flat_sink):
        return spark.createDataFrame([], "source_table string, seq bigint, key string, row string")
    return read_batches(spark, flat_sink).select("source_table", "seq", "key", "row")
