"""Decoding of change feeds and transaction markers into typed tables.

Every decoded change row carries its log position: ``topic``, ``partition``
and ``seq`` (the offset).  A higher ``seq`` is a later change, also across the
header and leg feeds, so ``seq`` orders every fold in this package.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.json import json_object, parse_wrapped, text, unknown_fields, unwrap_payload, unwrapped_object
from tradeflow.functions.time import epoch_day_to_date, epoch_micros_to_timestamp
from tradeflow.schemas import (
    HEADER_COLUMNS,
    HEADER_KEY_SCHEMA,
    HEADER_VALUE_SCHEMA,
    LEG_COLUMNS,
    LEG_KEY_SCHEMA,
    LEG_VALUE_SCHEMA,
    MARKER_VALUE_SCHEMA,
    METADATA_NAMES,
)

POSITION = ["topic", "partition", "seq"]


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per log position (topic, partition, seq): repeated deliveries
    are copies, so any one of them stands for all."""
    return df.dropDuplicates(POSITION)


def _parsed(feed: DataFrame, value_schema: T.StructType, key_schema: T.StructType) -> DataFrame:
    """Adds ``__row`` (the flat row, wrapper unwrapped) and ``__key``.  Each
    JSON text is parsed once, in a projection of its own, and later
    projections only read fields of the parsed structs."""
    parsed = feed.select(
        "*",
        parse_wrapped(json_object(text("value")), value_schema).alias("__wrapped"),
        F.from_json(text("key"), key_schema, {"mode": "FAILFAST"}).alias("__key"),
    )
    return parsed.withColumn("__row", unwrap_payload(F.col("__wrapped"))).drop("__wrapped")


def _metadata(row) -> list:
    return [
        row["__op"].alias("op"),
        row["__source_txId"].alias("tx_id"),
        row["__source_table"].alias("source_table"),
        row["__source_ts_ms"].alias("source_ts_ms"),
        row["__deleted"].alias("deleted"),
    ]


def _strict_guard(feed: DataFrame, known: Sequence[str], what: str) -> DataFrame:
    """Fail the job on a value field outside ``known`` (schema drift)."""
    extra = unknown_fields(unwrapped_object(text("value")), known)
    return feed.withColumn(
        "value",
        F.when(
            F.size(extra) > 0,
            F.raise_error(F.concat(F.lit(f"unknown field in {what} value: "), F.array_join(extra, ","))),
        ).otherwise(F.col("value")),
    )


def decode_header_changes(
    feed: DataFrame, distinct: bool = True, strict: bool = False, timestamp_unit: str = "micros"
) -> DataFrame:
    """Typed header changes from a header feed.

    Null values are dropped, a wrapper is read as its payload, unknown fields
    are ignored (or fail the job when ``strict``), a malformed value fails it.
    With ``distinct=False`` repeated deliveries are kept; callers whose next
    step groups by a key that copies share use that to skip a shuffle.
    """
    feed = feed.where(F.col("value").isNotNull())
    if strict:
        feed = _strict_guard(feed, HEADER_COLUMNS + METADATA_NAMES, "header")
    feed = _parsed(feed, HEADER_VALUE_SCHEMA, HEADER_KEY_SCHEMA)
    row, key = F.col("__row"), F.col("__key")
    out = feed.select(
        row["trade_id"].alias("trade_id"),
        epoch_day_to_date(row["start_date"]).alias("start_date"),
        epoch_day_to_date(row["end_date"]).alias("end_date"),
        epoch_micros_to_timestamp(row["execution_timestamp"], timestamp_unit).alias("execution_timestamp"),
        row["trade_type_id"].alias("trade_type_id"),
        *_metadata(row),
        key["trade_id"].alias("key_trade_id"),
        F.col("offset").alias("seq"),
        "partition",
        "topic",
    )
    return distinct_positions(out) if distinct else out


def decode_leg_changes(feed: DataFrame, distinct: bool = True, strict: bool = False) -> DataFrame:
    """Typed leg changes from a leg feed; decimals exact, nullable ids kept null."""
    feed = feed.where(F.col("value").isNotNull())
    if strict:
        feed = _strict_guard(feed, LEG_COLUMNS + METADATA_NAMES, "leg")
    feed = _parsed(feed, LEG_VALUE_SCHEMA, LEG_KEY_SCHEMA)
    row, key = F.col("__row"), F.col("__key")
    out = feed.select(
        *[row[c].alias(c) for c in LEG_COLUMNS],
        *_metadata(row),
        key["trade_leg_id"].alias("key_trade_leg_id"),
        F.col("offset").alias("seq"),
        "partition",
        "topic",
    )
    return distinct_positions(out) if distinct else out


def marker_tx_id(id_col) -> F.Column:
    """Transaction id of a marker id ``"<txId>:<lsn>"`` (all of it without ':')."""
    return F.substring_index(id_col, ":", 1).cast(T.LongType())


def decode_markers(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed transaction markers (BEGIN and END), per-table counts included."""
    row = F.from_json(text("value"), MARKER_VALUE_SCHEMA, {"mode": "FAILFAST"})
    out = feed.where(F.col("value").isNotNull()).select(
        row["status"].alias("status"),
        row["id"].alias("id"),
        marker_tx_id(row["id"]).alias("tx_id"),
        row["event_count"].alias("event_count"),
        row["data_collections"].alias("data_collections"),
        row["ts_ms"].alias("ts_ms"),
        F.col("offset").alias("seq"),
        "partition",
        "topic",
    )
    return distinct_positions(out) if distinct else out
