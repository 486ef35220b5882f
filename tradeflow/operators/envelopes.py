"""Raw change envelopes ``{before, after, source, op, ts_ms}``: flattening to
change rows, routing to per-table topics, and transaction summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.json import is_json_object, text
from tradeflow.schemas import ENVELOPE_SOURCE

# before/after are kept as JSON text, so any table's row passes through as is.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("source", ENVELOPE_SOURCE),
        T.StructField("op", T.StringType()),
    ]
)


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Adds ``env`` (the parsed envelope) and ``valid`` (the value is one whole
    JSON object, whatever the types of its fields).  Null values (tombstones) are dropped."""
    env = F.from_json(text("value"), ENVELOPE_SCHEMA)
    return (
        feed.where(F.col("value").isNotNull())
        .withColumn("env", env)
        .withColumn("valid", is_json_object(text("value")))
    )


def collection_name(env: str = "env") -> Column:
    """``schema.table`` of an envelope's source."""
    return F.concat_ws(".", F.col(f"{env}.source.schema"), F.col(f"{env}.source.table"))


def parse_include(include: str | Sequence[str]) -> list[str]:
    """Table list ``'schema.table, schema.table'``, names trimmed of blanks."""
    items = include.split(",") if isinstance(include, str) else list(include)
    return [i.strip() for i in items if i.strip()]


def flat_row(env: str = "env") -> Column:
    """JSON object of the new row (the old row for a delete) plus capture
    metadata ``__op, __source_txId, __source_table, __source_ts_ms, __deleted``."""
    is_delete = F.col(f"{env}.op") == "d"
    obj = F.trim(F.coalesce(F.when(is_delete, F.col(f"{env}.before")).otherwise(F.col(f"{env}.after")), F.lit("{}")))
    meta = F.to_json(
        F.struct(
            F.col(f"{env}.op").alias("__op"),
            F.col(f"{env}.source.txId").alias("__source_txId"),
            F.col(f"{env}.source.table").alias("__source_table"),
            F.col(f"{env}.source.ts_ms").alias("__source_ts_ms"),
            F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
        ),
        {"ignoreNullFields": "false"},
    )
    body = F.expr("substring(__obj, 1, length(__obj) - 1)")
    empty = F.col("__obj").rlike(r"^\{\s*\}$")
    return (
        F.when(empty, F.col("__meta"))
        .otherwise(F.concat(body, F.lit(","), F.expr("substring(__meta, 2)")))
        .alias("row"),
        obj,
        meta,
    )


def unwrap(envelopes: DataFrame, include: str | Sequence[str]) -> DataFrame:
    """Flat change records of the included tables from parsed, distinct,
    valid envelopes: ``source_table, seq, key, row``."""
    row, obj, meta = flat_row()
    kept = envelopes.where(F.col("valid") & collection_name().isin(*parse_include(include)))
    return kept.select(
        F.col("env.source.table").alias("source_table"),
        F.col("offset").alias("seq"),
        text("key").alias("key"),
        obj.alias("__obj"),
        meta.alias("__meta"),
    ).select("source_table", "seq", "key", row)


def quarantined(envelopes: DataFrame) -> DataFrame:
    """Non-null values that are not valid JSON objects, with their position."""
    return envelopes.where(~F.col("valid")).select("topic", "partition", "offset", text("value").alias("value"))


def route(envelopes: DataFrame, prefix: str = "etrm", partitions: int = 3) -> DataFrame:
    """One topic per table, ``prefix.schema.table``; the partition depends on
    the key bytes alone, so a key keeps one partition and its order."""
    return envelopes.where(F.col("valid")).select(
        F.concat_ws(".", F.lit(prefix), F.col("env.source.schema"), F.col("env.source.table")).alias("topic"),
        F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int").alias("partition"),
        "key",
        "value",
        "offset",
    )


def envelope_transaction_summaries(envelopes: DataFrame) -> DataFrame:
    """Per source transaction (snapshot envelopes excluded): event total and
    per-table counts sorted by name.  ``envelopes`` must be distinct."""
    from tradeflow.operators.transactions import transaction_summaries

    changes = envelopes.where(F.col("valid") & (F.col("env.op") != "r")).select(
        F.col("env.source.txId").alias("tx_id"), F.col("env").alias("env")
    )
    return transaction_summaries(changes, collection_name())
