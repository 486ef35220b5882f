"""Encoding of typed rows back into the feed's schemaless JSON form:
decimals as strings, dates as epoch days, timestamps as epoch microseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def wire_value(col: Column, dtype: T.DataType) -> Column:
    """A typed column in its feed encoding."""
    if isinstance(dtype, T.DecimalType):
        return col.cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(col.cast("timestamp"))
    return col


def encode_rows(df: DataFrame, columns: Sequence[str], extra: Sequence[Column] = ()) -> Column:
    """JSON object of ``columns`` of ``df`` (feed encoding) plus ``extra``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [wire_value(F.col(c), types[c]).alias(c) for c in columns]
    return F.to_json(F.struct(*fields, *extra), JSON_WITH_NULLS)


def encode_key(key: str) -> Column:
    """JSON key ``{"<key>": N}``."""
    return F.to_json(F.struct(F.col(key).alias(key)))


def snapshot_records(
    rows: DataFrame, key: str, table: str, topic: str, snapshot_ms: int
) -> DataFrame:
    """Snapshot change records (op ``r``) of the rows already in a table, one
    per distinct row, as the capture emits them when it first starts."""
    distinct = rows.distinct()
    meta = [
        F.lit("r").alias("__op"),
        F.lit(None).cast("bigint").alias("__source_txId"),
        F.lit(table).alias("__source_table"),
        F.lit(snapshot_ms).cast("bigint").alias("__source_ts_ms"),
        F.lit("false").alias("__deleted"),
    ]
    return distinct.select(
        F.lit(topic).alias("topic"),
        encode_key(key).alias("key"),
        encode_rows(distinct, distinct.columns, meta).alias("value"),
    )
