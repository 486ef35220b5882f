"""Audit trail of amended fields, one row per field and change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.plans.changes import HEADER_CHANGES_SQL, LEG_CHANGES_SQL, header_changes, leg_changes
from tradeflow.schemas import HEADER_COLUMNS, LEG_COLUMNS

INSTANT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def value_text(value: Column, kind: T.DataType) -> Column:
    """A column value as text; instants in UTC whatever the session's zone."""
    if isinstance(kind, T.TimestampType):
        return F.when(value.isNotNull(), F.to_csv(F.struct(value), INSTANT))
    return value.cast("string")


def amended_fields(changes: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """Fields of ``columns`` that differ between a change and the previous one
    of the same ``key``, where neither is a delete.

    Repeated deliveries need no removal: sorted by offset, a copy follows its
    original and differs from it in nothing.
    """
    row = F.struct("op", *columns)
    previous = F.lag(row).over(Window.partitionBy(key).orderBy("seq"))
    pairs = changes.select(F.col(key).alias("record_id"), "seq", "trade_id", "tx_id", "source_ts_ms", row.alias("new"), previous.alias("old"))
    old, new = F.col("old"), F.col("new")
    amended = [
        F.when(~old[c].eqNullSafe(new[c]), F.struct(
            F.lit(c).alias("field"),
            value_text(old[c], changes.schema[c].dataType).alias("old_value"),
            value_text(new[c], changes.schema[c].dataType).alias("new_value"),
        ))
        for c in columns
    ]
    kept = pairs.where(old.isNotNull() & ~old["op"].eqNullSafe("d") & ~new["op"].eqNullSafe("d"))
    return kept.withColumn("a", F.explode(F.array_compact(F.array(*amended)))).select(
        F.lit(table).alias("source_table"), "record_id", "seq", "a.field", "trade_id", "a.old_value", "a.new_value",
        "tx_id", F.col("source_ts_ms").alias("committed_ms"),
    )


def trade_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amended field of trade headers and legs with its old and new
    value, transaction and commit time.  First changes, deletes and
    re-creations amend nothing."""
    headers = amended_fields(header_changes(spark, data_dir), "trade_header", "key_trade_id", HEADER_COLUMNS)
    legs = amended_fields(leg_changes(spark, data_dir), "trade_leg", "key_trade_leg_id", LEG_COLUMNS)
    return headers.unionByName(legs)


def _amended_sql(changes: str, table: str, key: str, columns: list[str]) -> str:
    def shown(c: str) -> str:
        return f"strftime({c}, '%Y-%m-%dT%H:%M:%S.%fZ')" if c == "execution_timestamp" else f"CAST({c} AS VARCHAR)"

    return " UNION ALL ".join(
        f"""SELECT '{table}' AS source_table, {key} AS record_id, seq, '{c}' AS field, trade_id, old_value, new_value,
       tx_id, source_ts_ms AS committed_ms
FROM (SELECT *, {shown(c)} AS new_value, lag({shown(c)}) OVER w AS old_value, lag(seq) OVER w AS old_seq, lag(op) OVER w AS old_op
      FROM {changes} WINDOW w AS (PARTITION BY {key} ORDER BY seq))
WHERE old_seq IS NOT NULL AND op IS DISTINCT FROM 'd' AND old_op IS DISTINCT FROM 'd' AND old_value IS DISTINCT FROM new_value"""
        for c in columns
    )


# Reference SQL (DuckDB) stating what the job above returns.
TRADE_AMENDMENTS_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL}
{_amended_sql("header_changes", "trade_header", "key_trade_id", HEADER_COLUMNS)}
UNION ALL
{_amended_sql("leg_changes", "trade_leg", "key_trade_leg_id", LEG_COLUMNS)}"""
