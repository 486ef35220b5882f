"""Loading typed changes of the trade feeds from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode_header_changes, decode_leg_changes, decode_markers
from tradeflow.sources.feeds import read_feed

HEADER_FEED = "header_feed"
LEG_FEED = "leg_feed"
TXN_FEED = "txn_feed"
ENVELOPE_FEED = "envelope_feed"
ALL_FEEDS = (HEADER_FEED, LEG_FEED, TXN_FEED, ENVELOPE_FEED)


def _before(df: DataFrame, before_ms: int | None, since_ms: int | None = None) -> DataFrame:
    if before_ms is not None:
        df = df.where(F.col("source_ts_ms") < F.lit(before_ms))
    if since_ms is not None:
        df = df.where(F.col("source_ts_ms") >= F.lit(since_ms))
    return df


def header_changes(
    spark: SparkSession,
    data_dir: str,
    distinct: bool = False,
    before_ms: int | None = None,
    since_ms: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Typed header changes, optionally only those committed in
    ``[since_ms, before_ms)`` (``__source_ts_ms``)."""
    changes = decode_header_changes(read_feed(spark, data_dir, HEADER_FEED), distinct=distinct, strict=strict)
    return _before(changes, before_ms, since_ms)


def leg_changes(
    spark: SparkSession,
    data_dir: str,
    distinct: bool = False,
    before_ms: int | None = None,
    since_ms: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Typed leg changes, optionally only those committed in ``[since_ms, before_ms)``."""
    changes = decode_leg_changes(read_feed(spark, data_dir, LEG_FEED), distinct=distinct, strict=strict)
    return _before(changes, before_ms, since_ms)


def markers(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Typed transaction markers."""
    return decode_markers(read_feed(spark, data_dir, TXN_FEED), distinct=distinct)


# Reference SQL (DuckDB) for the typed changes, used to check the jobs.  The
# feeds are views named after their tables.  Each CTE keeps one row per log
# position with a non-null value, a {schema, payload} wrapper read as its
# payload.


def _flat_rows_sql(feed: str) -> str:
    return f"""SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset" AS seq,
        decode(key)::JSON AS k,
        CASE WHEN json_type(decode(value)::JSON, '$.payload') = 'OBJECT'
             THEN json_extract(decode(value)::JSON, '$.payload') ELSE decode(value)::JSON END AS r
      FROM {feed} WHERE value IS NOT NULL"""


HEADER_CHANGES_SQL = f"""header_changes AS (
  SELECT CAST(r->>'trade_id' AS BIGINT) AS trade_id,
         DATE '1970-01-01' + CAST(r->>'start_date' AS INTEGER) AS start_date,
         DATE '1970-01-01' + CAST(r->>'end_date' AS INTEGER) AS end_date,
         make_timestamp(CAST(r->>'execution_timestamp' AS BIGINT)) AS execution_timestamp,
         CAST(r->>'trade_type_id' AS INTEGER) AS trade_type_id,
         r->>'__op' AS op, CAST(r->>'__source_txId' AS BIGINT) AS tx_id, r->>'__source_table' AS source_table,
         CAST(r->>'__source_ts_ms' AS BIGINT) AS source_ts_ms, r->>'__deleted' AS deleted,
         CAST(k->>'trade_id' AS BIGINT) AS key_trade_id, seq, "partition", topic
  FROM ({_flat_rows_sql("header_feed")}))"""

LEG_CHANGES_SQL = f"""leg_changes AS (
  SELECT CAST(r->>'trade_leg_id' AS BIGINT) AS trade_leg_id, CAST(r->>'trade_id' AS BIGINT) AS trade_id,
         CAST(r->>'payer_id' AS BIGINT) AS payer_id, CAST(r->>'receiver_id' AS BIGINT) AS receiver_id,
         CAST(r->>'commodity_id' AS INTEGER) AS commodity_id, CAST(r->>'location_id' AS INTEGER) AS location_id,
         CAST(r->>'price' AS DECIMAL(10,2)) AS price, CAST(r->>'price_currency_id' AS INTEGER) AS price_currency_id,
         CAST(r->>'quantity' AS DECIMAL(10,2)) AS quantity, CAST(r->>'quantity_uom_id' AS INTEGER) AS quantity_uom_id,
         r->>'__op' AS op, CAST(r->>'__source_txId' AS BIGINT) AS tx_id, r->>'__source_table' AS source_table,
         CAST(r->>'__source_ts_ms' AS BIGINT) AS source_ts_ms, r->>'__deleted' AS deleted,
         CAST(k->>'trade_leg_id' AS BIGINT) AS key_trade_leg_id, seq, "partition", topic
  FROM ({_flat_rows_sql("leg_feed")}))"""

MARKERS_SQL = """markers AS (
  SELECT DISTINCT ON ("partition", "offset") v->>'status' AS status, v->>'id' AS id,
         CAST(split_part(v->>'id', ':', 1) AS BIGINT) AS tx_id, CAST(v->>'event_count' AS INTEGER) AS event_count,
         CAST(json_extract(v, '$.data_collections') AS STRUCT(data_collection VARCHAR, event_count INTEGER)[])
           AS data_collections,
         CAST(v->>'ts_ms' AS BIGINT) AS ts_ms, "offset" AS seq
  FROM (SELECT *, decode(value)::JSON AS v FROM txn_feed WHERE value IS NOT NULL))"""
