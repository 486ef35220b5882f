"""Envelope jobs: flattening, routing, transaction summaries, and encoding
rows into the feed form (snapshots and re-encoded changes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import envelopes as env
from tradeflow.operators.encode import encode_key, encode_rows, snapshot_records
from tradeflow.plans.changes import ENVELOPE_FEED, LEG_CHANGES_SQL, leg_changes
from tradeflow.schemas import HEADER_TOPIC, LEG_COLUMNS, LEG_TOPIC
from tradeflow.sources.feeds import read_feed, read_table

INCLUDE = "public.trade_header, public.trade_leg"
SNAPSHOT_MS = 1767225600000


def parsed_envelopes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    feed = read_feed(spark, data_dir, ENVELOPE_FEED)
    if distinct:
        feed = feed.dropDuplicates(["topic", "partition", "offset"])
    return env.parse_envelopes(feed)


def unwrap_envelopes(spark: SparkSession, data_dir: str, include: str = INCLUDE) -> DataFrame:
    """Flat change records of the listed tables: new row (old row for a
    delete) plus capture metadata; malformed values are left to
    ``envelope_quarantine``."""
    return env.unwrap(parsed_envelopes(spark, data_dir), include)


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope values that are not valid JSON, with topic, partition, offset."""
    return env.quarantined(parsed_envelopes(spark, data_dir))


def envelope_transaction_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction summaries rebuilt from the envelopes of all captured tables."""
    return env.envelope_transaction_summaries(parsed_envelopes(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str, prefix: str = "etrm", partitions: int = 3) -> DataFrame:
    """Envelopes routed to ``prefix.schema.table`` topics, partitioned by key."""
    return env.route(parsed_envelopes(spark, data_dir, distinct=False), prefix, partitions)


def snapshot_changes(spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Snapshot change records of the rows in both exported trade tables."""
    h = snapshot_records(read_table(spark, data_dir, "trade_header_export"), "trade_id", "trade_header", HEADER_TOPIC, snapshot_ms)
    legs = snapshot_records(read_table(spark, data_dir, "trade_leg_export"), "trade_leg_id", "trade_leg", LEG_TOPIC, snapshot_ms)
    return h.unionByName(legs)


def encode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded leg changes encoded back into schemaless JSON keyed by primary
    key: the ten leg columns and five metadata fields, decimals as strings."""
    changes = leg_changes(spark, data_dir, distinct=True)
    meta = [
        F.col("op").alias("__op"),
        F.col("tx_id").alias("__source_txId"),
        F.col("source_table").alias("__source_table"),
        F.col("source_ts_ms").alias("__source_ts_ms"),
        F.col("deleted").alias("__deleted"),
    ]
    return changes.select("seq", encode_key("trade_leg_id").alias("key"), encode_rows(changes, LEG_COLUMNS, meta).alias("value"))


# Reference SQL (DuckDB) stating what the jobs above return.
ENVELOPE_TRANSACTION_MARKERS_SQL = """WITH e AS (
  SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v FROM envelope_feed
  WHERE value IS NOT NULL),
ok AS (SELECT v::JSON AS j FROM e WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'),
c AS (SELECT CAST(j->'source'->>'txId' AS BIGINT) AS tx_id,
             (j->'source'->>'schema') || '.' || (j->'source'->>'table') AS data_collection
      FROM ok WHERE j->>'op' <> 'r'),
t AS (SELECT tx_id, data_collection, count(*) AS event_count FROM c GROUP BY ALL)
SELECT tx_id, sum(event_count)::BIGINT AS event_count,
       list(struct_pack(data_collection := data_collection, event_count := event_count)
            ORDER BY data_collection) AS data_collections
FROM t GROUP BY tx_id"""

ENVELOPE_QUARANTINE_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       decode(value) AS value
FROM envelope_feed
WHERE value IS NOT NULL AND (NOT json_valid(decode(value)) OR json_type(decode(value)::JSON) <> 'OBJECT')"""

# The flattened rows as DuckDB states them; ``row`` is to be compared as
# parsed JSON, since the two engines format JSON text differently.
UNWRAP_ENVELOPES_SQL = """WITH e AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "offset" AS seq, decode(key) AS k, decode(value) AS v
  FROM envelope_feed WHERE value IS NOT NULL),
ok AS (SELECT seq, k, v::JSON AS j FROM e WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT')
SELECT j->'source'->>'table' AS source_table, seq, k AS key,
       json_merge_patch(CASE WHEN j->>'op' = 'd' THEN j->'before' ELSE j->'after' END,
         json_object('__op', j->>'op', '__source_txId', CAST(j->'source'->>'txId' AS BIGINT),
                     '__source_table', j->'source'->>'table', '__source_ts_ms', CAST(j->'source'->>'ts_ms' AS BIGINT),
                     '__deleted', CASE WHEN j->>'op' = 'd' THEN 'true' ELSE 'false' END))::VARCHAR AS row
FROM ok
WHERE (j->'source'->>'schema') || '.' || (j->'source'->>'table') IN ('public.trade_header', 'public.trade_leg')"""

# Snapshot records as DuckDB states them; compare key and value as parsed JSON.
SNAPSHOT_CHANGES_SQL = f"""SELECT 'etrm.public.trade_header' AS topic, json_object('trade_id', trade_id)::VARCHAR AS key,
       json_object('trade_id', trade_id, 'start_date', date_diff('day', DATE '1970-01-01', start_date),
                   'end_date', date_diff('day', DATE '1970-01-01', end_date),
                   'execution_timestamp', epoch_us(execution_timestamp), 'trade_type_id', trade_type_id,
                   '__op', 'r', '__source_txId', NULL, '__source_table', 'trade_header',
                   '__source_ts_ms', {SNAPSHOT_MS}, '__deleted', 'false')::VARCHAR AS value
FROM (SELECT DISTINCT * FROM trade_header_export)
UNION ALL
SELECT 'etrm.public.trade_leg', json_object('trade_leg_id', trade_leg_id)::VARCHAR,
       json_object('trade_leg_id', trade_leg_id, 'trade_id', trade_id, 'payer_id', payer_id,
                   'receiver_id', receiver_id, 'commodity_id', commodity_id, 'location_id', location_id,
                   'price', CAST(price AS VARCHAR), 'price_currency_id', price_currency_id,
                   'quantity', CAST(quantity AS VARCHAR), 'quantity_uom_id', quantity_uom_id,
                   '__op', 'r', '__source_txId', NULL, '__source_table', 'trade_leg',
                   '__source_ts_ms', {SNAPSHOT_MS}, '__deleted', 'false')::VARCHAR
FROM (SELECT DISTINCT * FROM trade_leg_export)"""

# Re-encoded leg changes as DuckDB states them; compare as parsed JSON.
ENCODE_CHANGES_SQL = f"""WITH {LEG_CHANGES_SQL}
SELECT seq, json_object('trade_leg_id', trade_leg_id)::VARCHAR AS key,
       json_object('trade_leg_id', trade_leg_id, 'trade_id', trade_id, 'payer_id', payer_id,
                   'receiver_id', receiver_id, 'commodity_id', commodity_id, 'location_id', location_id,
                   'price', CAST(price AS VARCHAR), 'price_currency_id', price_currency_id,
                   'quantity', CAST(quantity AS VARCHAR), 'quantity_uom_id', quantity_uom_id,
                   '__op', op, '__source_txId', tx_id, '__source_table', source_table,
                   '__source_ts_ms', source_ts_ms, '__deleted', deleted)::VARCHAR AS value
FROM leg_changes"""
