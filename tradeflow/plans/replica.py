"""A queryable replica of all captured tables, rebuilt from raw envelopes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json import text
from tradeflow.operators import envelopes as env
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import ENVELOPE_FEED
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import read_feed

REPLICA_COLUMNS = "table_name string, key string, row string, seq bigint, committed_ms bigint"


def current_rows(envelopes: DataFrame) -> DataFrame:
    """Current row of every key of every table, from parsed envelopes: the new
    row of its latest change, unless that is a delete.  Repeated deliveries
    are copies and need no removal; an envelope that names no table is left out."""
    changes = envelopes.where("valid and env.source.table is not null").select(
        env.collection_name().alias("table_name"), text("key").alias("key"), F.col("env.op").alias("op"),
        F.col("env.after").alias("row"), F.col("offset").alias("seq"), F.col("env.source.ts_ms").alias("committed_ms"),
    )
    latest = latest_by_key(changes, ["table_name", "key"], ["op", "row", "seq", "committed_ms"])
    return latest.where(~F.col("op").eqNullSafe("d")).drop("op")


def replicate_captured_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write one table per captured table below ``<work_dir>/tables`` and the
    malformed values, with their positions, to ``<work_dir>/quarantine``;
    returns the rows of all tables."""
    work_dir = work_dir or new_work_dir(spark, "replica")
    tables = os.path.join(work_dir, "tables")
    envelopes = env.parse_envelopes(read_feed(spark, data_dir, ENVELOPE_FEED))
    # Rebalancing gives a small table one file and spreads a large one.
    current_rows(envelopes).hint("rebalance", "table_name").write.partitionBy("table_name").parquet(tables)
    malformed = env.quarantined(envelopes).dropDuplicates(["topic", "partition", "offset"])
    malformed.write.parquet(os.path.join(work_dir, "quarantine"))
    return spark.read.schema(REPLICA_COLUMNS).parquet(tables).select("table_name", "key", "row", "seq", "committed_ms")


# Reference SQL (DuckDB); compare ``key`` and ``row`` as parsed JSON.
REPLICATE_CAPTURED_TABLES_SQL = """WITH ok AS (
  SELECT decode(key) AS key, "offset" AS seq, decode(value)::JSON AS j FROM envelope_feed
  WHERE value IS NOT NULL AND json_valid(decode(value))),
latest AS (
  SELECT DISTINCT ON (table_name, key) *, (j->'source'->>'schema') || '.' || (j->'source'->>'table') AS table_name
  FROM ok ORDER BY table_name, key, seq DESC)
SELECT table_name, key, CAST(j->'after' AS VARCHAR) AS row, seq, CAST(j->'source'->>'ts_ms' AS BIGINT) AS committed_ms
FROM latest WHERE j->>'op' IS DISTINCT FROM 'd'"""
