"""Helpers to compare Spark results with the brute-force fold."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trade_rows(df: DataFrame, key=("tradeId",)) -> dict:
    """Trade documents keyed by ``key``; timestamps as epoch microseconds so
    the comparison does not depend on a time zone; tombstones as the string
    'tombstone'."""
    rows = df.withColumn("ts_micros", F.unix_micros("executionTimestamp")).collect()
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key) if len(key) > 1 else r[key[0]]
        if r["tradeLegs"] is None:
            out[k] = "tombstone"
            continue
        out[k] = (r.tradeId, r.startDate, r.endDate, r.ts_micros, r.tradeTypeId, [tuple(x) for x in r.tradeLegs])
    return out


def named_tables(paths: dict[str, str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for each parquet table."""
    con = duckdb.connect()
    for name, path in paths.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
