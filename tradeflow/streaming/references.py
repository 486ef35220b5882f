"""References of trade rows that point at nothing, as changes arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode_header_changes, decode_leg_changes
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import HEADER_CHANGES_SQL, HEADER_FEED, LEG_CHANGES_SQL, LEG_FEED
from tradeflow.session import new_work_dir
from tradeflow.sources.feeds import Reader, read_table, stream_feed
from tradeflow.streaming.runner import BATCH_COLUMN, batch_folder_writer, folders, read_batches, run_available
from tradeflow.streaming.trade_state import BROKEN, MissingParent

HEADER_LOOKUPS = {"trade_type_id": ("trade_type", "trade_type_id")}
LEG_LOOKUPS = {
    "payer_id": ("legal_entity", "legal_entity_id"), "receiver_id": ("legal_entity", "legal_entity_id"),
    "commodity_id": ("commodity", "commodity_id"), "location_id": ("delivery_location", "location_id"),
    "price_currency_id": ("currency", "currency_id"), "quantity_uom_id": ("uom", "uom_id"),
}
ROWS = "table_name string, record_id long, seq long, op string, missing array<struct<column_name:string,ref_value:bigint>>"


def missing_lookups(spark: SparkSession, changes: DataFrame, data_dir: str, table: str, key: str, lookups: dict[str, tuple[str, str]]) -> DataFrame:
    """Each change with its references to lookup rows that do not exist."""
    found = []
    for column, (lookup, lookup_key) in lookups.items():
        parents = read_table(spark, data_dir, lookup).select(F.col(lookup_key).alias(column), F.lit(True).alias(f"__{column}"))
        changes = changes.join(parents, column, "left")
        absent = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
        found.append(F.when(absent, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("long").alias("ref_value"))))
    return changes.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "seq", "op", F.array_compact(F.array(*found)).alias("missing"))


def watch_references(spark: SparkSession, read: Reader, data_dir: str, work_dir: str, wait_ms: int = 0) -> None:
    """Check the changes that have arrived, then stop; a later call resumes.

    ``rows`` takes every change with the lookup rows it lacks: the latest change
    of a record replaces what was reported of it.  ``parents`` takes the reports
    of legs without a live header, which come and go with the header.  A header
    has ``wait_ms`` to arrive before its legs are reported.
    """
    headers = decode_header_changes(read(HEADER_FEED), distinct=False)
    legs = decode_leg_changes(read(LEG_FEED), distinct=False)
    rows = missing_lookups(spark, headers, data_dir, "trade_header", "key_trade_id", HEADER_LOOKUPS).unionByName(
        missing_lookups(spark, legs, data_dir, "trade_leg", "key_trade_leg_id", LEG_LOOKUPS))
    checkpoint, sink = folders(os.path.join(work_dir, "rows"))
    run_available(rows, checkpoint, batch_folder_writer(sink), output_mode="append")
    children = legs.select("trade_id", "seq", F.lit(False).alias("is_header"), "op", F.col("key_trade_leg_id").alias("leg_id"))
    parents = headers.select(F.col("key_trade_id").alias("trade_id"), "seq", F.lit(True).alias("is_header"), "op", F.lit(None).cast("long").alias("leg_id"))
    changes = parents.unionByName(children).where("trade_id is not null").groupBy("trade_id")
    checkpoint, sink = folders(os.path.join(work_dir, "parents"))
    run_available(changes.transformWithState(MissingParent(wait_ms), BROKEN, "Update", "ProcessingTime"), checkpoint, batch_folder_writer(sink))


def open_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """The reports that hold now: one per current row and broken reference."""
    rows = read_batches(spark, folders(os.path.join(work_dir, "rows"))[1], schema=ROWS)
    current = latest_by_key(rows, ["table_name", "record_id"], ["seq", "op", "missing"]).where("op is distinct from 'd'")
    lookups = current.select("table_name", "record_id", F.explode("missing").alias("m"), "seq").select("table_name", "record_id", "m.column_name", "m.ref_value", "seq")
    reports = read_batches(spark, folders(os.path.join(work_dir, "parents"))[1], schema=f"{BROKEN}, {BATCH_COLUMN} int")
    last = latest_by_key(reports, ["record_id", "ref_value", "seq"], ["open"], order=BATCH_COLUMN).where("open")
    legs = current.where("table_name = 'trade_leg'").select("table_name", "record_id", "seq")
    return lookups.unionByName(last.join(legs, ["record_id", "seq"]).select("table_name", "record_id", F.lit("trade_id").alias("column_name"), "ref_value", "seq"))


def stream_broken_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open reports after all changes of both feeds."""
    work_dir = work_dir or new_work_dir(spark, "broken-references")
    watch_references(spark, lambda name: stream_feed(spark, data_dir, name, max_files_per_trigger), data_dir, work_dir)
    return open_reports(spark, work_dir)


def _broken_sql(table: str, column: str, parent: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, record_id, '{column}' AS column_name, CAST({column} AS BIGINT) AS ref_value, seq
FROM {table}s WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})"""


# Reference SQL (DuckDB) stating what the job above returns.
BROKEN_REFERENCES_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
trade_headers AS (SELECT * FROM (SELECT DISTINCT ON (key_trade_id) *, key_trade_id AS record_id FROM header_changes ORDER BY key_trade_id, seq DESC)
                  WHERE op IS DISTINCT FROM 'd'),
trade_legs AS (SELECT * FROM (SELECT DISTINCT ON (key_trade_leg_id) *, key_trade_leg_id AS record_id FROM leg_changes ORDER BY key_trade_leg_id, seq DESC)
               WHERE op IS DISTINCT FROM 'd')
""" + "\nUNION ALL\n".join(
    [_broken_sql("trade_leg", "trade_id", "trade_headers", "record_id")]
    + [_broken_sql("trade_header", c, *p) for c, p in HEADER_LOOKUPS.items()] + [_broken_sql("trade_leg", c, *p) for c, p in LEG_LOOKUPS.items()])
