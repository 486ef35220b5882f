"""Current trade legs with all their names, kept right as raw changes arrive.

A store in hash buckets holds the latest change of every leg, trade header and
lookup row, and the legs that each trade ever had.  A micro-batch is merged into
it; then every leg that its changes concern is emitted again with its names, or
withdrawn.  Legs are found by their own change, by a change of their trade and by
a change of a name they refer to, however old they are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.json import text
from tradeflow.functions.time import epoch_day_to_date
from tradeflow.operators.envelopes import parse_envelopes, quarantined
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import ENVELOPE_FEED
from tradeflow.schemas import HEADER_WIRE_FIELDS, LEG_WIRE_FIELDS
from tradeflow.session import new_work_dir, stored
from tradeflow.sources.buckets import BucketStore
from tradeflow.sources.feeds import Reader, read_table, stream_feed
from tradeflow.streaming.runner import BATCH_COLUMN, batch_folder_writer, folders, read_batches, run_available

# Captured lookup table: its exported table, key column and text for reports.
LOOKUPS = {
    "trade_type": ("trade_type", "trade_type_id", "name"),
    "legal_entity": ("legal_entity", "legal_entity_id", "name"),
    "commodity": ("commodity", "commodity_id", "name"),
    "location": ("delivery_location", "location_id", "name"),
    "currency": ("currency", "currency_id", "abbr"),
    "uom": ("uom", "uom_id", "abbr"),
}
# Reported name: the lookup table and the leg's reference to it.
LEG_NAMES = {
    "payer": ("legal_entity", "payer_id"), "receiver": ("legal_entity", "receiver_id"),
    "commodity": ("commodity", "commodity_id"), "location": ("location", "location_id"),
    "currency": ("currency", "price_currency_id"), "unit": ("uom", "quantity_uom_id"),
}
NAMED_LEG = ("trade_id bigint, trade_leg_id bigint, trade_type string, start_date date, end_date date, payer string, receiver string, "
             "commodity string, location string, price decimal(10,2), currency string, quantity decimal(10,2), unit string")
COLUMNS = [c.split()[0] for c in NAMED_LEG.split(", ")]

STATE = [T.StructField("seq", T.LongType()), T.StructField("present", T.BooleanType())]
LEGS, HEADERS, NAMES, MEMBERS = "legs", "headers", "names", "members"
SCHEMAS = {
    LEGS: T.StructType([*LEG_WIRE_FIELDS, *STATE]),
    HEADERS: T.StructType([*HEADER_WIRE_FIELDS, *STATE]),
    NAMES: "lookup string, id long, name string, seq long, present boolean",
    MEMBERS: "place long, trade_id long, trade_leg_id long",
}
KEYS = {LEGS: ["trade_leg_id"], HEADERS: ["trade_id"], NAMES: ["id", "lookup"], MEMBERS: ["place", "trade_id", "trade_leg_id"]}
SLICES = 16  # a trade's legs are spread over this many places, since one trade may hold a large part of all


def member_place(slice_number: Column) -> Column:
    return F.xxhash64("trade_id", slice_number.cast("int"))


def captured_rows(envelopes: DataFrame) -> dict[str, DataFrame]:
    """What parsed envelopes say about each dataset of the store."""
    record_id = F.get(F.map_values(F.from_json(text("key"), "map<string,bigint>")), F.lit(0))
    present = ~F.col("env.op").eqNullSafe("d") & F.col("env.after").isNotNull()
    rows = envelopes.where("valid and env.source.schema = 'public'").select(
        F.col("env.source.table").alias("lookup"), record_id.alias("id"), F.when(present, F.col("env.after")).alias("after"),
        F.col("offset").alias("seq"), present.alias("present")).where("id is not null")

    def trade_table(table: str, fields: list[T.StructField]) -> DataFrame:
        key, *others = [f.name for f in fields]
        parsed = rows.where(F.col("lookup") == table).withColumn("row", F.from_json("after", T.StructType(fields)))
        return parsed.select(F.col("id").alias(key), *[f"row.{c}" for c in others], "seq", "present")

    legs = trade_table("trade_leg", LEG_WIRE_FIELDS)
    label = F.coalesce(*[F.when(F.col("lookup") == table, F.get_json_object("after", f"$.{name}")) for table, (_, _, name) in LOOKUPS.items()])
    return {
        LEGS: legs,
        HEADERS: trade_table("trade_header", HEADER_WIRE_FIELDS),
        NAMES: rows.where(F.col("lookup").isin(*LOOKUPS)).select("lookup", "id", label.alias("name"), "seq", "present"),
        MEMBERS: legs.where("trade_id is not null").select(member_place(F.pmod("trade_leg_id", F.lit(SLICES))).alias("place"), "trade_id", "trade_leg_id"),
    }


def buckets_of(store: BucketStore, rows: DataFrame, key: str) -> list[int]:
    """The buckets that hold the keys of ``rows``: no more than the store has."""
    return [r[0] for r in rows.where(F.col(key).isNotNull()).select(store.bucket_of(key)).distinct().collect()]


def merge_rows(store: BucketStore, rows: dict[str, DataFrame], note: int) -> None:
    """Bring the store up to date with rows of any age; known ones alter nothing."""
    updates = {}
    for dataset, new in rows.items():
        keys = KEYS[dataset]
        touched = buckets_of(store, new, keys[0])
        if touched:
            known = store.read(dataset, SCHEMAS[dataset], touched).unionByName(new)
            latest = known.distinct() if dataset == MEMBERS else latest_by_key(known, keys, known.columns)
            updates[dataset] = store.replace(dataset, latest, keys[0], touched)
    if updates:
        store.publish(updates, note)


def concerned_legs(store: BucketStore, rows: dict[str, DataFrame]) -> DataFrame:
    """Ids of the legs whose named row may differ after ``rows`` were merged.
    Only a changed name takes a scan of all legs, of their references alone."""
    legs, trades = rows[LEGS].select("trade_leg_id"), rows[HEADERS].select("trade_id")
    renamed = rows[NAMES].select("lookup", "id").distinct()
    if renamed.take(1):
        references = F.array(*[F.struct(F.lit(table).alias("lookup"), F.col(column).cast("long").alias("id")) for table, column in LEG_NAMES.values()])
        referring = store.read(LEGS, SCHEMAS[LEGS]).select("trade_leg_id", F.explode(references).alias("r")).select("trade_leg_id", "r.lookup", "r.id")
        legs = legs.union(referring.join(renamed, ["lookup", "id"], "left_semi").select("trade_leg_id"))
        typed = store.read(HEADERS, SCHEMAS[HEADERS]).select("trade_id", F.lit("trade_type").alias("lookup"), F.col("trade_type_id").cast("long").alias("id"))
        trades = trades.union(typed.join(renamed, ["lookup", "id"], "left_semi").select("trade_id"))
    places = trades.distinct().select("trade_id", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    places = places.select(member_place(F.col("slice")).alias("place"), "trade_id")
    members = store.read(MEMBERS, SCHEMAS[MEMBERS], buckets_of(store, places, "place"))
    return legs.union(members.join(places, ["place", "trade_id"], "left_semi").select("trade_leg_id")).distinct()


def current_names(store: BucketStore, data_dir: str) -> DataFrame:
    """``lookup, id, name``: the exported lookup rows under their later changes."""
    changed = store.read(NAMES, SCHEMAS[NAMES])
    exported = [read_table(store.spark, data_dir, table).select(F.lit(lookup).alias("lookup"), F.col(key).cast("long").alias("id"), F.col(name).alias("name"))
                for lookup, (table, key, name) in LOOKUPS.items()]
    unchanged = reduce(DataFrame.union, exported).join(changed, ["lookup", "id"], "left_anti")
    return unchanged.union(changed.where("present").select("lookup", "id", "name"))


def named_legs(store: BucketStore, ids: DataFrame, names: DataFrame) -> DataFrame:
    """The legs ``ids`` as they are now, with ``present`` false for a leg that is
    gone or whose trade has no header."""
    legs = store.read(LEGS, SCHEMAS[LEGS], buckets_of(store, ids, "trade_leg_id")).join(ids, "trade_leg_id", "left_semi")
    headers = store.read(HEADERS, SCHEMAS[HEADERS], buckets_of(store, legs, "trade_id")).where("present").select(
        "trade_id", "trade_type_id", *[epoch_day_to_date(F.col(c)).alias(c) for c in ("start_date", "end_date")], F.lit(True).alias("has_header"))
    out = legs.join(headers, "trade_id", "left").withColumn("present", F.col("present") & F.col("has_header").isNotNull())
    for label, (lookup, column) in {**LEG_NAMES, "trade_type": ("trade_type", "trade_type_id")}.items():
        out = out.join(names.where(F.col("lookup") == lookup).select(F.col("id").alias(column), F.col("name").alias(label)), column, "left")
    return out.select(*COLUMNS, "present")


def name_trades(spark: SparkSession, read: Reader, data_dir: str, work_dir: str, buckets: int = 16) -> None:
    """Take in the envelopes that have arrived, then stop; a later call resumes.

    Emitted legs go to the sink folder of ``work_dir``, the last one of a leg
    being in force, and malformed values with their position to ``quarantine``.
    A micro-batch that runs again after a failure emits the same legs again.
    ``data_dir`` holds the lookup tables as they were before the first envelope.
    """
    store = BucketStore(spark, os.path.join(work_dir, "store"), buckets)
    checkpoint, sink = folders(work_dir)
    write_legs, write_malformed = batch_folder_writer(sink), batch_folder_writer(os.path.join(work_dir, "quarantine"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_malformed(quarantined(batch).distinct(), batch_id)
            rows = captured_rows(batch)
            merge_rows(store, rows, batch_id)
            # Written tables have a known size, by which Spark chooses its joins.
            with stored(concerned_legs(store, rows), "concerned-legs") as ids, stored(current_names(store, data_dir), "names") as names:
                write_legs(named_legs(store, ids, names), batch_id)
        finally:
            batch.unpersist()

    run_available(parse_envelopes(read(ENVELOPE_FEED)), checkpoint, process, output_mode="append")


def read_named_trades(spark: SparkSession, work_dir: str) -> DataFrame:
    """The legs in force after the last micro-batch."""
    emitted = read_batches(spark, folders(work_dir)[1], schema=f"{NAMED_LEG}, present boolean, {BATCH_COLUMN} int")
    return latest_by_key(emitted, ["trade_leg_id"], [*COLUMNS, "present"], order=BATCH_COLUMN).where("present").select(*COLUMNS)


def stream_named_trades(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Named legs of all trades after every envelope that has arrived."""
    work_dir = work_dir or new_work_dir(spark, "named-trades")
    name_trades(spark, lambda name: stream_feed(spark, data_dir, name, max_files_per_trigger), data_dir, work_dir)
    return read_named_trades(spark, work_dir)


def _names_sql(lookup: str, table: str, key: str, name: str) -> str:
    return f"""{lookup}_names AS (
  SELECT id, row->>'{name}' AS name FROM latest WHERE tbl = '{lookup}' AND row IS NOT NULL
  UNION ALL SELECT {key}, {name} FROM {table} WHERE {key} NOT IN (SELECT id FROM latest WHERE tbl = '{lookup}'))"""


# Reference SQL (DuckDB) stating what the job above returns.
NAMED_TRADES_SQL = f"""WITH ok AS (
  SELECT decode(key)::JSON AS k, decode(value)::JSON AS j, "offset" AS seq FROM envelope_feed
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'),
changes AS (SELECT j->'source'->>'table' AS tbl, CAST(k->>(json_keys(k)[1]) AS BIGINT) AS id, seq,
                   CASE WHEN (j->>'op') IS DISTINCT FROM 'd' AND json_type(j->'after') = 'OBJECT' THEN j->'after' END AS row
            FROM ok WHERE (j->'source'->>'schema') = 'public'),
latest AS (SELECT DISTINCT ON (tbl, id) * FROM changes ORDER BY tbl, id, seq DESC),
{", ".join(_names_sql(lookup, *source) for lookup, source in LOOKUPS.items())}
SELECT h.id AS trade_id, l.id AS trade_leg_id, trade_type_names.name AS trade_type,
       DATE '1970-01-01' + CAST(h.row->>'start_date' AS INTEGER) AS start_date,
       DATE '1970-01-01' + CAST(h.row->>'end_date' AS INTEGER) AS end_date,
       payer.name AS payer, receiver.name AS receiver, commodity.name AS commodity, location.name AS location,
       CAST(l.row->>'price' AS DECIMAL(10,2)) AS price, currency.name AS currency,
       CAST(l.row->>'quantity' AS DECIMAL(10,2)) AS quantity, unit.name AS unit
FROM latest l JOIN latest h ON l.tbl = 'trade_leg' AND h.tbl = 'trade_header' AND h.id = CAST(l.row->>'trade_id' AS BIGINT)
     AND l.row IS NOT NULL AND h.row IS NOT NULL
LEFT JOIN trade_type_names ON trade_type_names.id = CAST(h.row->>'trade_type_id' AS BIGINT)
""" + "\n".join(f"LEFT JOIN {lookup}_names {label} ON {label}.id = CAST(l.row->>'{column}' AS BIGINT)" for label, (lookup, column) in LEG_NAMES.items())
