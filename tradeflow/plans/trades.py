"""Trade document jobs: the current trades, their changelog, point-in-time
views and the per-key tables they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.json import bigint_key_bytes, to_document_json
from tradeflow.functions.time import iso_to_epoch_ms
from tradeflow.operators.assemble import (
    assemble_trades,
    current_trades_from_changes,
    latest_headers as latest_header_rows,
    trade_document,
    trade_leg_collections as leg_collections,
)
from tradeflow.operators.collections import fold_children
from tradeflow.operators.decode import distinct_positions
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import HEADER_CHANGES_SQL, LEG_CHANGES_SQL, header_changes, leg_changes
from tradeflow.schemas import LEG_COLUMNS, TRADE_COLUMNS
from tradeflow.session import reuse

AS_OF = "2025-07-01T00:00:00Z"
CHANGED_FROM = "2025-06-01T00:00:00Z"
CHANGED_TO = "2025-07-01T00:00:00Z"


def current_trades(spark: SparkSession, data_dir: str, before_ms: int | None = None) -> DataFrame:
    """Current nested document of every trade whose latest header change is
    not a delete and that has at least one leg change: header fields plus its
    live legs in collection order."""
    return current_trades_from_changes(
        header_changes(spark, data_dir, before_ms=before_ms),
        leg_changes(spark, data_dir, before_ms=before_ms),
    )


def trades_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The current trades as they stood at commit time ``as_of``: only changes
    committed before it (snapshot rows included) count, still ordered by offset."""
    return current_trades(spark, data_dir, before_ms=iso_to_epoch_ms(as_of))


def changed_trades_between(
    spark: SparkSession, data_dir: str, start: str = CHANGED_FROM, end: str = CHANGED_TO
) -> DataFrame:
    """Trades whose published row differs between commit times ``start`` and
    ``end`` (leg order included), with ``change`` insert, update or delete and
    the row at ``end`` (all null for a delete).

    Only trades with a change between the two times can differ, so only those
    are folded.
    """
    since, until = iso_to_epoch_ms(start), iso_to_epoch_ms(end)
    touched = header_changes(spark, data_dir, before_ms=until, since_ms=since).select(F.col("key_trade_id").alias("trade_id")).unionByName(
        leg_changes(spark, data_dir, before_ms=until, since_ms=since).select("trade_id")).distinct()
    touched = reuse(touched, "touched-trades")
    # Both states read the same changes: decode them once.
    h = reuse(header_changes(spark, data_dir, before_ms=until).join(touched.withColumnRenamed("trade_id", "key_trade_id"), "key_trade_id", "left_semi"))
    legs = reuse(leg_changes(spark, data_dir, before_ms=until).join(touched, "trade_id", "left_semi"))

    def state_before(ms: int) -> DataFrame:
        cut = F.col("source_ts_ms") < F.lit(ms)
        return current_trades_from_changes(h.where(cut), legs.where(cut))

    before = state_before(since)
    after = state_before(until)
    b = before.select("tradeId", trade_document().alias("b"))
    a = after.select("tradeId", trade_document().alias("a"))
    joined = b.join(a, "tradeId", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
    change = (
        F.when(F.col("b").isNull(), F.lit("insert"))
        .when(F.col("a").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return joined.select(
        "tradeId", change.alias("change"), *[F.col(f"a.{c}").alias(c) for c in TRADE_COLUMNS if c != "tradeId"]
    )


def trade_records(spark: SparkSession, data_dir: str, before_ms: int | None = None) -> DataFrame:
    """Final state of every trade with a header change and a leg change, a
    deleted header giving a tombstone (null document columns, ``deleted``)."""
    headers = latest_header_rows(header_changes(spark, data_dir, before_ms=before_ms))
    legs = leg_collections(leg_changes(spark, data_dir, before_ms=before_ms), zero_null_ids=True, name="tradeLegs")
    return assemble_trades(headers, legs, keep_tombstones=True)


def trade_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records of the trade topic: the trade id as 8 big-endian bytes and
    the JSON document, or a null value (tombstone) for a deleted header."""
    records = trade_records(spark, data_dir)
    value = F.when(~F.col("deleted"), to_document_json(trade_document()))
    return records.select(
        "tradeId", bigint_key_bytes(F.col("tradeId")).alias("key"), value.cast("string").alias("value")
    )


def current_trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trades flattened: one row per live leg with its 1-based
    position, and one row with nulls for a trade without live legs."""
    trades = current_trades(spark, data_dir)
    flat = trades.select("tradeId", F.posexplode_outer("tradeLegs").alias("p", "leg"))
    leg_fields = ["tradeLegId", "payerId", "receiverId", "commodityId", "locationId", "price",
                  "priceCurrencyId", "quantity", "quantityUomId"]
    return flat.select(
        "tradeId",
        (F.col("p") + 1).cast("int").alias("position"),
        *[F.col(f"leg.{c}").alias(c) for c in leg_fields],
    )


def latest_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest header row per trade id (message key), a delete staying a row."""
    rows = latest_header_rows(header_changes(spark, data_dir))
    return rows.select("trade_id", "start_date", "end_date", "execution_timestamp", "trade_type_id", "op",
                       "tx_id", "seq")


def latest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest leg row per leg id (message key), a delete staying a row; a moved
    leg appears once, under its latest trade id."""
    changes = leg_changes(spark, data_dir).withColumn("trade_leg_id", F.col("key_trade_leg_id"))
    return latest_by_key(changes, ["trade_leg_id"], LEG_COLUMNS + ["op", "seq"])


def trade_leg_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered live legs per trade id named in a leg change, with or without
    a header; decoded columns with nulls kept."""
    return leg_collections(leg_changes(spark, data_dir), zero_null_ids=False, name="legs")


def last_known_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg id, the trade of its latest non-delete change (0 if it only has
    deletes) and its latest decoded row, null when that change is a delete:
    a delete without a usable trade id still finds its parent."""
    changes = leg_changes(spark, data_dir)
    not_delete = ~F.col("op").eqNullSafe("d")
    leg = F.struct(*[F.col(c) for c in LEG_COLUMNS])
    agg = changes.groupBy(F.col("key_trade_leg_id").alias("trade_leg_id")).agg(
        F.max_by(F.col("trade_id"), F.when(not_delete, F.col("seq"))).alias("parent"),
        F.max_by(F.struct(F.col("op"), leg.alias("leg")), F.col("seq")).alias("latest"),
    )
    return agg.select(
        "trade_leg_id",
        F.coalesce(F.col("parent"), F.lit(0).cast("bigint")).alias("trade_id"),
        F.when(~F.col("latest.op").eqNullSafe("d"), F.col("latest.leg")).alias("leg"),
    )


def deleted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose current published value is a tombstone: the latest header
    change is a delete and some leg change names the trade.  ``live_legs``
    counts legs a re-created header would show again."""
    headers = latest_header_rows(header_changes(spark, data_dir)).where(F.col("op").eqNullSafe("d"))
    folded = fold_children(leg_changes(spark, data_dir), "trade_id", "trade_leg_id", LEG_COLUMNS)
    live = folded.groupBy("trade_id").agg(F.count_if(~F.col("latest.op").eqNullSafe("d")).alias("live_legs"))
    return headers.join(live, "trade_id").select(
        "trade_id", F.col("seq").alias("deleted_seq"), "live_legs"
    )


def waiting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades named by leg changes but by no header change: their legs wait
    and publish nothing."""
    header_ids = header_changes(spark, data_dir).select(F.col("key_trade_id").alias("trade_id")).distinct()
    waiting = reuse(leg_changes(spark, data_dir).join(header_ids, "trade_id", "left_anti"))
    counts = distinct_positions(waiting).groupBy("trade_id").agg(F.count("*").alias("leg_changes"))
    folded = fold_children(waiting, "trade_id", "trade_leg_id", LEG_COLUMNS)
    live = folded.groupBy("trade_id").agg(F.count_if(~F.col("latest.op").eqNullSafe("d")).alias("live_legs"))
    return counts.join(live, "trade_id").select("trade_id", "leg_changes", "live_legs")


def headers_without_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with header changes that no leg change names: nothing is
    published for them, not even a tombstone."""
    leg_trades = leg_changes(spark, data_dir).select(F.col("trade_id").alias("key_trade_id")).distinct()
    headers = distinct_positions(header_changes(spark, data_dir)).join(leg_trades, "key_trade_id", "left_anti")
    return headers.groupBy(F.col("key_trade_id").alias("trade_id")).agg(
        F.count("*").alias("header_changes"),
        F.max_by(F.col("op"), F.col("seq")).alias("latest_op"),
    )


def moved_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-delete leg change whose trade id differs from the one of the
    same leg's previous change: the moves that leave stale copies behind."""
    changes = distinct_positions(leg_changes(spark, data_dir))
    w = Window.partitionBy("key_trade_leg_id").orderBy("seq")
    prev = changes.select(
        F.col("key_trade_leg_id").alias("trade_leg_id"),
        F.lag("trade_id").over(w).alias("from_trade_id"),
        F.col("trade_id").alias("to_trade_id"),
        "seq",
        "op",
        F.lag("seq").over(w).alias("prev_seq"),
    )
    return prev.where(
        (~F.col("op").eqNullSafe("d")) & F.col("prev_seq").isNotNull() & ~F.col("from_trade_id").eqNullSafe(F.col("to_trade_id"))
    ).select("trade_leg_id", "from_trade_id", "to_trade_id", "seq")


def header_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct header change with its validity range in log order
    (``next_seq`` of the same trade, null for the current one); deletes kept."""
    changes = distinct_positions(header_changes(spark, data_dir))
    w = Window.partitionBy("key_trade_id").orderBy("seq")
    nxt = F.lead("seq").over(w)
    return changes.select(
        F.col("key_trade_id").alias("trade_id"), "seq", "op", "start_date", "end_date",
        "execution_timestamp", "trade_type_id", F.col("source_ts_ms").alias("committed_ms"),
        nxt.alias("next_seq"), nxt.isNull().alias("is_current"),
    )


def leg_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct leg change with its validity range in log order (next
    change of the same leg id, across trades); deletes kept."""
    changes = distinct_positions(leg_changes(spark, data_dir))
    w = Window.partitionBy("key_trade_leg_id").orderBy("seq")
    nxt = F.lead("seq").over(w)
    return changes.select(
        F.col("key_trade_leg_id").alias("trade_leg_id"), "seq", "op", "trade_id", "price", "quantity",
        F.col("source_ts_ms").alias("committed_ms"), nxt.alias("next_seq"), nxt.isNull().alias("is_current"),
    )


def decode_header_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header feed as a typed table, one row per distinct change."""
    return header_changes(spark, data_dir, distinct=True).select(
        "trade_id", "start_date", "end_date", "execution_timestamp", "trade_type_id", "op", "tx_id",
        "source_table", "source_ts_ms", "deleted", "key_trade_id", "seq", "partition",
    )


def decode_leg_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leg feed as a typed table, one row per distinct change."""
    return leg_changes(spark, data_dir, distinct=True).select(
        *LEG_COLUMNS, "op", "tx_id", "source_table", "source_ts_ms", "deleted", "key_trade_leg_id", "seq",
        "partition",
    )


def strict_decode_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and leg feeds decoded in strict mode: any value field outside
    the declared schema fails the job (schema drift stops the deployment).
    Returns the distinct changes of both feeds with their position."""
    h = header_changes(spark, data_dir, distinct=True, strict=True).select(
        "topic", "partition", "seq", "op", "tx_id", F.col("key_trade_id").alias("id")
    )
    legs = leg_changes(spark, data_dir, distinct=True, strict=True).select(
        "topic", "partition", "seq", "op", "tx_id", F.col("key_trade_leg_id").alias("id")
    )
    return h.unionByName(legs)


def current_trades_retracting_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trades in which a leg moved to another trade leaves its old
    trade instead of staying there with stale values."""
    from tradeflow.operators.assemble import leg_document
    from tradeflow.operators.collections import collect_live_children, retract_moved_children

    changes = reuse(leg_changes(spark, data_dir))
    aimed = retract_moved_children(changes, "trade_id", "trade_leg_id")
    folded = fold_children(aimed, "trade_id", "trade_leg_id", LEG_COLUMNS)
    legs = collect_live_children(folded, "trade_id", "trade_leg_id", leg_document(F.col("latest")), "tradeLegs")
    # Every trade a leg change ever named keeps a row, with [] when its legs left.
    named = changes.select("trade_id").distinct()
    empty = F.array().cast(legs.schema["tradeLegs"].dataType)
    collections = named.join(legs, "trade_id", "left").select(
        "trade_id", F.coalesce(F.col("tradeLegs"), empty).alias("tradeLegs")
    )
    headers = latest_header_rows(header_changes(spark, data_dir))
    return assemble_trades(headers, collections)


# Reference SQL (DuckDB) stating what the jobs above return.

_LEG_DOC_SQL = """struct_pack(tradeLegId := x.trade_leg_id, tradeId := x.trade_id, payerId := x.payer_id,
    receiverId := x.receiver_id, commodityId := x.commodity_id, locationId := x.location_id, price := x.price,
    priceCurrencyId := coalesce(x.price_currency_id, 0), quantity := x.quantity,
    quantityUomId := coalesce(x.quantity_uom_id, 0))"""


def _collections_sql(changes: str, zero_null_ids: bool = True) -> str:
    """CTEs ``pairs``, ``places`` and ``collections`` folding ``changes``."""
    doc = _LEG_DOC_SQL if zero_null_ids else _LEG_DOC_SQL.replace("coalesce(x.price_currency_id, 0)", "x.price_currency_id").replace(
        "coalesce(x.quantity_uom_id, 0)", "x.quantity_uom_id")
    return f"""pairs AS (
  SELECT trade_id, trade_leg_id,
         arg_max(struct_pack(trade_leg_id := trade_leg_id, trade_id := trade_id, payer_id := payer_id,
                 receiver_id := receiver_id, commodity_id := commodity_id, location_id := location_id,
                 price := price, price_currency_id := price_currency_id, quantity := quantity,
                 quantity_uom_id := quantity_uom_id, op := op), seq) AS x,
         max(CASE WHEN op = 'd' THEN seq END) AS last_delete
  FROM {changes} GROUP BY trade_id, trade_leg_id),
places AS (
  SELECT p.trade_id, p.trade_leg_id, min(l.seq) AS pos
  FROM pairs p JOIN {changes} l ON l.trade_id = p.trade_id AND l.trade_leg_id = p.trade_leg_id
  WHERE l.op <> 'd' AND (p.last_delete IS NULL OR l.seq > p.last_delete)
  GROUP BY p.trade_id, p.trade_leg_id),
collections AS (
  SELECT p.trade_id,
         list_transform(list_filter(list(struct_pack(live := x.op <> 'd', doc := {doc})
                                         ORDER BY q.pos, p.trade_leg_id), lambda e: e.live), lambda e: e.doc) AS legs
  FROM pairs p LEFT JOIN places q ON q.trade_id = p.trade_id AND q.trade_leg_id = p.trade_leg_id
  GROUP BY p.trade_id)"""


def _trades_from_sql(h: str, collections: str = "collections") -> str:
    """Documents of trades whose latest change in ``h`` is no delete."""
    return f"""SELECT headers.trade_id AS tradeId, y.start_date AS startDate, y.end_date AS endDate,
       y.execution_timestamp AS executionTimestamp, y.trade_type_id AS tradeTypeId, legs AS tradeLegs
FROM (SELECT key_trade_id AS trade_id,
             arg_max(struct_pack(start_date := start_date, end_date := end_date,
                     execution_timestamp := execution_timestamp, trade_type_id := trade_type_id, op := op), seq) AS y
      FROM {h} GROUP BY key_trade_id) headers
JOIN {collections} ON {collections}.trade_id = headers.trade_id
WHERE y.op <> 'd'"""


def current_trades_sql(before_ms: int | None = None, keep: str | None = None, ctes: str = "") -> str:
    """Current trades over the changes committed before ``before_ms`` and
    matching the condition ``keep``."""
    conds = [c for c in (None if before_ms is None else f"source_ts_ms < {before_ms}", keep) if c]
    cut = ("WHERE " + " AND ".join(conds)) if conds else ""
    return f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL}{ctes},
h AS (SELECT * FROM header_changes {cut}), l AS (SELECT * FROM leg_changes {cut}),
{_collections_sql("l")}
{_trades_from_sql("h")}"""


CURRENT_TRADES_SQL = current_trades_sql()
TRADES_AS_OF_SQL = current_trades_sql(iso_to_epoch_ms(AS_OF))

DECODE_HEADER_FEED_SQL = f"""WITH {HEADER_CHANGES_SQL}
SELECT trade_id, start_date, end_date, execution_timestamp, trade_type_id, op, tx_id, source_table, source_ts_ms,
       deleted, key_trade_id, seq, "partition" FROM header_changes"""

DECODE_LEG_FEED_SQL = f"""WITH {LEG_CHANGES_SQL}
SELECT trade_leg_id, trade_id, payer_id, receiver_id, commodity_id, location_id, price, price_currency_id, quantity,
       quantity_uom_id, op, tx_id, source_table, source_ts_ms, deleted, key_trade_leg_id, seq, "partition"
FROM leg_changes"""

LATEST_HEADERS_SQL = f"""WITH {HEADER_CHANGES_SQL},
l AS (SELECT key_trade_id AS trade_id,
             arg_max(struct_pack(start_date := start_date, end_date := end_date,
                     execution_timestamp := execution_timestamp, trade_type_id := trade_type_id, op := op,
                     tx_id := tx_id, seq := seq), seq) AS x
      FROM header_changes GROUP BY key_trade_id)
SELECT trade_id, x.start_date, x.end_date, x.execution_timestamp, x.trade_type_id, x.op, x.tx_id, x.seq FROM l"""

LATEST_LEGS_SQL = f"""WITH {LEG_CHANGES_SQL},
l AS (SELECT key_trade_leg_id AS trade_leg_id,
             arg_max(struct_pack(trade_id := trade_id, payer_id := payer_id, receiver_id := receiver_id,
                     commodity_id := commodity_id, location_id := location_id, price := price,
                     price_currency_id := price_currency_id, quantity := quantity,
                     quantity_uom_id := quantity_uom_id, op := op, seq := seq), seq) AS x
      FROM leg_changes GROUP BY key_trade_leg_id)
SELECT trade_leg_id, x.trade_id, x.payer_id, x.receiver_id, x.commodity_id, x.location_id, x.price,
       x.price_currency_id, x.quantity, x.quantity_uom_id, x.op, x.seq FROM l"""

MOVED_LEGS_SQL = f"""WITH {LEG_CHANGES_SQL},
w AS (SELECT key_trade_leg_id AS trade_leg_id, trade_id, op, seq,
             lag(trade_id) OVER (PARTITION BY key_trade_leg_id ORDER BY seq) AS from_trade_id,
             lag(seq) OVER (PARTITION BY key_trade_leg_id ORDER BY seq) AS prev_seq
      FROM leg_changes)
SELECT trade_leg_id, from_trade_id, trade_id AS to_trade_id, seq FROM w
WHERE op <> 'd' AND prev_seq IS NOT NULL AND from_trade_id IS DISTINCT FROM trade_id"""

WAITING_LEGS_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
waiting AS (SELECT * FROM leg_changes WHERE trade_id NOT IN (SELECT key_trade_id FROM header_changes)),
pairs AS (SELECT trade_id, trade_leg_id, arg_max(op, seq) AS op FROM waiting GROUP BY ALL)
SELECT trade_id, count(*) AS leg_changes,
       (SELECT count(*) FROM pairs p WHERE p.trade_id = w.trade_id AND p.op <> 'd') AS live_legs
FROM waiting w GROUP BY trade_id"""

HEADERS_WITHOUT_OUTPUT_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL}
SELECT key_trade_id AS trade_id, count(*) AS header_changes, arg_max(op, seq) AS latest_op
FROM header_changes WHERE key_trade_id NOT IN (SELECT trade_id FROM leg_changes WHERE trade_id IS NOT NULL)
GROUP BY key_trade_id"""

DELETED_TRADES_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
latest AS (SELECT key_trade_id AS trade_id, arg_max(struct_pack(op := op, seq := seq), seq) AS x
           FROM header_changes GROUP BY key_trade_id),
pairs AS (SELECT trade_id, trade_leg_id, arg_max(op, seq) AS op FROM leg_changes GROUP BY ALL)
SELECT l.trade_id, x.seq AS deleted_seq, count(*) FILTER (WHERE p.op <> 'd') AS live_legs
FROM latest l JOIN pairs p ON p.trade_id = l.trade_id
WHERE x.op = 'd' GROUP BY l.trade_id, x.seq"""

HEADER_VALIDITY_RANGES_SQL = f"""WITH {HEADER_CHANGES_SQL}
SELECT key_trade_id AS trade_id, seq, op, start_date, end_date, execution_timestamp, trade_type_id,
       source_ts_ms AS committed_ms, lead(seq) OVER (PARTITION BY key_trade_id ORDER BY seq) AS next_seq,
       lead(seq) OVER (PARTITION BY key_trade_id ORDER BY seq) IS NULL AS is_current
FROM header_changes"""

LEG_VALIDITY_RANGES_SQL = f"""WITH {LEG_CHANGES_SQL}
SELECT key_trade_leg_id AS trade_leg_id, seq, op, trade_id, price, quantity, source_ts_ms AS committed_ms,
       lead(seq) OVER (PARTITION BY key_trade_leg_id ORDER BY seq) AS next_seq,
       lead(seq) OVER (PARTITION BY key_trade_leg_id ORDER BY seq) IS NULL AS is_current
FROM leg_changes"""

TRADE_LEG_COLLECTIONS_SQL = f"""WITH {LEG_CHANGES_SQL}, {_collections_sql("leg_changes", zero_null_ids=False)}
SELECT trade_id, legs FROM collections"""

CURRENT_TRADE_LEGS_SQL = f"""WITH t AS ({CURRENT_TRADES_SQL})
SELECT tradeId, CAST(i AS INTEGER) AS position, tradeLegs[i].tradeLegId AS tradeLegId, tradeLegs[i].payerId AS payerId,
       tradeLegs[i].receiverId AS receiverId, tradeLegs[i].commodityId AS commodityId,
       tradeLegs[i].locationId AS locationId, tradeLegs[i].price AS price,
       tradeLegs[i].priceCurrencyId AS priceCurrencyId, tradeLegs[i].quantity AS quantity,
       tradeLegs[i].quantityUomId AS quantityUomId
FROM t, range(1, len(tradeLegs) + 1) AS r(i)
UNION ALL
SELECT tradeId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM t WHERE len(tradeLegs) = 0"""

CHANGED_TRADES_BETWEEN_SQL = f"""WITH a AS ({current_trades_sql(iso_to_epoch_ms(CHANGED_FROM))}),
b AS ({current_trades_sql(iso_to_epoch_ms(CHANGED_TO))})
SELECT coalesce(b.tradeId, a.tradeId) AS tradeId,
       CASE WHEN a.tradeId IS NULL THEN 'insert' WHEN b.tradeId IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.startDate, b.endDate, b.executionTimestamp, b.tradeTypeId, b.tradeLegs
FROM a FULL OUTER JOIN b ON a.tradeId = b.tradeId
WHERE a.tradeId IS NULL OR b.tradeId IS NULL
   OR struct_pack(s := a.startDate, e := a.endDate, x := a.executionTimestamp, t := a.tradeTypeId, l := a.tradeLegs)
      IS DISTINCT FROM
      struct_pack(s := b.startDate, e := b.endDate, x := b.executionTimestamp, t := b.tradeTypeId, l := b.tradeLegs)"""

LAST_KNOWN_PARENT_SQL = f"""WITH {LEG_CHANGES_SQL}
SELECT key_trade_leg_id AS trade_leg_id,
       coalesce(arg_max(trade_id, CASE WHEN op <> 'd' THEN seq END), 0) AS trade_id,
       CASE WHEN arg_max(op, seq) <> 'd' THEN arg_max(struct_pack(trade_leg_id := trade_leg_id,
            trade_id := trade_id, payer_id := payer_id, receiver_id := receiver_id, commodity_id := commodity_id,
            location_id := location_id, price := price, price_currency_id := price_currency_id,
            quantity := quantity, quantity_uom_id := quantity_uom_id), seq) END AS leg
FROM leg_changes GROUP BY key_trade_leg_id"""

CURRENT_TRADES_RETRACTING_MOVES_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
owner AS (SELECT trade_leg_id, arg_max(trade_id, seq) AS latest_trade FROM leg_changes GROUP BY trade_leg_id),
aimed AS (
  SELECT l.trade_leg_id, o.latest_trade AS trade_id, l.payer_id, l.receiver_id, l.commodity_id, l.location_id,
         l.price, l.price_currency_id, l.quantity, l.quantity_uom_id, l.seq,
         CASE WHEN l.op = 'd' OR l.trade_id IS DISTINCT FROM o.latest_trade THEN 'd' ELSE l.op END AS op
  FROM leg_changes l JOIN owner o ON o.trade_leg_id = l.trade_leg_id),
{_collections_sql("aimed")},
named AS (SELECT DISTINCT trade_id FROM leg_changes),
all_collections AS (
  SELECT named.trade_id, coalesce(collections.legs, []) AS legs
  FROM named LEFT JOIN collections ON collections.trade_id = named.trade_id)
{_trades_from_sql("header_changes", "all_collections")}"""

TRADE_RECORDS_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL}, {_collections_sql("leg_changes")},
headers AS (SELECT key_trade_id AS trade_id,
                   arg_max(struct_pack(start_date := start_date, end_date := end_date,
                           execution_timestamp := execution_timestamp, trade_type_id := trade_type_id, op := op), seq) AS y
            FROM header_changes GROUP BY key_trade_id)
SELECT headers.trade_id AS tradeId,
       CASE WHEN y.op <> 'd' THEN y.start_date END AS startDate,
       CASE WHEN y.op <> 'd' THEN y.end_date END AS endDate,
       CASE WHEN y.op <> 'd' THEN y.execution_timestamp END AS executionTimestamp,
       CASE WHEN y.op <> 'd' THEN y.trade_type_id END AS tradeTypeId,
       CASE WHEN y.op <> 'd' THEN legs END AS tradeLegs
FROM headers JOIN collections ON collections.trade_id = headers.trade_id"""
