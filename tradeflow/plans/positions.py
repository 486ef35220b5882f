"""Delivery positions and the daily history of balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.assemble import latest_headers
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import HEADER_CHANGES_SQL, LEG_CHANGES_SQL, header_changes, leg_changes

DAY_MS = 86_400_000
DELIVERY_TERMS = ["trade_id", "payer_id", "receiver_id", "commodity_id", "location_id", "quantity", "quantity_uom_id"]
MONEY_TERMS = ["trade_id", "payer_id", "receiver_id", "price", "price_currency_id", "quantity"]


def party_sum(party: str, value: Column) -> Column:
    """Sum of ``value`` over the rows in which the entity is the ``party``."""
    return F.coalesce(F.sum(F.when(F.col("legal_entity_id").eqNullSafe(F.col(party)), value)), F.lit(0)).cast("decimal(38,4)")


def per_party(legs: DataFrame) -> DataFrame:
    """A row for each entity that a leg names, one if it is on both sides."""
    return legs.withColumn("legal_entity_id", F.explode(F.array_distinct(F.array("payer_id", "receiver_id"))))


def month_shares(legs: DataFrame) -> DataFrame:
    """Each leg's quantity spread evenly over the days from ``start_date`` to
    ``end_date``: one row per month with its ``share``, half up to four decimals."""
    dated = legs.where("end_date >= start_date and quantity is not null")
    months = dated.withColumn("month", F.explode(F.expr("sequence(trunc(start_date, 'month'), trunc(end_date, 'month'), interval 1 month)")))
    days = F.datediff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + 1
    # Whole numbers throughout: hundredths times days, then ten-thousandths.
    parts, whole = F.abs(F.col("quantity") * 100).cast("long") * days * 100, F.datediff("end_date", "start_date") + 1
    rounded = F.floor((parts * 2 + whole).cast("decimal(38,0)") / (whole * 2).cast("decimal(10,0)"))
    signed = F.when(F.col("quantity") < 0, -rounded).otherwise(rounded)
    return months.withColumn("share", (signed.cast("decimal(28,0)") * F.lit("0.0001").cast("decimal(5,4)")).cast("decimal(38,4)"))


def delivery_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every legal entity buys (as payer) and sells (as receiver) of each
    commodity, by location, unit and delivery month, under the trades in force."""
    legs = latest_by_key(leg_changes(spark, data_dir), ["key_trade_leg_id"], [*DELIVERY_TERMS, "op"]).where("op is distinct from 'd'")
    headers = latest_headers(header_changes(spark, data_dir)).where("op is distinct from 'd'").select("trade_id", "start_date", "end_date")
    shares = per_party(month_shares(legs.join(headers, "trade_id")))
    sums = shares.groupBy("legal_entity_id", "commodity_id", "location_id", F.coalesce("quantity_uom_id", F.lit(0)).alias("quantity_uom_id"), "month").agg(
        party_sum("payer_id", F.col("share")).alias("bought"), party_sum("receiver_id", F.col("share")).alias("sold"), F.count("*").alias("legs"))
    net = (F.col("bought") - F.col("sold")).cast("decimal(38,4)")
    return sums.select("legal_entity_id", "commodity_id", "location_id", "quantity_uom_id", "month", "bought", "sold", net.alias("net"), "legs")


def daily_states(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The state of each key at the end of days: ``columns`` of the change with
    the highest offset so far, from ``day`` until before ``until`` (null: still).
    A change committed after one of a higher offset never shows."""
    day = F.floor(F.col("source_ts_ms") / DAY_MS).cast("int")
    latest = latest_by_key(changes.withColumn("day", day), [key, "day"], [*columns, "seq"])
    in_time = Window.partitionBy(key).orderBy("day")
    highest = F.max("seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    shown = latest.withColumn("before", highest).where("before is null or seq > before").drop("before", "seq")
    return shown.withColumn("until", F.lead("day").over(in_time))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each legal entity owes and is owed per currency at the end of every
    UTC day on which that changed.

    Each stretch of days over which a leg and its header stand adds its amount on
    its first day and takes it off after its last, so only those days are summed."""
    legs = daily_states(leg_changes(spark, data_dir), "key_trade_leg_id", [*MONEY_TERMS, "op"]).where("op is distinct from 'd' and price * quantity is not null")
    headers = daily_states(header_changes(spark, data_dir), "key_trade_id", ["op"]).where("op is distinct from 'd'")
    headers = headers.select(F.col("key_trade_id").alias("trade_id"), F.col("day").alias("live_from"), F.col("until").alias("live_until"))
    standing = legs.join(headers, "trade_id").select(
        "payer_id", "receiver_id", F.coalesce("price_currency_id", F.lit(0)).alias("currency_id"), (F.col("price") * F.col("quantity")).alias("amount"),
        F.greatest("day", "live_from").alias("first"), F.least("until", "live_until").alias("end")).where("end is null or end > first")
    steps = per_party(standing).select("*", F.explode(F.array(F.struct(F.col("first").alias("at"), F.col("amount").alias("step")),
                                                              F.struct(F.col("end").alias("at"), (-F.col("amount")).alias("step")))).alias("s")).where("s.at is not null")
    moves = steps.groupBy("legal_entity_id", "currency_id", F.date_from_unix_date("s.at").alias("day")).agg(
        party_sum("payer_id", F.col("s.step")).alias("owes"), party_sum("receiver_id", F.col("s.step")).alias("owed")).where("owes <> 0 or owed <> 0")
    so_far = Window.partitionBy("legal_entity_id", "currency_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select(
        "legal_entity_id", "currency_id", "day", F.sum("owes").over(so_far).cast("decimal(38,4)").alias("payable"),
        F.sum("owed").over(so_far).cast("decimal(38,4)").alias("receivable"), (F.col("owed") - F.col("owes")).cast("decimal(38,4)").alias("net_change"))


# Reference SQL (DuckDB) stating what the jobs above return.
DELIVERY_POSITIONS_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
live AS (SELECT DISTINCT ON (key_trade_id) key_trade_id, op, start_date, end_date FROM header_changes ORDER BY key_trade_id, seq DESC),
legs AS (SELECT DISTINCT ON (key_trade_leg_id) * FROM leg_changes ORDER BY key_trade_leg_id, seq DESC),
days AS (SELECT l.*, h.end_date - h.start_date + 1 AS days, CAST(unnest(generate_series(h.start_date, h.end_date, INTERVAL 1 DAY)) AS DATE) AS day
         FROM legs l JOIN live h ON l.trade_id = h.key_trade_id
         WHERE l.op IS DISTINCT FROM 'd' AND h.op IS DISTINCT FROM 'd' AND quantity IS NOT NULL AND h.end_date >= h.start_date),
shares AS (SELECT key_trade_leg_id, payer_id, receiver_id, commodity_id, location_id, coalesce(quantity_uom_id, 0) AS quantity_uom_id,
                  CAST(date_trunc('month', day) AS DATE) AS month,
                  CAST((CAST(abs(any_value(quantity)) * 100 AS BIGINT) * count(*) * 200 + any_value(days)) // (2 * any_value(days)) AS DECIMAL(28,0))
                    * CAST(0.0001 AS DECIMAL(5,4)) * CAST(sign(any_value(quantity)) AS INTEGER) AS share
           FROM days GROUP BY ALL),
sides AS (SELECT payer_id AS legal_entity_id, *, share AS buys, 0 AS sells FROM shares
          UNION ALL SELECT receiver_id, *, 0, share FROM shares)
SELECT legal_entity_id, commodity_id, location_id, quantity_uom_id, month, CAST(sum(buys) AS DECIMAL(38,4)) AS bought,
       CAST(sum(sells) AS DECIMAL(38,4)) AS sold, CAST(sum(buys) - sum(sells) AS DECIMAL(38,4)) AS net, count(DISTINCT key_trade_leg_id) AS legs
FROM sides GROUP BY ALL"""

BALANCE_HISTORY_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
days AS (SELECT DISTINCT source_ts_ms // {DAY_MS} AS day FROM (SELECT source_ts_ms FROM header_changes UNION ALL SELECT source_ts_ms FROM leg_changes)),
live AS (SELECT day, key_trade_id FROM days JOIN header_changes ON source_ts_ms // {DAY_MS} <= day
         GROUP BY ALL HAVING arg_max(coalesce(op, ''), seq) <> 'd'),
last AS (SELECT day, key_trade_leg_id, max(seq) AS seq FROM days JOIN leg_changes ON source_ts_ms // {DAY_MS} <= day GROUP BY ALL),
force AS (SELECT l.day, payer_id, receiver_id, coalesce(price_currency_id, 0) AS currency_id, price * quantity AS amount
          FROM last l JOIN leg_changes c ON c.key_trade_leg_id = l.key_trade_leg_id AND c.seq = l.seq
          JOIN live h ON h.day = l.day AND h.key_trade_id = c.trade_id WHERE op IS DISTINCT FROM 'd' AND price * quantity IS NOT NULL),
sides AS (SELECT day, payer_id AS legal_entity_id, currency_id, amount AS owes, 0 AS owed FROM force
          UNION ALL SELECT day, receiver_id, currency_id, 0, amount FROM force),
parties AS (SELECT DISTINCT legal_entity_id, currency_id FROM sides),
sums AS (SELECT d.day, p.legal_entity_id, p.currency_id, coalesce(sum(owes), 0) AS payable, coalesce(sum(owed), 0) AS receivable
         FROM days d CROSS JOIN parties p LEFT JOIN sides s ON s.day = d.day AND s.legal_entity_id = p.legal_entity_id AND s.currency_id = p.currency_id
         GROUP BY ALL),
moved AS (SELECT *, coalesce(lag(payable) OVER w, 0) AS owed_before, coalesce(lag(receivable) OVER w, 0) AS due_before
          FROM sums WINDOW w AS (PARTITION BY legal_entity_id, currency_id ORDER BY day))
SELECT legal_entity_id, currency_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(payable AS DECIMAL(38,4)) AS payable,
       CAST(receivable AS DECIMAL(38,4)) AS receivable, CAST(receivable - due_before - payable + owed_before AS DECIMAL(38,4)) AS net_change
FROM moved WHERE payable <> owed_before OR receivable <> due_before"""
