"""What each legal entity owes and is owed under the trades in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.assemble import latest_headers
from tradeflow.operators.latest import latest_by_key
from tradeflow.plans.changes import HEADER_CHANGES_SQL, LEG_CHANGES_SQL, header_changes, leg_changes
from tradeflow.sources.feeds import read_table

LEG_TERMS = ["trade_id", "payer_id", "receiver_id", "price", "price_currency_id", "quantity"]


def legs_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest terms of each leg that is not deleted and whose trade has a live
    header.  A moved leg counts in its new trade only."""
    legs = latest_by_key(leg_changes(spark, data_dir), ["key_trade_leg_id"], [*LEG_TERMS, "op"])
    headers = latest_headers(header_changes(spark, data_dir)).where(~F.col("op").eqNullSafe("d"))
    return legs.where(~F.col("op").eqNullSafe("d")).join(headers.select("trade_id"), "trade_id", "left_semi")


def balances(legs: DataFrame) -> DataFrame:
    """Payable and receivable per legal entity and currency (a null currency
    reads as 0).

    A leg gives one row per party, so an entity on both sides counts it once.
    Parties that a leg leaves null share a row of their own, which keeps the
    totals of both sides equal.
    """
    amount = F.col("price") * F.col("quantity")
    sides = legs.select(
        "payer_id", "receiver_id", F.coalesce("price_currency_id", F.lit(0)).alias("currency_id"), amount.alias("amount"),
        F.explode(F.array_distinct(F.array("payer_id", "receiver_id"))).alias("legal_entity_id"),
    )

    def total(party: str):
        owed = F.sum(F.when(F.col("legal_entity_id").eqNullSafe(F.col(party)), F.col("amount")))
        return F.coalesce(owed, F.lit(0)).cast("decimal(38,4)")

    return sides.groupBy("legal_entity_id", "currency_id").agg(
        total("payer_id").alias("payable"), total("receiver_id").alias("receivable"),
        F.count("*").alias("legs"), F.count_if(F.col("amount").isNull()).alias("unvalued_legs"),
    )


def settlement_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances of the legs in force with entity and currency names, null
    where a lookup lacks them.  The lookups join the summed rows only."""
    entities = read_table(spark, data_dir, "legal_entity").select("legal_entity_id", "name")
    currencies = read_table(spark, data_dir, "currency").select("currency_id", F.col("abbr").alias("currency"))
    named = balances(legs_in_force(spark, data_dir)).join(entities, "legal_entity_id", "left").join(currencies, "currency_id", "left")
    return named.select(
        "legal_entity_id", "currency_id", "name", "currency", "payable", "receivable",
        (F.col("receivable") - F.col("payable")).cast("decimal(38,4)").alias("net"), "legs", "unvalued_legs",
    )


# Reference SQL (DuckDB) stating what the job above returns.
SETTLEMENT_BALANCES_SQL = f"""WITH {HEADER_CHANGES_SQL}, {LEG_CHANGES_SQL},
live AS (SELECT key_trade_id FROM header_changes GROUP BY 1 HAVING arg_max(coalesce(op, ''), seq) <> 'd'),
legs AS (SELECT DISTINCT ON (key_trade_leg_id) *, coalesce(price_currency_id, 0) AS currency_id, price * quantity AS amount
         FROM leg_changes ORDER BY key_trade_leg_id, seq DESC),
force AS (SELECT * FROM legs WHERE op IS DISTINCT FROM 'd' AND trade_id IN (SELECT key_trade_id FROM live)),
sides AS (SELECT payer_id AS legal_entity_id, currency_id, key_trade_leg_id, amount, amount AS owes, 0 AS owed FROM force
          UNION ALL
          SELECT receiver_id, currency_id, key_trade_leg_id, amount, 0, amount FROM force),
sums AS (SELECT legal_entity_id, currency_id, CAST(coalesce(sum(owes), 0) AS DECIMAL(38,4)) AS payable,
                CAST(coalesce(sum(owed), 0) AS DECIMAL(38,4)) AS receivable, count(DISTINCT key_trade_leg_id) AS legs,
                count(DISTINCT key_trade_leg_id) FILTER (amount IS NULL) AS unvalued_legs
         FROM sides GROUP BY ALL)
SELECT s.legal_entity_id, s.currency_id, e.name, c.abbr AS currency, payable, receivable,
       CAST(receivable - payable AS DECIMAL(38,4)) AS net, legs, unvalued_legs
FROM sums s LEFT JOIN legal_entity e USING (legal_entity_id) LEFT JOIN currency c USING (currency_id)"""
