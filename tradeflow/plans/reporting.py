"""Reporting views of the current trades joined to the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.joins import broadcast_if_small
from tradeflow.plans.trades import CURRENT_TRADES_SQL, current_trades
from tradeflow.sources.feeds import read_table


def _lookup(spark: SparkSession, data_dir: str, table: str, key: str, name: str, alias: str) -> DataFrame:
    """A lookup as (key, name) renamed for one reference, broadcast when small."""
    t = read_table(spark, data_dir, table).select(F.col(key).cast("bigint").alias(f"{alias}_key"), F.col(name).alias(alias))
    return broadcast_if_small(t)


def trade_legs_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live leg of the current trades, with the names of its
    counterparties, commodity, delivery location, currency and unit and the
    trade type of its header.  A reference to a missing lookup row keeps the
    leg with a null name; lookups are broadcast after a size check."""
    trades = current_trades(spark, data_dir)
    legs = trades.select(
        "tradeId", "tradeTypeId", F.posexplode("tradeLegs").alias("p", "leg")
    ).select(
        "tradeId", "tradeTypeId", (F.col("p") + 1).cast("int").alias("position"),
        *[F.col(f"leg.{c}").alias(c) for c in ("tradeLegId", "payerId", "receiverId", "commodityId", "locationId",
                                                 "price", "priceCurrencyId", "quantity", "quantityUomId")],
    )
    refs = [
        ("legal_entity", "legal_entity_id", "name", "payer", "payerId"),
        ("legal_entity", "legal_entity_id", "name", "receiver", "receiverId"),
        ("commodity", "commodity_id", "name", "commodity", "commodityId"),
        ("delivery_location", "location_id", "name", "location", "locationId"),
        ("currency", "currency_id", "abbr", "currency", "priceCurrencyId"),
        ("uom", "uom_id", "abbr", "unit", "quantityUomId"),
        ("trade_type", "trade_type_id", "name", "trade_type", "tradeTypeId"),
    ]
    out = legs
    for table, key, name, alias, column in refs:
        lookup = _lookup(spark, data_dir, table, key, name, alias)
        out = out.join(lookup, F.col(column).cast("bigint") == F.col(f"{alias}_key"), "left").drop(f"{alias}_key")
    return out.select(
        "tradeId", "position", "tradeLegId", "trade_type", "payerId", "payer", "receiverId", "receiver",
        "commodityId", "commodity", "locationId", "location", "price", "priceCurrencyId", "currency",
        "quantity", "quantityUomId", "unit",
    )


# Reference SQL (DuckDB) stating what the job above returns.
TRADE_LEGS_WITH_NAMES_SQL = f"""WITH t AS ({CURRENT_TRADES_SQL}),
legs AS (SELECT tradeId, tradeTypeId, CAST(i AS INTEGER) AS position, tradeLegs[i] AS g
         FROM t, range(1, len(tradeLegs) + 1) AS r(i))
SELECT tradeId, position, g.tradeLegId AS tradeLegId, tt.name AS trade_type, g.payerId AS payerId, pe.name AS payer,
       g.receiverId AS receiverId, re.name AS receiver, g.commodityId AS commodityId, c.name AS commodity,
       g.locationId AS locationId, dl.name AS location, g.price AS price, g.priceCurrencyId AS priceCurrencyId,
       cu.abbr AS currency, g.quantity AS quantity, g.quantityUomId AS quantityUomId, u.abbr AS unit
FROM legs
LEFT JOIN trade_type tt ON tt.trade_type_id = tradeTypeId
LEFT JOIN legal_entity pe ON pe.legal_entity_id = g.payerId
LEFT JOIN legal_entity re ON re.legal_entity_id = g.receiverId
LEFT JOIN commodity c ON c.commodity_id = g.commodityId
LEFT JOIN delivery_location dl ON dl.location_id = g.locationId
LEFT JOIN currency cu ON cu.currency_id = g.priceCurrencyId
LEFT JOIN uom u ON u.uom_id = g.quantityUomId"""
