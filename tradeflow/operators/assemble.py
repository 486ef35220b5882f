"""Canonical trade documents: a header joined with its ordered live legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.collections import collect_live_children, fold_children
from tradeflow.operators.latest import latest_by_key
from tradeflow.schemas import LEG_COLUMNS, TRADE_COLUMNS

HEADER_STATE_COLUMNS = ["start_date", "end_date", "execution_timestamp", "trade_type_id", "op", "tx_id", "seq"]


def leg_document(leg: Column, zero_null_ids: bool = True) -> Column:
    """Canonical leg (camelCase).  With ``zero_null_ids`` a null currency or
    unit id becomes 0, as a primitive int field of the published document
    would read it; price and quantity stay null."""

    def fill(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)) if zero_null_ids else c

    return F.struct(
        leg["trade_leg_id"].alias("tradeLegId"),
        leg["trade_id"].alias("tradeId"),
        leg["payer_id"].alias("payerId"),
        leg["receiver_id"].alias("receiverId"),
        leg["commodity_id"].alias("commodityId"),
        leg["location_id"].alias("locationId"),
        leg["price"].alias("price"),
        fill(leg["price_currency_id"]).alias("priceCurrencyId"),
        leg["quantity"].alias("quantity"),
        fill(leg["quantity_uom_id"]).alias("quantityUomId"),
    )


def latest_headers(header_changes: DataFrame) -> DataFrame:
    """Latest header change per trade id of the message key, deletes kept."""
    return latest_by_key(
        header_changes.withColumn("trade_id", F.col("key_trade_id")),
        ["trade_id"],
        HEADER_STATE_COLUMNS,
    )


def trade_leg_collections(leg_changes: DataFrame, zero_null_ids: bool = False, name: str = "legs") -> DataFrame:
    """One row per trade id named in a leg change value, with its live legs in
    collection order (``[]`` if none is live).  A leg moved to another trade
    stays live in its old trade with its old values, as the fold has no
    retraction step."""
    folded = fold_children(leg_changes, "trade_id", "trade_leg_id", LEG_COLUMNS)
    return collect_live_children(
        folded, "trade_id", "trade_leg_id", leg_document(F.col("latest"), zero_null_ids), name
    )


def assemble_trades(headers: DataFrame, legs: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Inner join of latest headers and leg collections on ``trade_id``.

    The result has the document columns; with ``keep_tombstones`` trades whose
    latest header change is a delete stay as rows with every document column
    null except ``tradeId`` (plus ``deleted``), else they are left out.
    """
    joined = headers.join(legs, "trade_id", "inner")
    live = ~F.col("op").eqNullSafe("d")

    def doc(c: Column) -> Column:
        return F.when(live, c) if keep_tombstones else c

    cols = [
        F.col("trade_id").alias("tradeId"),
        doc(F.col("start_date")).alias("startDate"),
        doc(F.col("end_date")).alias("endDate"),
        doc(F.col("execution_timestamp")).alias("executionTimestamp"),
        doc(F.col("trade_type_id")).alias("tradeTypeId"),
        doc(F.col("tradeLegs")).alias("tradeLegs"),
    ]
    if keep_tombstones:
        return joined.select(*cols, (~live).alias("deleted"))
    return joined.where(live).select(*cols)


def current_trades_from_changes(header_changes: DataFrame, leg_changes: DataFrame) -> DataFrame:
    """Current trade documents from (possibly repeated) typed changes."""
    headers = latest_headers(header_changes)
    legs = trade_leg_collections(leg_changes, zero_null_ids=True, name="tradeLegs")
    return assemble_trades(headers, legs)


def trade_document(prefix: str = "") -> Column:
    """The document columns packed in one struct (for JSON publication)."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in TRADE_COLUMNS])

