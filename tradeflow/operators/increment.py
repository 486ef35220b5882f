"""Incremental maintenance of the current-trades table.

The table lies in a :class:`~tradeflow.sources.buckets.BucketStore` beside the
fold state it follows from: the latest header change per trade and, per (trade,
leg), the latest change, the last delete and the offsets of the changes since.
Two states of the same leg combine into one whatever order their changes came
in, so offsets and not batches decide the result.  A merge reads and rewrites the
buckets of the trades it touches, and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.assemble import HEADER_STATE_COLUMNS, assemble_trades, latest_headers, leg_document
from tradeflow.operators.collections import collect_live_children
from tradeflow.operators.latest import latest_by_key
from tradeflow.schemas import LEG_COLUMNS, LEG_WIRE_FIELDS, TRADE_DOC
from tradeflow.sources.buckets import BucketStore

PAIR = ["trade_id", "trade_leg_id"]
HEADER_STATE = "trade_id long, start_date date, end_date date, execution_timestamp timestamp, trade_type_id int, op string, tx_id long, seq long"
LEG_STATE = T.StructType([
    T.StructField("trade_id", T.LongType()), T.StructField("trade_leg_id", T.LongType()),
    T.StructField("latest", T.StructType([*LEG_WIRE_FIELDS, T.StructField("op", T.StringType())])),
    T.StructField("last_seq", T.LongType()), T.StructField("last_delete_seq", T.LongType()),
    T.StructField("since", T.ArrayType(T.LongType())),
])
HEADERS, LEGS, TRADES = "headers", "legs", "trades"


def leg_states(leg_changes: DataFrame) -> DataFrame:
    """Each leg change as the state of a leg that had no other."""
    is_delete = F.col("op").eqNullSafe("d")
    return leg_changes.where("trade_id is not null").select(
        *PAIR, F.struct(*LEG_COLUMNS, "op").alias("latest"), F.col("seq").alias("last_seq"),
        F.when(is_delete, F.col("seq")).alias("last_delete_seq"),
        F.when(is_delete, F.array().cast("array<bigint>")).otherwise(F.array("seq")).alias("since"),
    )


def combine_leg_states(states: DataFrame) -> DataFrame:
    """One state per (trade, leg) from any number of them."""
    combined = states.groupBy(*PAIR).agg(
        F.max_by("latest", "last_seq").alias("latest"), F.max("last_seq").alias("last_seq"),
        F.max("last_delete_seq").alias("last_delete_seq"), F.array_distinct(F.flatten(F.collect_list("since"))).alias("since"),
    )
    after_delete = F.expr("filter(since, s -> last_delete_seq is null or s > last_delete_seq)")
    return combined.withColumn("since", after_delete)


def table_from_state(headers: DataFrame, legs: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Current-trades rows of the trades present in both states."""
    placed = legs.withColumn("pos", F.array_min("since"))
    return assemble_trades(headers, collect_live_children(placed, "trade_id", "trade_leg_id", leg_document(F.col("latest")), "tradeLegs"), keep_tombstones)


def merge_states(store: BucketStore, header_changes: DataFrame, leg_changes: DataFrame, buckets: list[int]) -> dict[str, dict[str, str | None]]:
    """Write the fold state of ``buckets`` with changes of any age in it, to be
    published.  The changes must lie in those buckets."""
    columns = ["trade_id", *HEADER_STATE_COLUMNS]
    headers = store.read(HEADERS, HEADER_STATE, buckets).select(*columns).unionByName(latest_headers(header_changes).where("trade_id is not null").select(*columns))
    legs = store.read(LEGS, LEG_STATE, buckets).unionByName(leg_states(leg_changes))
    return {
        HEADERS: store.replace(HEADERS, latest_by_key(headers, ["trade_id"], HEADER_STATE_COLUMNS), "trade_id", buckets),
        LEGS: store.replace(LEGS, combine_leg_states(legs), "trade_id", buckets),
    }


def written_states(store: BucketStore, updates: dict[str, dict[str, str | None]]) -> tuple[DataFrame, DataFrame]:
    """The header and leg states that :func:`merge_states` wrote."""
    return store.read_files(updates[HEADERS].values(), HEADER_STATE), store.read_files(updates[LEGS].values(), LEG_STATE)


def changed_trades(header_changes: DataFrame, leg_changes: DataFrame) -> DataFrame:
    """The ids of the trades that changes belong to, repeated."""
    return header_changes.select(F.col("key_trade_id").alias("trade_id")).union(leg_changes.select("trade_id")).where("trade_id is not null")


def merge_changes(store: BucketStore, header_changes: DataFrame, leg_changes: DataFrame, note=None) -> None:
    """Bring the stored table up to date with changes of any age.  They are read
    more than once, so pass stored or persisted ones.  Changes that the table
    knows alter nothing."""
    touched = store.buckets_of(changed_trades(header_changes, leg_changes), "trade_id")
    if not touched:
        return
    updates = merge_states(store, header_changes, leg_changes, touched)
    updates[TRADES] = store.replace(TRADES, table_from_state(*written_states(store, updates)), "tradeId", touched)
    store.publish(updates, note)


def read_trades(store: BucketStore) -> DataFrame:
    """The current-trades table as of the last merge."""
    return store.read(TRADES, TRADE_DOC)

