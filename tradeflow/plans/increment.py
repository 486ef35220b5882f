"""Incremental job: build the current-trades table from earlier changes,
then merge later ones into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.functions.time import iso_to_epoch_ms
from tradeflow.operators.increment import merge_changes, read_trades
from tradeflow.plans.changes import header_changes, leg_changes
from tradeflow.session import new_work_dir, stored
from tradeflow.sources.buckets import BucketStore

SPLIT = "2025-10-01T00:00:00Z"


def merge_committed(spark: SparkSession, data_dir: str, store: BucketStore, since_ms: int | None = None, before_ms: int | None = None) -> None:
    """Merge the changes committed in ``[since_ms, before_ms)`` into the store."""
    headers = header_changes(spark, data_dir, since_ms=since_ms, before_ms=before_ms)
    legs = leg_changes(spark, data_dir, since_ms=since_ms, before_ms=before_ms)
    with stored(headers, "new-headers") as new_headers, stored(legs, "new-legs") as new_legs:
        merge_changes(store, new_headers, new_legs)


def merge_trade_increment(spark: SparkSession, data_dir: str, split: str = SPLIT, store: str | None = None, buckets: int = 16) -> DataFrame:
    """Current trades kept up to date incrementally: the table is built from
    changes committed before ``split`` and the later changes are merged in.
    Only the buckets of changed trades are written again."""
    table = BucketStore(spark, store or new_work_dir(spark, "trade-table"), buckets)
    cut = iso_to_epoch_ms(split)
    merge_committed(spark, data_dir, table, before_ms=cut)
    merge_committed(spark, data_dir, table, since_ms=cut)
    return read_trades(table)
