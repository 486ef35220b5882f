"""Latest row per key: the batch form of a changelog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, per ``keys``, the ``columns`` of the row with the highest ``order``.

    A delete stays a row.  Planned as a two-phase aggregate: each map task keeps
    only its latest row per key before the shuffle, so a hot key costs one row
    per task, not one per change.  Rows tied on ``order`` must be copies
    (repeated deliveries), which makes the choice between them irrelevant.
    """
    cols = [c for c in columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols, F.col(order).alias("__order")), F.col(order)).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in cols])
    )
