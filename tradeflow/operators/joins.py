"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; a larger side is left to a shuffled join.  Meant for
    lookup tables, where counting is cheap."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
