"""Observing records that pass a stage without changing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, *metrics: Column) -> DataFrame:
    """Count the rows passing this point (plus any ``metrics``) as a named
    observation; a streaming query reports it per micro-batch in its
    progress, a batch query through ``Observation``.  Rows are unchanged."""
    return df.observe(name, F.count(F.lit(1)).alias("records"), *metrics)
