"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = "__slice"


def split_keys(rows: DataFrame, other: DataFrame, key: str, parts: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``__slice``: joining on it and ``key`` gives what
    joining on ``key`` alone gives.

    A key with over a ``parts``-th of ``rows`` is cut into slices of about that
    size, and its rows of ``other`` are repeated for each.  There are fewer than
    ``parts`` such keys, so their table is small at any scale.  Rows with a null
    key match nothing and are spread as well.  ``rows`` is read twice more.
    """
    total = rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") * parts > total)
    slices = F.broadcast(counts.select(key, F.ceil(F.col("count") * parts / max(total, 1)).cast("int").alias("__slices")))
    cut = F.when(F.col(key).isNull(), parts).otherwise(F.coalesce("__slices", F.lit(1)))
    one = rows.join(slices, key, "left").withColumn(SLICE, F.pmod(F.xxhash64(*rows.columns), cut).cast("int"))
    two = other.join(slices, key, "left").withColumn(SLICE, F.explode(F.sequence(F.lit(0), F.coalesce("__slices", F.lit(1)) - 1)))
    return one.select(*rows.columns, SLICE), two.select(*other.columns, SLICE)


def join_split(rows: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``other`` on ``key``, hot keys in slices."""
    one, two = split_keys(rows, other, key)
    return one.join(two, [key, SLICE], how).drop(SLICE)
