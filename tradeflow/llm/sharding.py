"""Uniform random shards of exact size through a communication matrix.

The rows are stored once with their position (partition and place in it).  For
each stored partition a row of the communication matrix says how many of its
rows go to each shard.  The matrix has the distribution that a uniform shuffle
of all rows would give (multivariate hypergeometric), and its column sums are
the shard sizes, so these are exact.  Rows take shards by a random permutation
within their partition, are exchanged, and are permuted again within the shard.

A task draws its matrix row by halving the range of partitions again and
again; tasks share the seeds of the halvings, so the rows agree although
nobody holds the whole matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import reuse

PLACE_BITS = 33  # monotonically_increasing_id: partition above, place below


def hypergeometric(rng: np.random.Generator, marked: int, rest: int, drawn: int) -> int:
    """How many of ``drawn`` items out of ``marked + rest`` are marked ones.

    Inverts the distribution within 12 standard deviations of its mean (all of
    it for small numbers), so populations may exceed numpy's limit of 10**9.
    """
    total = marked + rest
    low, high = max(0, drawn - rest), min(marked, drawn)
    if low == high:
        return low
    mean = drawn * marked / total
    width = 12 * np.sqrt(mean * rest / total * (total - drawn) / max(1, total - 1)) + 12
    low, high = max(low, int(mean - width)), min(high, int(mean + width) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(marked - k) + np.log(drawn - k) - np.log(k + 1) - np.log(rest - drawn + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def split(rng: np.random.Generator, quotas: np.ndarray, drawn: int) -> np.ndarray:
    """The part of each shard's quota that a random ``drawn`` of all rows fill."""
    taken, rest = np.zeros_like(quotas), int(quotas.sum())
    for shard, quota in enumerate(quotas.tolist()):
        rest -= quota
        taken[shard] = hypergeometric(rng, quota, rest, drawn)
        drawn -= int(taken[shard])
    return taken


def matrix_row(before: np.ndarray, index: int, shards: int, seed: int) -> np.ndarray:
    """Row ``index`` of the communication matrix; ``before`` has the number of
    rows before each partition, and the total last."""
    total, low, high = int(before[-1]), 0, len(before) - 1
    quotas = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = split(np.random.default_rng([seed, low, high]), quotas, int(before[middle] - before[low]))
        if index < middle:
            quotas, high = left, middle
        else:
            quotas, low = quotas - left, middle
    return quotas


def shard_rows(df: DataFrame, shards: int, seed: int = 0, rows_per_slice: int = 200_000) -> DataFrame:
    """``df`` with columns ``shard`` (0 to ``shards - 1``) and ``slot``, the
    row's random place in its shard, gapless from 0.

    Shard sizes differ by one row at most, whatever the rows hold: nulls and
    repeated rows count like others.  With fewer rows than shards the last
    shards stay empty.  Columns of ``df`` with the two names are replaced.
    """
    rows = df.drop("shard", "slot")
    names = rows.columns
    stored = reuse(rows.select(F.monotonically_increasing_id().alias("__place"), F.struct(*[rows[c] for c in names]).alias("__row")), "shard-input")
    sizes = sorted(stored.groupBy(F.shiftright("__place", PLACE_BITS)).count().collect())
    parts = np.array([p for p, _ in sizes], dtype=np.int64)
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).astype(np.int64)
    slices = int(before[-1]) // shards // rows_per_slice + 1

    drawn: dict[int, np.ndarray] = {}  # the last few partitions of a task

    def order(index: int) -> np.ndarray:
        if index not in drawn:
            if len(drawn) == 4:
                drawn.clear()
            labels = np.repeat(np.arange(shards, dtype=np.int32), matrix_row(before, index, shards, seed))
            drawn[index] = np.random.default_rng([seed, index]).permutation(labels)
        return drawn[index]

    @F.pandas_udf("int")
    def shard_of(place: pd.Series) -> pd.Series:
        part, row = place.to_numpy() >> PLACE_BITS, place.to_numpy() & ((1 << PLACE_BITS) - 1)
        out = np.empty(len(place), dtype=np.int32)
        for p in np.unique(part):
            here = part == p
            out[here] = order(int(np.searchsorted(parts, p)))[row[here]]
        return pd.Series(out)

    # The second permutation sorts a shard by a random key.  Its leading part
    # cuts the shard into slices, so a shard of any size is many tasks' work.
    draw = F.xxhash64("__place", F.lit(seed))
    placed = stored.withColumn("shard", shard_of("__place")).withColumn("__slice", F.pmod(draw, F.lit(slices)).cast("int"))
    counts = placed.groupBy("shard", "__slice").count()
    offsets = counts.select("shard", "__slice", (F.expr("sum(count) over (partition by shard order by __slice)") - F.col("count")).alias("__before"))
    within = F.expr(f"row_number() over (partition by shard, __slice order by xxhash64(__place, {seed} + 1), __place)")
    ranked = placed.withColumn("__rank", within).join(offsets, ["shard", "__slice"])
    return ranked.select("__row.*", "shard", (F.col("__before") + F.col("__rank") - 1).cast("long").alias("slot"))
