"""Importance resampling: draw documents that look like a target collection.

Words, and runs of words, are hashed into a fixed number of buckets.  The
bucket counts of all documents and of the target texts give each bucket a gain,
the scaled logarithm of how much more common it is in the target.  A document
weighs the sum of its gains; adding Gumbel noise, which its id decides, and
taking the highest scores draws without replacement by weight.

The draw sorts nothing: counts over the stored scores narrow down the score of
the last document drawn, and among its ties the id.  Only the drawn documents
are then ordered.
"""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column
from tradeflow.session import reuse

# Bytes as words see them: A-Z in lower case, other ASCII but letters and digits as blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SCALE = 1000
CUTS = 15  # cut points counted by one job: four halvings at once
WEIGHED = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words."""
    runs = [words] + [map(b" ".join, zip(*[words[k:] for k in range(n)])) for n in range(2, longest + 1)]
    return np.fromiter(map(crc32, chain.from_iterable(runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket.  Tasks add up
    their own texts, so no more than one row per bucket and task is shuffled."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    found = feature_buckets(words_of(value.as_buffer().to_pybytes()), longest, buckets)
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    counted = texts.select(text).mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        total[row["bucket"]] = row["features"]
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's smoothed share in the target and in the source."""
    size, t_all, s_all = len(target), int(target.sum()), int(source.sum())
    ratios = (float((t + 1) * (s_all + size)) / float((s + 1) * (t_all + size)) for t, s in zip(target.tolist(), source.tolist()))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, keep: list[str], text: str = "text", longest: int = 1, out: str = "weighed") -> DataFrame:
    """``keep`` plus a struct of words, features and summed gains per document."""

    def make():
        def compute(texts: pa.Array) -> pa.Array:
            rows = np.zeros((len(texts), 3), np.int64)
            for i, value in enumerate(texts):
                if value.is_valid:
                    words = words_of(value.as_buffer().to_pybytes())
                    found = feature_buckets(words, longest, len(gains))
                    rows[i] = len(words), len(found), gains[found].sum()
            return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=WEIGHED.names)

        return compute

    return map_column(documents, text, keep, out, WEIGHED, make)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Scaled Gumbel noise from the first 32 bits of the SHA-256 of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value (from 1) of an integer column, and how many
    rows lie below it, by counting rows under ever closer cut points."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * k // (CUTS + 1) for k in range(1, CUTS + 1)} | {low})
        counts = rows.agg(*[F.count(F.when(F.col(column) <= c, 1)) for c in cuts]).first()
        for cut, count in zip(cuts, counts):
            if count >= n:
                high = cut
                break
            low, below = cut + 1, count
    return low, below


def last_drawn(rows: DataFrame, order: list[str], n: int) -> dict[str, int]:
    """The values of the ``n``-th row by the integer columns ``order``: the
    first column's value, then the next one's among its ties, and so on."""
    values = {}
    for column in order:
        value, below = nth_smallest(rows, column, n)
        values[column], n = value, n - below
        rows = rows.where(F.col(column) == value)
    return values


def up_to(values: dict[str, int]) -> Column:
    """Whether a row comes no later than ``values`` in their columns' order."""
    reached = F.lit(True)
    for column, value in reversed(values.items()):
        reached = (F.col(column) < value) | ((F.col(column) == value) & reached)
    return reached


def ranked(rows: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """Adds each row's place (from 1) by the columns ``order``.  Ranges of rows
    are numbered by one task each; the size of every range shifts the later ones."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = reuse(sliced.withColumn("__at", F.monotonically_increasing_id()), "ranges")
    part, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count("*").alias("__size"))
    before = F.coalesce(F.expr("sum(__size) over (order by __part rows between unbounded preceding and 1 preceding)"), F.lit(0))
    starts = F.broadcast(sizes.select("__part", before.alias("__before")))  # one row per range
    return stored.withColumn("__part", part).join(starts, "__part").withColumn(out, F.col("__before") + place + 1).drop("__at", "__part", "__before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             document: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, in
    proportion to how much they look like the ``target`` texts.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` (null
    for documents not drawn) of every document.  Equal scores are drawn by id, a missing id first;
    of rows that repeat an id and its score any may be the last one drawn.  A missing or empty text weighs 0 and
    is never drawn.  Without target texts, words that are rare among the
    documents weigh most.
    """
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(documents, text, longest, buckets))
    weighed = weigh(documents, gains, [document], text, longest).select(document, "weighed.*")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(document), seed))
    scored = scored.select("*", (-F.col("score")).alias("__first"), F.coalesce(F.col(document).cast("long"), F.lit(-(1 << 63))).alias("__id"),
                           F.monotonically_increasing_id().alias("__row"))
    scored = reuse(scored, "scores")
    able, order = F.col("n_words") >= min_words, ["__first", "__id", "__row"]
    draws = scored.where(able).count() * percent // 100
    chosen = able & up_to(last_drawn(scored.where(able), order, draws)) if draws else F.lit(False)
    columns = [document, "n_features", "weight", "score"]
    drawn = ranked(scored.where(chosen), order).select(*columns, "rank")
    return drawn.unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))
