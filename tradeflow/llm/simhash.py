"""Near-duplicates by SimHash fingerprints and covering masks.

A 64-bit fingerprint has a bit for each bit position that is set in over half
the shingle hashes.  Texts link when their fingerprints differ in few bits.
Masks built from a small linear code cover every such pair: bit ``i`` has a
code word ``1 + i mod 15`` (for a radius of 3), and mask ``v`` keeps the bits
whose word has an odd product with ``v``.  Any three words leave some ``v``
orthogonal to all, so that mask keeps none of the differing bits and the two
fingerprints share a bucket there.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column
from tradeflow.llm.components import components
from tradeflow.llm.hot_keys import join_split
from tradeflow.session import reuse

BITS = 64
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of ``text``: A-Z lower-cased, words cut at ASCII white space."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])], dtype="<u8")
    half = len(hashes) // 2
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        rows = hashes[start:start + 8192].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits > half, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, keep: list[str], text: str = "text", out: str = "bits", shingle_words: int = 3) -> DataFrame:
    """``keep`` columns and ``out``, the fingerprint as a signed long (a null
    or wordless text has 0)."""
    def make():
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(np.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64))

        return compute

    return map_column(df, text, keep, out, T.LongType(), make)


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits set in ``free``; any ``radius`` of those bits are
    all left out of some mask."""
    size = (1 << (radius + 1)) - 1
    bits = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << bit for i, bit in enumerate(bits) if (1 + i % size & v).bit_count() % 2) for v in range(1, size + 1)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (mask, key) in sorted rows, a tree for each
    group that is linked within its run."""
    def links(mask: np.ndarray, key: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        at, lag = np.arange(len(bits)), 1
        while True:
            at = at[at + lag < len(bits)]
            at = at[(mask[at] == mask[at + lag]) & (key[at] == key[at + lag])]
            if not len(at):
                break
            near = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= radius]
            left.append(near)
            right.append(near + lag)
            lag += 1
        a, b = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (left, right))
        best = node.copy()
        while True:
            was = best.copy()
            np.minimum.at(best, a, best[b])
            np.minimum.at(best, b, best[a])
            if np.array_equal(was, best):
                break
        linked = best != node
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(best[linked])], ["node", "to"])

    held: list[np.ndarray] | None = None
    for batch in batches:
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        now[2] = now[2].view(np.uint64)
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        same = (now[0] == now[0][-1]) & (now[1] == now[1][-1]) if len(now[0]) else np.zeros(0, bool)
        last = len(same) - int(same.sum())
        held = [x[last:] for x in now]
        yield links(*[x[:last] for x in now])
    if held is not None:
        yield links(*held)


def near_links(points: DataFrame, radius: int, bucket_limit: int = 1000) -> DataFrame:
    """Links (``node``, ``to``) that connect all ``points`` (distinct ``bits``,
    ``node``) within ``radius`` bits, directly or through others.

    A bucket of more than ``bucket_limit`` points is split by covering masks
    over the bits that its own mask left out, and so on; after three splits
    the free bits are so few that any bucket is small.  So no bucket is too
    large for a task, and none loses a link.
    """
    found, masks = [], [0]
    crowded = points.select(F.lit(0).alias("mask"), "bits", "node")
    for level in range(3):
        masks = [used | mask for used in masks for mask in covering_masks(~used & ((1 << BITS) - 1), radius)]
        ways = (1 << (radius + 1)) - 1  # mask m is split into masks m * ways and the next ones
        finer = F.explode(F.sequence(F.col("mask") * ways, F.col("mask") * ways + ways - 1))
        kept = F.get(F.lit([signed(m) for m in masks]).cast("array<long>"), F.col("mask"))
        dealt = crowded.select(finer.alias("mask"), "bits", "node").select("mask", F.col("bits").bitwiseAND(kept).alias("key"), "bits", "node")
        full = None
        if level < 2:
            full = reuse(dealt.groupBy("mask", "key").count().where(F.col("count") > bucket_limit).select("mask", "key"), "buckets")
            full = full if full.take(1) else None
        small = dealt if full is None else dealt.join(full, ["mask", "key"], "left_anti")
        found.append(small.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(
            lambda batches: bucket_links(batches, radius), "node long, to long"))
        if full is None:
            break
        crowded = dealt.join(full, ["mask", "key"], "left_semi").select("mask", "bits", "node")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(df: DataFrame, node: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``node``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of ``radius`` bits or less, itself
    included.

    Rows with a null id keep their fingerprint, link nothing and have no
    component.  Rows that repeat an id are taken one by one, each by its own
    text.  Columns besides the two are not read.
    """
    prints = reuse(fingerprints(df, [node], text, "bits", shingle_words).withColumnRenamed(node, "node"), "fingerprints")
    points = prints.where("node is not null").groupBy("bits").agg(F.min("node").alias("node"))
    found = components(near_links(points, radius))
    labels = points.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    out = join_split(prints, labels, "bits", "left")  # copies of one text share their bits
    return out.select(F.col("node").alias(node), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                      F.when(F.col("node").isNotNull(), F.col("component")).alias("component_id"))

