"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is scaled to length one, padded, turned by a fixed random rotation
and kept as the signs of its coordinates, one bit each, with its length and its
inner product with those signs.  The signs alone estimate the inner product of
the vector with any other.  The error of the estimate has a known spread, so a
query compares its own vector only with those whose estimate, plus a bound of the
error, reaches the nearest found so far.

Queries and vectors meet block by block, so a task holds one block of each.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROTATION_SEED = 7
ERROR_SPREAD = 3.0  # standard deviations of the estimate's error that are allowed for
QUERY_BLOCK, VECTOR_BLOCK = 65_536, 16_384  # rows a task holds of each, about
SCAN_QUERIES, SCAN_VECTORS = 1_024, 4_096  # estimated at once
CODES = "bits binary, length double, agreement double"


def code_bits(dimensions: int) -> int:
    """Two bits a dimension, in whole bytes: padding sharpens the estimate."""
    return -(-2 * dimensions // 8) * 8


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """The first ``dimensions`` rows of a random rotation, the same in every task."""
    noise = np.random.default_rng(ROTATION_SEED).standard_normal((code_bits(dimensions), dimensions))
    return np.ascontiguousarray(np.linalg.qr(noise)[0].T)


def signs(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def encode(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Adds the code of each usable vector: ``bits``, its ``length``, and the
    ``agreement`` of its direction with its signs (their inner product).  Vectors
    may differ in their number of dimensions."""
    names, place = vectors.columns, vectors.columns.index(vector)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema) + ", " + CODES

    def run(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(place))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                rows = matrix(part.column(place))
                lengths = np.linalg.norm(rows, axis=1)
                turned = (rows / lengths[:, None]) @ rotation(size)
                bits = np.packbits(turned > 0, axis=1)
                agreement = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
                codes = [pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(lengths), pa.array(agreement)]
                yield pa.RecordBatch.from_arrays([*part.columns, *codes], [*names, "bits", "length", "agreement"])

    return vectors.where(usable(F.col(vector))).mapInArrow(run, schema)


def one_row_per_id(block: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Ids in order and their rows; of rows that share an id the least vector."""
    order = pc.sort_indices(block, [("id", "ascending")])
    ids = block.column("id").take(order).to_numpy()
    if (ids[1:] == ids[:-1]).any():
        least = {}
        for place in order.to_pylist():
            key, vector = block.column("id")[place].as_py(), block.column("vector")[place].as_py()
            if key not in least or vector < least[key][0]:
                least[key] = vector, place
        ids, order = np.array(list(least)), pa.array([place for _, place in least.values()])
    return ids, block.take(order)


def nearest_in_block(queries: pa.Table, vectors: pa.Table, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's ``count`` nearest vectors."""
    query_ids, queries = one_row_per_id(queries)
    ids, vectors = one_row_per_id(vectors)
    q, v = matrix(queries.column("vector").combine_chunks()), matrix(vectors.column("vector").combine_chunks())
    bits = np.frombuffer(b"".join(vectors.column("bits").to_pylist()), np.uint8).reshape(len(v), -1)
    length, agreement = vectors.column("length").to_numpy(), vectors.column("agreement").to_numpy()
    width = bits.shape[1] * 8
    scale = (length / agreement / math.sqrt(width)).astype(np.float32)
    # An estimate misses by the part of the query that the signs see beside the vector.
    slack = (ERROR_SPREAD * length * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / math.sqrt(width - 1)).astype(np.float32)
    found = []
    for start in range(0, len(q), SCAN_QUERIES):
        some = q[start:start + SCAN_QUERIES]
        turned = (some @ rotation(q.shape[1])).astype(np.float32)
        norms = np.linalg.norm(some, axis=1).astype(np.float32)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))  # query, vector, score
        reached = np.full(len(some), -np.inf)
        for at in range(0, len(v), SCAN_VECTORS):
            stop = min(at + SCAN_VECTORS, len(v))
            estimates = turned @ signs(bits[at:stop]).T * scale[at:stop]
            errors = norms[:, None] * slack[at:stop]
            own = query_ids[start:start + len(some), None] == ids[at:stop]
            if stop - at > count + 1:  # at least ``count`` others lie above their least likely score
                least = np.partition(np.where(own, -np.inf, estimates - errors), -count, axis=1)[:, -count]
                floor = np.maximum(reached, least)
            else:
                floor = reached
            rows, columns = np.nonzero((estimates + errors >= floor[:, None]) & ~own)
            scores = np.concatenate([(some[rows[k:k + 100_000]] * v[at + columns[k:k + 100_000]]).sum(axis=1) for k in range(0, len(rows), 100_000)] or [np.empty(0)])
            best = tuple(np.concatenate(pair) for pair in zip(best, (rows, at + columns, scores)))
            order = np.lexsort((best[1], -best[2], best[0]))
            best = tuple(b[order] for b in best)
            place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
            best = tuple(b[place < count] for b in best)
            last = np.searchsorted(best[0], np.arange(len(some)), side="right") - 1
            full = np.bincount(best[0], minlength=len(some)) == count
            reached[full] = best[2][last[full]]
        found.append((query_ids[start + best[0]], ids[best[1]], best[2]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product.  Equal scores are ranked by id.

    A row is no neighbour of rows with its own id.  Vectors that are missing,
    zero or hold missing or infinite components take no part, nor do rows
    without an id; of rows that share an id the least vector counts.  Vectors
    are only compared with those of as many dimensions.
    """

    def rows(table: DataFrame) -> DataFrame:
        return table.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"))

    def blocks(table: DataFrame, size: int) -> int:
        return max(1, -(-table.count() // size))

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    vector_blocks, query_blocks = blocks(vectors, VECTOR_BLOCK), blocks(queries, QUERY_BLOCK)
    coded = encode(rows(vectors)).withColumn("size", F.size("vector")).withColumn("v", block(vector_blocks)).withColumn("q", each(query_blocks))
    asked = rows(queries).where(usable(F.col("vector"))).withColumn("size", F.size("vector")).withColumn("q", block(query_blocks)).withColumn("v", each(vector_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, nearest_in_block(left, right, count)))))

    keys = ["size", "q", "v"]
    found = asked.groupBy(*keys).cogroup(coded.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
