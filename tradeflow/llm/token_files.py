"""Token files: ids by frequency rank in one to four bytes.

Frequent ids get small ranks, so most take a single byte.  The byte counts lie
apart from the bytes: a control byte holds those of four ids, two bits each,
and a table of 256 entries decodes it.  The files are Parquet with a row for
each document, in ascending order of id, written and committed by Spark, so
they can live in any store.  ``ranks`` beside them lists the ids by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import byte_rows, map_column, ragged, row_bytes, slices
from tradeflow.llm.byte_pairs import default_tokenizer, id_table
from tradeflow.llm.chunks import clean, spaced_chunks
from tradeflow.session import reuse, stored

# Byte counts of the four ids that each control byte describes.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
PACKED = "document long, n_tokens long, control binary, data binary"
STORED = f"part int, first long, {PACKED}"


def token_ids(df: DataFrame, keep: list[str], text: str = "text", out: str = "ids", end: int = 2, tokenizer: str | None = None,
              as_bytes: bool = False) -> DataFrame:
    """``keep`` columns and ``out``, the ids of ``text`` and ``end`` after them.
    A null text reads as empty.

    ``as_bytes`` gives each list as its little-endian 32-bit numbers, which
    Spark stores and moves at a fraction of an array's cost.
    """
    path = tokenizer or default_tokenizer()

    def make():
        table = id_table(path)

        def compute(texts: pa.Array) -> pa.Array:
            ids, counts = table.encode(*spaced_chunks(clean(texts)))
            ended = np.insert(ids, np.cumsum(counts), end)
            return byte_rows(ended.astype("<u4").view(np.uint8), 4 * np.cumsum(counts + 1)) if as_bytes else ragged(ended, counts + 1, pa.int32())

        return compute

    return map_column(df, text, keep, out, T.BinaryType() if as_bytes else T.ArrayType(T.IntegerType()), make)


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes of lists of ``counts`` numbers, and each number's place
    when every list begins a new control byte."""
    controls = -(-counts // 4)
    shift = 4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts)
    return controls, np.arange(counts.sum()) + np.repeat(shift, counts)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of lists of unsigned numbers below 2**32,
    which take ``counts`` consecutive ``values`` each."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    controls, place = places(counts)
    codes = np.zeros(4 * controls.sum(), np.uint8)
    codes[place] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ends = np.concatenate([[0], np.cumsum(extra + np.int64(1))])[np.cumsum(counts)]
    return byte_rows(control, np.cumsum(controls)), byte_rows(data, ends)


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The numbers of all lists, one list after another."""
    sizes = SIZES[row_bytes(control)[0]].ravel()[places(counts)[1]]
    out = np.zeros((len(sizes), 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = row_bytes(data)[0]
    return out.view("<u4").ravel()


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in column ``ids`` of ``encoded``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                seen = np.bincount(row_bytes(part.column(0))[0].view("<u4"), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] + 1 for r in rows), default=0), np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


def pack_rows(encoded: DataFrame, by_rank: np.ndarray) -> DataFrame:
    """``document`` and its packed ranks for each row of ``encoded``."""
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, sizes = row_bytes(part.column(1))
                n_tokens = sizes.astype(np.int64) // 4
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_tokens), *pack(rank[data.view("<u4")], n_tokens)], ["document", "n_tokens", "control", "data"])

    return encoded.mapInArrow(packed, PACKED)


def write_token_files(df: DataFrame, path: str, document: str = "doc_id", ids: str = "ids") -> None:
    """Write the documents of ``df`` (``ids`` as bytes, see ``token_ids``)
    below ``path``, ordered by ``document`` with nulls first.

    Rows that repeat a document stay apart, ordered by a hash of their ids, so
    that many tasks can share them.  Null ids read as none.  The table of ranks
    has an entry for each id in use, so the vocabulary bounds it.
    """
    encoded = df.select(F.col(document).cast("long").alias("document"), F.coalesce(ids, F.lit(b"")).alias("ids"))
    with stored(encoded, "token-ids") as encoded:
        counts = id_counts(encoded)
        by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
        # Stored before the exchange, whose sampling would pack all rows once more.
        packed = reuse(pack_rows(encoded, by_rank), "packed-ids")
    df.sparkSession.createDataFrame([(by_rank.tolist(),)], "ids array<int>").coalesce(1).write.parquet(f"{path}/ranks")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column(1).to_numpy()
            ends = first + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), part, np.int32)), pa.array(ends - counts), *batch.columns], ["part", "first", *batch.schema.names])
            first = int(ends[-1]) if len(ends) else first

    tie = F.xxhash64("data")
    ordered = packed.repartitionByRange("document", tie).sortWithinPartitions("document", tie, "data")
    ordered.mapInArrow(placed, STORED).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str, document: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The documents below ``path``: ``document``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, unless left out, ``ids``."""
    by_rank = np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], dtype="<u4")
    stored = spark.read.schema(STORED).parquet(f"{path}/documents")
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", F.expr("sum(size) over (order by part) - size").alias("before"))  # a row for each file
    names = [document, "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 4):
                documents, start, counts, control, data = part.columns
                sizes = counts.to_numpy()
                ids = by_rank[unpack(control, data, sizes)]
                ends = np.cumsum(sizes).tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
                columns = [documents, start, counts, pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [ragged(ids.astype(np.int32), sizes, pa.int32()) for _ in range(with_ids)], names)

    schema = f"`{document}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = stored.join(F.broadcast(before), "part").select("document", F.col("first") + F.col("before"), "n_tokens", "control", "data")
    return rows.mapInArrow(unpacked, schema)
