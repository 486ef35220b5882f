"""Feed and table readers.

A data folder holds one parquet dataset per table (``<folder>/<name>.parquet``).
Feed tables have the columns of Spark's Kafka source, so the same jobs run on
``spark.readStream.format("kafka")`` in deployment; only the reader changes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import FEED_SCHEMA
from tradeflow.sources.storage import is_file

# Gives the stream of a feed by its table name, from any source with the feed columns.
Reader = Callable[[str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a Kafka-shaped feed from its first offset, declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Union of several feed tables (all share the feed schema)."""
    frames = [read_feed(spark, data_dir, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a feed stored as parquet files.

    ``source_dir`` either holds ``<name>.parquet`` (a file or a folder of part
    files) or is itself the folder of part files when ``name`` is empty.  Files
    are taken oldest first, so a folder that receives feed files in log order
    is replayed in that order.  In deployment replace this by
    ``readStream.format("kafka").option("startingOffsets", "earliest")``.
    """
    path = table_path(source_dir, name) if name else source_dir
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A single-file table: stream the folder, restricted to that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
