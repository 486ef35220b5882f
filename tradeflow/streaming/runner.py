"""Running a streaming job to the end of its input, and reading its sink."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.storage import list_names

BATCH_COLUMN = "batch_id"

# A query copies its session's settings when it starts.
QUERY_SETTINGS = {
    # State never expires, and state per map entry needs RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Progress is kept in memory for each micro-batch of a run, to be written at its end.
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
}


# With timers every micro-batch asks for another one, so a run to the end of the
# input takes only those with data: timers that are due fire in the next of them.
DRAIN_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@contextmanager
def query_settings(spark: SparkSession, extra: dict[str, str] | None = None) -> Iterator[None]:
    """Settings for the queries started inside the ``with`` block."""
    settings = QUERY_SETTINGS | (extra or {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def batch_folder_writer(path: str, partition_by: list[str] | None = None, wide_rows: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``path/batch_id=n``,
    replacing what an earlier attempt of the same batch wrote.  With
    ``partition_by`` those folders lie below one folder per value, as
    ``path/topic=t/batch_id=n``.  Readers hold a whole group of rows in memory, so
    ``wide_rows`` makes the groups of the files small."""
    options = {"parquet.block.row.count.limit": "100"} if wide_rows else {}

    def write(df: DataFrame, batch_id: int) -> None:
        if partition_by:
            numbered = df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").options(**options)
            numbered = numbered.option("partitionOverwriteMode", "dynamic")
            numbered.partitionBy(*partition_by, BATCH_COLUMN).parquet(path)
        else:
            df.write.mode("overwrite").options(**options).parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))

    return write


def start(
    df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    processing_time: str = "1 minute",
    name: str | None = None,
):
    """Start ``df`` as a continuously running query with a processing-time
    trigger; returns the ``StreamingQuery`` (stop it to end the job)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with query_settings(df.sparkSession):
        return writer.foreachBatch(process_batch).trigger(processingTime=processing_time).start()


def run_available(
    df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
):
    """Process everything available now, then stop.  Offsets and operator
    state are kept in ``checkpoint``; a second call resumes there."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with query_settings(df.sparkSession, DRAIN_SETTINGS):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_observed_metrics(spark: SparkSession, query, path: str) -> None:
    """Append the named observations of each micro-batch of ``query`` to a
    JSON table at ``path`` (one row per batch: batch id and metrics as JSON)."""
    import json

    rows = [
        (p.batchId, json.dumps({k: v.asDict() for k, v in p.observedMetrics.items()}))
        for p in query.recentProgress
        if p.observedMetrics
    ]
    if rows:
        spark.createDataFrame(rows, "batch_id long, metrics string").coalesce(1).write.mode("append").json(path)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch outputs of a sink folder, with their ``batch_id``."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if has_output(spark, path) else spark.createDataFrame([], schema)


def has_output(spark: SparkSession, path: str) -> bool:
    """Whether a sink folder holds at least one micro-batch output."""
    return any("=" in n for n in list_names(spark, path))


def folders(work_dir: str) -> tuple[str, str]:
    """(checkpoint folder, sink folder) of a job's work folder."""
    return os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "sink")
