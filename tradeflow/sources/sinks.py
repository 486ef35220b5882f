"""Writers for job results.

Tables are replaced as a whole per run (``overwrite``).  ``write_kafka`` can
publish the records of :func:`tradeflow.streaming.publish.publish_trades` to a
Kafka topic (``spark-sql-kafka`` must be on the classpath; it is not exercised here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the new version of the parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to a Kafka topic (batch write)."""
    (
        df.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
