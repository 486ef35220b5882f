"""Session settings and shared folders for jobs.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the session's ``spark.checkpoint.dir``, which on a cluster names a
folder every executor can reach.  Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; AQE re-plans joins and shuffles at run time
# and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tradeflow", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    unset, a local-mode session gets a new temporary folder; a cluster session
    must name a shared one, so this raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tradeflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tradeflow", f"{name}-{uuid.uuid4().hex[:12]}")


def reuse(df, name: str = "shared"):
    """Write ``df`` once as a parquet table under the shared checkpoint folder
    and return a reader of it: the lineage is cut, the table is computed a
    single time, and the branches of a plan that read it prune its columns
    instead of decoding the feeds again.  The folder goes when the session's
    process ends."""
    path = new_work_dir(df.sparkSession, name)
    spark = df.sparkSession
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)


@contextmanager
def stored(df, name: str = "shared") -> Iterator:
    """``df`` written once like ``reuse``, for jobs that run inside the
    ``with`` block: the folder goes at its end, which frees its space for the
    steps that follow."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
