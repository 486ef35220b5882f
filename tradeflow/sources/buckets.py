"""Tables kept in hash buckets, of which an update replaces only some.

A store holds one or more datasets, each cut into the same buckets by a hash
of the key.  An update writes new files for the buckets it touches and then a
manifest that names the files of every bucket.  The manifest appears in one step,
so readers see the store before or after an update and never in between.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.storage import delete_folder, list_names, read_text, write_text

BUCKET = "bucket"


class BucketStore:
    """The store at ``path``; ``buckets`` counts only for a new one.

    Choose it so that a bucket is a file of a few hundred megabytes at most:
    that is what the smallest update rewrites.  Files that no manifest but old
    ones names are deleted one update later if this object wrote them, so a
    reader has the time between two updates to finish.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        manifests = sorted(n for n in list_names(spark, os.path.join(path, "manifests")) if n.endswith(".json"))
        if manifests:
            self.state = json.loads(read_text(spark, os.path.join(path, "manifests", manifests[-1])))
        else:
            self.state = {"version": 0, "buckets": buckets, "files": {}, "note": None}
        self.made: set[str] = set()
        self.replaced: list[str] = []

    @property
    def note(self):
        """What the last update left as its note, such as a log position."""
        return self.state["note"]

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.state["buckets"])).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets in which some rows lie, no more than the store has."""
        return [r[0] for r in rows.select(self.bucket_of(key)).distinct().collect()]

    def start_from(self, other: BucketStore) -> None:
        """Make this new store begin with the contents of another one.  Their files
        are read where they are and stay there; updates write new ones here."""
        files = {d: {b: os.path.join(other.path, p) for b, p in paths.items()} for d, paths in other.state["files"].items()}
        self.state = {**other.state, "files": files}

    def read(self, dataset: str, schema, buckets: list[int] | None = None) -> DataFrame:
        """A dataset, or only some of its buckets."""
        files = self.state["files"].get(dataset, {})
        return self.read_files([p for b, p in files.items() if buckets is None or int(b) in buckets], schema)

    def read_files(self, paths: Iterable[str | None], schema) -> DataFrame:
        """Files of the store by path, such as those of buckets not published yet."""
        found = [os.path.join(self.path, p) for p in paths if p]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*found)

    def replace(self, dataset: str, rows: DataFrame, key: str, buckets: list[int]) -> dict[str, str | None]:
        """Write new contents of ``buckets``; readers see them after :meth:`publish`."""
        folder = os.path.join(dataset, f"version={self.state['version'] + 1}")
        by_bucket = rows.withColumn(BUCKET, self.bucket_of(key)).repartition(len(buckets), BUCKET)
        by_bucket.write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(self.path, folder))
        written = set(list_names(self.spark, os.path.join(self.path, folder)))
        return {str(b): os.path.join(folder, f"{BUCKET}={b}") if f"{BUCKET}={b}" in written else None for b in buckets}

    def publish(self, updates: Mapping[str, dict[str, str | None]], note=None) -> None:
        """Make the new buckets of all datasets current at once."""
        files = {d: dict(paths) for d, paths in self.state["files"].items()}
        old = []
        for dataset, paths in updates.items():
            current = files.setdefault(dataset, {})
            for bucket, path in paths.items():
                if bucket in current:
                    old.append(current.pop(bucket))
                if path:
                    current[bucket] = path
                    self.made.add(path)
        version = self.state["version"] + 1
        state = {"version": version, "buckets": self.state["buckets"], "files": files, "note": note}
        write_text(self.spark, os.path.join(self.path, "manifests", f"{version:012d}.json"), json.dumps(state))
        self.state = state
        for path in self.replaced:
            delete_folder(self.spark, os.path.join(self.path, path))
        self.replaced = [p for p in old if p in self.made]
