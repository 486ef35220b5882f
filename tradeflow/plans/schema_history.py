"""Decoding of change feeds by the schema in force, learned from the feeds.

No field is declared beforehand.  A field is in force from the first offset whose
change holds it, so a column added to the database arrives without a new
release, as a typed column of its topic's table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json import json_object, text, unwrapped_object
from tradeflow.operators.encode import JSON_WITH_NULLS
from tradeflow.plans.changes import HEADER_FEED, LEG_FEED
from tradeflow.session import new_work_dir, reuse
from tradeflow.sources.feeds import read_feeds


def change_objects(feed: DataFrame) -> DataFrame:
    """``topic``, ``seq`` and the fields of each change as given.  A value
    that is no JSON object fails the job; repeated deliveries count once."""
    once = feed.where("value is not null").dropDuplicates(["topic", "partition", "offset"])
    fields = F.from_json(unwrapped_object(json_object(text("value"))), "map<string,variant>", {"mode": "FAILFAST"})
    return once.select("topic", F.col("offset").alias("seq"), fields.alias("fields"))


def schema_history(changes: DataFrame) -> DataFrame:
    """One row per topic and field: the offset it is in force from, the
    version of the schema that brought it, and the type that holds all its values."""
    held = changes.select("topic", "seq", F.explode("fields").alias("field", "value"))
    fields = held.groupBy("topic", "field").agg(F.min("seq").alias("first_seq"), F.schema_of_variant_agg("value").alias("type"))
    version = F.expr("cast(dense_rank() over (partition by topic order by first_seq) as int)")
    kind = F.when(F.col("type").isin("VOID", "VARIANT") | F.col("type").rlike("^(OBJECT|ARRAY)"), "STRING").otherwise(F.col("type"))
    return fields.select("topic", version.alias("version"), "first_seq", "field", kind.alias("type"))


def decode_by_history(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Each change with the version in force and a JSON object of exactly its fields."""
    known = history.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("first_seq", "version", "field"))).alias("known"))
    dated = changes.join(F.broadcast(known), "topic")  # one row per topic
    dated = dated.withColumn("known", F.filter("known", lambda f: f["first_seq"] <= F.col("seq")))
    row = F.map_from_arrays(F.col("known.field"), F.transform("known.field", lambda f: F.try_element_at("fields", f)))
    return dated.select("topic", "seq", F.array_max("known.version").alias("schema_version"), F.to_json(row, JSON_WITH_NULLS).alias("row"))


def typed_table(changes: DataFrame, history: DataFrame, topic: str) -> DataFrame:
    """The changes of a topic with a typed column for every field it ever had."""
    fields = history.where(F.col("topic") == topic).orderBy("first_seq", "field").collect()  # one row per field
    columns = [F.try_variant_get(F.try_element_at("fields", F.lit(f["field"])), "$", f["type"]).alias(f["field"]) for f in fields]
    return changes.where(F.col("topic") == topic).select("seq", *columns)


def decode_by_schema_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode both change feeds by their own history.  Under ``out`` lie the
    ``schema_history`` and a table ``topic=...`` per topic."""
    out = out or new_work_dir(spark, "schema-history")
    changes = reuse(change_objects(read_feeds(spark, data_dir, (HEADER_FEED, LEG_FEED))), "change-objects")
    path = os.path.join(out, "schema_history")
    schema_history(changes).write.mode("overwrite").parquet(path)
    history = spark.read.parquet(path)
    for row in history.select("topic").distinct().collect():
        typed_table(changes, history, row["topic"]).write.mode("overwrite").parquet(os.path.join(out, f"topic={row['topic']}"))
    return decode_by_history(changes, history)
