"""Tables copied while they change, and columns that appear on the way."""

import json
import random

import pytest
from feed_files import shuffled_feeds
from pyspark.sql import functions as F

from tradeflow.plans import schema_history as history
from tradeflow.plans.changes import header_changes, leg_changes
from tradeflow.schemas import FEED_SCHEMA
from tradeflow.sources.feeds import read_feeds, stream_feed
from tradeflow.streaming import topics
from tradeflow.streaming.handover import copy_and_follow, table_changes


@pytest.mark.parametrize("seed", [1, 2])
def test_replica_equals_the_tables_however_reads_and_changes_interleave(spark, odd, tmp_path, seed):
    rng = random.Random(seed)
    changes = table_changes(header_changes(spark, odd), leg_changes(spark, odd)).dropDuplicates(["position"]).toPandas().sort_values("position")
    positions = changes.position.tolist()
    start = positions[len(positions) // 3]

    def tables(position):
        latest = changes[changes.position <= position].drop_duplicates(["source_table", "record_id"], keep="last")
        return latest[latest.op != "d"][["source_table", "record_id", "row"]]

    def read_chunk(number):
        low, seen = sorted(rng.choices([p for p in positions if p >= start], k=2))
        rows = tables(seen)
        return low, spark.createDataFrame(rows[rows.record_id % 3 == number], "source_table string, record_id long, row string")

    src, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for parts in (1, 2):  # stopped half-way; changes arrive in any order
        shuffled_feeds(odd, src, 2, upto=parts)
        got = copy_and_follow(spark, lambda name: stream_feed(spark, src, name), start, read_chunk, 3, work, buckets=4)
    last = changes[changes.position > start].groupby(["source_table", "record_id"]).position.max().to_dict()
    expected = {(r.source_table, r.record_id, r.row, last.get((r.source_table, r.record_id))) for r in tables(positions[-1]).itertuples()}
    assert {tuple(r) for r in got.collect()} == expected


def feed(spark, rows):
    """Records with the given JSON values, all made up."""
    made = [(b"{}", None if v is None else bytearray(v.encode()), topic, 0, offset, None) for topic, offset, v in rows]
    return spark.createDataFrame(made, FEED_SCHEMA)


def test_fields_are_in_force_from_their_first_offset(spark):
    changes = history.change_objects(feed(spark, [
        ("a", 5, '{"id": 2, "new": null}'), ("a", 3, '{"id": 1, "price": "1.50"}'), ("a", 3, '{"id": 1, "price": "1.50"}'), ("a", 7, '{"New": 1.5, "x": {"y": [1]}}'),
        ("a", 8, '{"schema": {}, "payload": {"id": 3, "new": true}}'), ("a", 9, None), ("b", 1, '{"id": 12345678901}'), ("b", 2, "{}")]))
    learned = history.schema_history(changes)
    got = {(r.topic, r.seq): (r.schema_version, json.loads(r.row)) for r in history.decode_by_history(changes, learned).collect()}
    assert got == {
        ("a", 3): (1, {"id": 1, "price": "1.50"}), ("a", 5): (2, {"id": 2, "price": None, "new": None}),
        ("a", 7): (3, {"id": None, "price": None, "new": None, "New": 1.5, "x": {"y": [1]}}),
        ("a", 8): (3, {"id": 3, "price": None, "new": True, "New": None, "x": None}),
        ("b", 1): (1, {"id": 12345678901}), ("b", 2): (1, {"id": None})}
    with pytest.raises(Exception, match="not a JSON object"):
        history.change_objects(feed(spark, [("a", 1, "[1]")])).collect()


def test_added_columns_are_typed_and_null_before_they_begin(spark, small, tmp_path):
    got = history.decode_by_schema_history(spark, small, str(tmp_path))
    assert got.count() == header_changes(spark, small, distinct=True).count() + leg_changes(spark, small, distinct=True).count()
    headers = spark.read.parquet(str(tmp_path / "topic=etrm.public.trade_header"))
    assert dict(headers.dtypes)["trade_id"] == "bigint" and dict(headers.dtypes)["confirm_status"] == "string"
    first = spark.read.parquet(str(tmp_path / "schema_history")).where("field = 'confirm_status'").first()
    assert first.version == 2 and headers.where((F.col("seq") < first.first_seq) & F.col("confirm_status").isNotNull()).count() == 0


def test_topics_that_appear_later_are_followed_from_their_first_record(spark, odd, tmp_path):
    src, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for parts in (1, 3):
        shuffled_feeds(odd, src, 3, upto=parts)
        got = topics.stream_topics_by_pattern(spark, src, work, max_files_per_trigger=1)
    feeds = read_feeds(spark, odd, topics.ALL_FEEDS).where(F.col("topic").startswith("etrm.public.trade"))
    assert got.exceptAll(feeds).count() == 0 and feeds.exceptAll(got).count() == 0
