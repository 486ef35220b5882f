"""Streams equal their batch jobs for a replay split into micro-batches,
stopped half-way and resumed from the checkpoint."""

import json
import os

import duckdb
import pytest
from builders import header, leg, write_feed
from feed_files import shuffled_feeds, split_feeds
from helpers import trade_rows
from pyspark.sql import functions as F

from tradeflow.functions.time import iso_to_epoch_ms
from tradeflow.plans import audits, envelopes, trades
from tradeflow.plans.changes import header_changes, leg_changes
from tradeflow.schemas import LEG_COLUMNS
from tradeflow.sources.buckets import BucketStore
from tradeflow.sources.feeds import read_feed, stream_feed
from tradeflow.streaming import checks, merge, references, saved_state, tables

PARTS = 4


def norm(v):
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(df, cols=None):
    cols = sorted(cols or df.columns)
    return sorted((norm(r) for r in df.select(cols).collect()), key=repr)


@pytest.fixture(scope="module")
def replay(tmp_path_factory, odd):
    """Runs a streaming job in two sittings over the split odd-rows feeds."""
    base = tmp_path_factory.mktemp("feeds")

    def run(job, name, spark):
        src = str(base / name)
        work = str(base / f"{name}-work")
        split_feeds(odd, src, PARTS, upto=PARTS // 2)
        job(spark, src, work_dir=work, max_files_per_trigger=1)
        split_feeds(odd, src, PARTS)
        return job(spark, src, work_dir=work, max_files_per_trigger=1)

    return run


def test_merged_table_is_current_after_every_micro_batch(spark, odd, replay, tmp_path):
    assert trade_rows(replay(merge.stream_merge_trade_table, "merged", spark)) == trade_rows(trades.current_trades(spark, odd))
    src, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for parts in (1, 2, 3):
        shuffled_feeds(odd, src, 3, upto=parts)
        assert trade_rows(merge.stream_merge_trade_table(spark, src, work)) == trade_rows(trades.current_trades(spark, src))


def test_stream_from_a_saved_state_equals_a_full_replay(spark, odd, tmp_path):
    src, saved, work = (str(tmp_path / n) for n in ("feeds", "saved", "work"))
    cut = saved_state.last_position(spark, odd, iso_to_epoch_ms("2025-08-01T00:00:00Z"))
    saved_state.save_state(spark, lambda name: read_feed(spark, odd, name), saved, cut)
    for parts in (3, 4):
        split_feeds(odd, src, 4, upto=parts)
        got = saved_state.trades_from_state(spark, lambda name: stream_feed(spark, src, name, 1), saved, work)
    changed = {r.trade_id for c in (header_changes, leg_changes) for r in c(spark, odd).where(F.col("seq") > cut).select("trade_id").distinct().collect()}
    assert trade_rows(got) == trade_rows(trades.trade_records(spark, odd).where(F.col("tradeId").isin(changed)))


def test_a_stream_writes_only_the_changed_part_of_a_saved_state(spark, tmp_path):
    src, saved, work = (str(tmp_path / n) for n in ("feeds", "saved", "work"))
    write_feed(src, "header_feed", [header(n, n, "c", 1) for n in range(1, 21)] + [header(60, 2, "d", 3)])
    write_feed(src, "leg_feed", [leg(20 + n, n, n, "c", 1) for n in range(1, 21)] + [leg(50, 1, 99, "c", 2)])
    saved_state.save_state(spark, lambda name: read_feed(spark, src, name), saved, 40)
    before = BucketStore(spark, saved).state
    for name in ("one", "two"):  # any number of streams can start from it
        got = saved_state.trades_from_state(spark, lambda feed: stream_feed(spark, src, feed), saved, os.path.join(work, name))
        assert {r.tradeId: r.tradeLegs and [x.tradeLegId for x in r.tradeLegs] for r in got.collect()} == {1: [1, 99], 2: None}
    assert BucketStore(spark, saved).state == before
    after = BucketStore(spark, os.path.join(work, "two", "trades")).state["files"]["legs"]
    kept = [b for b, path in before["files"]["legs"].items() if after[b] == os.path.join(saved, path)]
    assert len(before["files"]["legs"]) - 2 <= len(kept) < len(before["files"]["legs"])


def test_audit_finds_the_altered_trade(spark, small, tmp_path):
    got = saved_state.audit_stream_state(spark, small, str(tmp_path))
    log = header_changes(spark, small).select("trade_id").union(leg_changes(spark, small).select("trade_id")).where("trade_id is not null").distinct()
    assert {r.status for r in got.select("status").distinct().collect()} == {"match"} and got.count() == log.count()
    entries = saved_state.read_state(spark, str(tmp_path / "checkpoint"))
    one, two, three = (r.trade_id for r in got.where("live_legs > 0 and header_seq is not null").orderBy("trade_id").limit(3).collect())
    altered = entries.where(F.col("trade_id") != two).withColumn(
        "payload", F.when((F.col("trade_id") == one) & ~F.col("is_header"), "{}").otherwise(F.col("payload"))).withColumn(
        "trade_id", F.when(F.col("trade_id") == three, -3).otherwise(F.col("trade_id")))
    found = saved_state.compare_states(entries, altered).where("status <> 'match'")
    assert {r.trade_id: r.status for r in found.collect()} == {one: "different", two: "missing", three: "missing", -3: "extra"}


def test_latest_tables_resume_equal_batch(spark, odd, replay):
    h = replay(tables.stream_latest_headers, "headers", spark)
    assert rows(h) == rows(trades.latest_headers(spark, odd).drop("tx_id"))
    legs = replay(tables.stream_latest_legs, "latest-legs", spark)
    expected = trades.latest_legs(spark, odd).select(
        "trade_leg_id", F.struct(*LEG_COLUMNS).alias("leg"), "op", "seq"
    )
    assert rows(legs) == rows(expected)


def test_broken_references_are_reported_and_withdrawn(spark, odd, tmp_path):
    src, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for parts in (1, 3):  # headers arrive after their legs, and older changes after newer ones
        shuffled_feeds(odd, src, 3, upto=parts)
        references.watch_references(spark, lambda name: stream_feed(spark, src, name, 1), odd, work)
    con = duckdb.connect()
    for name in ("header_feed", "leg_feed", "trade_type", "legal_entity", "commodity", "delivery_location", "currency", "uom"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    expected = con.sql(references.BROKEN_REFERENCES_SQL).fetchall()
    assert sorted(map(tuple, references.open_reports(spark, work).collect())) == sorted(expected)
    assert {r[2] for r in expected} >= {"trade_id"}


def test_an_empty_feed_routes_nothing(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/envelope_feed.parquet").limit(0).write.parquet(str(tmp_path / "envelope_feed.parquet"))
    assert checks.stream_route_changes(spark, str(tmp_path), str(tmp_path / "work")).count() == 0


def test_validation_and_envelopes_resume_equal_batch(spark, odd, replay):
    assert rows(replay(checks.stream_feed_validation, "validation", spark)) == rows(audits.feed_validation(spark, odd))
    assert rows(replay(checks.stream_unwrap_envelopes, "unwrap", spark)) == rows(envelopes.unwrap_envelopes(spark, odd))
    assert rows(replay(checks.stream_route_changes, "route", spark)) == rows(envelopes.route_changes(spark, odd))


def test_routed_changes_lie_in_one_folder_per_topic(spark, odd, tmp_path):
    checks.stream_route_changes(spark, odd, str(tmp_path))
    folders = [f for f in os.listdir(tmp_path / "sink") if "=" in f]
    assert folders and all(f.startswith("topic=") for f in folders)
