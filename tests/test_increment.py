"""Incremental merge against a full rebuild."""

import pytest
from helpers import trade_rows

from tradeflow.functions.time import iso_to_epoch_ms
from tradeflow.operators.increment import read_trades
from tradeflow.plans import increment, trades
from tradeflow.sources.buckets import BucketStore


@pytest.mark.parametrize("split", ["2025-10-01T00:00:00Z", "2025-03-15T00:00:00Z"])
def test_merged_table_equals_full_build(spark, odd, split, tmp_path):
    merged = increment.merge_trade_increment(spark, odd, split=split, store=str(tmp_path / "store"))
    assert trade_rows(merged) == trade_rows(trades.current_trades(spark, odd))


def test_a_merge_keeps_the_files_of_untouched_buckets(spark, small, tmp_path):
    a, b = iso_to_epoch_ms("2025-04-01T00:00:00Z"), iso_to_epoch_ms("2025-12-30T00:00:00Z")
    store = BucketStore(spark, str(tmp_path), 64)
    increment.merge_committed(spark, small, store, before_ms=a)
    increment.merge_committed(spark, small, store, since_ms=a, before_ms=b)
    before = store.state["files"]["trades"]
    reader = read_trades(BucketStore(spark, str(tmp_path)))
    increment.merge_committed(spark, small, store, since_ms=b)
    after = store.state["files"]["trades"]
    assert 0 < sum(before[k] == after.get(k) for k in before) < len(before)
    assert reader.count() > 0  # opened before the merge and still readable
    for found in (store, BucketStore(spark, str(tmp_path))):
        assert trade_rows(read_trades(found)) == trade_rows(trades.current_trades(spark, small))


def test_late_commits_with_older_offsets_are_refolded(spark, tmp_path):
    from builders import header, leg, write_feed

    early, late = 1000, 5000
    d = str(tmp_path / "feeds")
    write_feed(d, "header_feed", [header(1, 1, "c", 1, ts_ms=early), header(2, 2, "c", 1, ts_ms=early)])
    write_feed(d, "leg_feed", [
        # trade 1: leg 10 inserted and deleted early; an older update commits late
        leg(10, 1, 10, "c", 2, ts_ms=early), leg(30, 1, 10, "d", 3, ts_ms=early), leg(20, 1, 10, "u", 4, ts_ms=late),
        # trade 2: leg 20 inserted early; an older delete commits late
        leg(15, 2, 20, "c", 2, ts_ms=early), leg(5, 2, 20, "d", 5, ts_ms=late),
        # trade 2: leg 21 and 22 in order, leg 21 re-inserted late so it moves behind 22
        leg(16, 2, 21, "c", 2, ts_ms=early), leg(17, 2, 22, "c", 2, ts_ms=early),
        leg(40, 2, 21, "d", 6, ts_ms=late), leg(41, 2, 21, "c", 7, ts_ms=late),
    ])
    merged = increment.merge_trade_increment(spark, d, split="1970-01-01T00:00:03Z", store=str(tmp_path / "store"))
    got = {r.tradeId: [x.tradeLegId for x in r.tradeLegs] for r in merged.collect()}
    assert got == {1: [], 2: [20, 22, 21]}
    assert trade_rows(merged) == trade_rows(trades.current_trades(spark, d))
