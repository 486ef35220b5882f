"""The documented walkthrough: a header and legs inserted, amended and
deleted, with the trade version each change produces."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import header, leg, markers, write_feed
from pyspark.sql import functions as F

from tradeflow.plans import trades

H, L, D = "etrm.public.trade_header", "etrm.public.trade_leg", None


@pytest.fixture(scope="module")
def walkthrough(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("walkthrough"))
    hs = [header(1, 100, "r", 700), header(2, 101, "r", 700), header(5, 102, "c", 701), header(6, 103, "c", 702),
          header(11, 103, "u", 705, start=19418), header(15, 103, "d", 707, start=19418)]
    ls = [leg(3, 101, 100, "r", 700), leg(4, 101, 101, "r", 700, payer=2, receiver=1),
          leg(7, 103, 102, "c", 702), leg(8, 103, 103, "c", 702, payer=2, receiver=1),
          leg(9, 103, 109, "c", 703, price="3.92"), leg(10, 103, 102, "u", 704, price="3.85"),
          leg(12, 103, 102, "d", 706, price="3.85"), leg(13, 103, 103, "d", 707, payer=2, receiver=1),
          leg(14, 103, 109, "d", 707, price="3.92")]
    ms = []
    counts = {701: {"public.trade_header": 1}, 702: {"public.trade_header": 1, "public.trade_leg": 2},
              703: {"public.trade_leg": 1}, 704: {"public.trade_leg": 1}, 705: {"public.trade_header": 1},
              706: {"public.trade_leg": 1}, 707: {"public.trade_header": 1, "public.trade_leg": 2}}
    for i, (tx, c) in enumerate(counts.items()):
        ms += [markers(100 + 2 * i, tx, None, status="BEGIN"), markers(101 + 2 * i, tx, c)]
    write_feed(d, "header_feed", hs)
    write_feed(d, "leg_feed", ls)
    write_feed(d, "txn_feed", ms)
    return d


def test_final_table_holds_trade_101_only(spark, walkthrough):
    rows = trades.current_trades(spark, walkthrough).collect()
    assert [r.tradeId for r in rows] == [101]
    t = rows[0]
    assert (t.startDate, t.endDate, t.tradeTypeId) == (dt.date(2023, 3, 1), dt.date(2023, 4, 5), 1)
    legs = [(x.tradeLegId, x.payerId, x.receiverId, x.price, x.quantity) for x in t.tradeLegs]
    assert legs == [(100, 1, 2, Decimal("2.84"), Decimal("10000.00")), (101, 2, 1, Decimal("2.84"), Decimal("10000.00"))]
    ts = trades.current_trades(spark, walkthrough).select(
        F.date_format(F.col("executionTimestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("t")
    )
    assert ts.first().t == "2023-03-31T12:00:00.123456"


def test_changelog_has_a_tombstone_for_the_deleted_header(spark, walkthrough):
    import json

    recs = {r.tradeId: r for r in trades.trade_changelog(spark, walkthrough).collect()}
    assert set(recs) == {101, 103}
    assert recs[103].value is None
    assert bytes(recs[103].key) == (103).to_bytes(8, "big")
    doc = json.loads(recs[101].value)
    assert doc["executionTimestamp"] == "2023-03-31T12:00:00.123456Z"
    assert doc["startDate"] == "2023-03-01"
    assert [x["tradeLegId"] for x in doc["tradeLegs"]] == [100, 101]
