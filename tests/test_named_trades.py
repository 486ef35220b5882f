"""Named legs follow their trades and the names they refer to."""

import os

import duckdb
import pytest
from builders import record, write_feed
from feed_files import shuffled_feeds
from helpers import named_tables

from tradeflow.sources.feeds import stream_feed
from tradeflow.streaming import named_trades

LOOKUPS = ("legal_entity", "currency", "uom", "trade_type", "commodity", "delivery_location")


def stated(feeds, lookups):
    """What the reference SQL gives for the envelopes that have arrived."""
    con = named_tables({name: os.path.join(lookups, f"{name}.parquet") for name in LOOKUPS})
    con.execute(f"CREATE VIEW envelope_feed AS SELECT * FROM read_parquet('{feeds}/envelope_feed.parquet/*.parquet')")
    return sorted(con.sql(named_trades.NAMED_TRADES_SQL).fetchall())


def test_named_legs_are_current_after_every_part_of_a_shuffled_feed(spark, odd, tmp_path):
    src, work = str(tmp_path / "feeds"), str(tmp_path / "work")
    for parts in (1, 3):
        shuffled_feeds(odd, src, 3, upto=parts)
        named_trades.name_trades(spark, lambda name: stream_feed(spark, src, name, 1), odd, work, buckets=4)
        got = named_trades.read_named_trades(spark, work)
        assert sorted(map(tuple, got.collect())) == stated(src, odd) != []


def envelope(seq, table, key, after, op="u"):
    value = {"before": None, "after": after, "source": {"schema": "public", "table": table}, "op": op}
    return record(seq, key, value) | {"topic": f"etrm.public.{table}"}


def leg(seq, trade, payer=1, op="u"):
    row = {"trade_leg_id": 5, "trade_id": trade, "payer_id": payer, "receiver_id": 2, "price": "1.50", "price_currency_id": 1}
    return envelope(seq, "trade_leg", {"trade_leg_id": 5}, None if op == "d" else row, op)


def header(seq, trade, op="u"):
    return envelope(seq, "trade_header", {"trade_id": trade}, None if op == "d" else {"trade_id": trade, "start_date": 0, "trade_type_id": 1}, op)


@pytest.fixture
def steps(spark, odd, tmp_path):
    """Feeds one made-up batch of envelopes at a time; gives what it emits."""
    def run(number, *records):
        write_feed(str(tmp_path / "parts"), f"part-{number}", list(records), topic="etrm")
        named_trades.name_trades(spark, lambda _: stream_feed(spark, str(tmp_path / "parts"), ""), odd, str(tmp_path / "work"), buckets=4)
        emitted = spark.read.parquet(str(tmp_path / "work" / "sink")).where(f"batch_id = {number}")
        return [(r.trade_id, r.payer, r.trade_type, r.present) for r in emitted.collect()]

    return run


def test_a_leg_is_emitted_again_when_its_trade_or_a_name_changes(spark, odd, tmp_path, steps):
    con = named_tables({name: os.path.join(odd, f"{name}.parquet") for name in LOOKUPS})
    house, kind = con.sql("SELECT (SELECT name FROM legal_entity WHERE legal_entity_id = 1), (SELECT name FROM trade_type WHERE trade_type_id = 1)").fetchall()[0]
    cut_off = record(20, {"trade_leg_id": 5}, None, raw=b'{"before":null,"aft') | {"topic": "etrm.public.trade_leg"}
    assert steps(0, leg(1, 10), cut_off, cut_off) == [(10, house, None, False)]  # no header yet
    malformed = spark.read.parquet(str(tmp_path / "work" / "quarantine")).select("topic", "partition", "offset", "value")
    assert [tuple(r) for r in malformed.collect()] == [("etrm.public.trade_leg", 0, 20, '{"before":null,"aft')]
    assert steps(1, header(2, 10), header(3, 11)) == [(10, house, kind, True)]
    assert steps(2, envelope(4, "legal_entity", {"legal_entity_id": 1}, {"legal_entity_id": 1, "name": " Új név "})) == [(10, " Új név ", kind, True)]
    assert steps(3, envelope(5, "trade_type", {"trade_type_id": 1}, {"trade_type_id": 1, "name": "Swap"})) == [(10, " Új név ", "Swap", True)]
    assert steps(4, leg(7, 11)) == [(11, " Új név ", "Swap", True)]  # moved to another trade
    assert steps(5, header(8, 10, "d"), leg(6, 10, payer=3)) == [(11, " Új név ", "Swap", True)]  # its old trade and an older change
    assert steps(6, envelope(9, "legal_entity", {"legal_entity_id": 1}, None, "d")) == [(11, None, "Swap", True)]
    assert steps(7, header(10, 11, "d")) == [(11, None, None, False)]
    assert steps(8, header(11, 11), leg(12, 11, op="d"))[0][3] is False
    assert named_trades.read_named_trades(spark, str(tmp_path / "work")).count() == 0
