"""Edge cases of the fold, the decoders and the marker filter, on rows
built by each test."""

from decimal import Decimal

import pytest
from builders import header, leg, record, write_feed
from pyspark.sql import functions as F

from tradeflow.operators.decode import decode_header_changes
from tradeflow.plans import amendments, settlement, trades
from tradeflow.sources.feeds import read_feed


def build(tmp_path, headers=(), legs=(), txn=()):
    d = str(tmp_path)
    write_feed(d, "header_feed", list(headers))
    write_feed(d, "leg_feed", list(legs))
    write_feed(d, "txn_feed", list(txn))
    return d


def legs_of(spark, d, fn=trades.current_trades):
    return {r.tradeId: [x.tradeLegId for x in r.tradeLegs] for r in fn(spark, d).collect()}


def test_header_whose_only_leg_change_is_a_delete_has_no_legs(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)], legs=[leg(2, 1, 10, "d", 2)])
    assert legs_of(spark, d) == {1: []}


def test_moved_leg_stays_in_old_trade_with_old_values(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1), header(2, 2, "c", 1)],
              legs=[leg(3, 1, 10, "c", 2, price="1.00"), leg(4, 2, 10, "u", 3, price="2.00")])
    rows = {r.tradeId: [(x.tradeLegId, str(x.price)) for x in r.tradeLegs] for r in trades.current_trades(spark, d).collect()}
    assert rows == {1: [(10, "1.00")], 2: [(10, "2.00")]}
    assert legs_of(spark, d, trades.current_trades_retracting_moves) == {1: [], 2: [10]}
    moves = [(r.trade_leg_id, r.from_trade_id, r.to_trade_id, r.seq) for r in trades.moved_legs(spark, d).collect()]
    assert moves == [(10, 1, 2, 4)]


def test_deleted_header_without_legs_gives_nothing(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1), header(2, 1, "d", 2)], legs=[leg(3, 5, 50, "c", 3)])
    assert trades.trade_changelog(spark, d).where("tradeId = 1").count() == 0
    assert [(r.trade_id, r.latest_op) for r in trades.headers_without_output(spark, d).collect()] == [(1, "d")]


def test_update_flagged_deleted_is_an_upsert(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)], legs=[leg(2, 1, 10, "u", 2, __deleted="true")])
    assert legs_of(spark, d) == {1: [10]}


def test_reinserted_leg_goes_last(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)],
              legs=[leg(2, 1, 1, "c", 2), leg(3, 1, 2, "c", 2), leg(4, 1, 1, "d", 3), leg(5, 1, 1, "c", 4)])
    assert legs_of(spark, d) == {1: [2, 1]}


def test_null_ids_become_zero_and_decimals_stay_null(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)],
              legs=[leg(2, 1, 10, "c", 2, price=None, currency=None, quantity=None, uom=None)])
    x = trades.current_trades(spark, d).first().tradeLegs[0]
    assert (x.price, x.priceCurrencyId, x.quantity, x.quantityUomId) == (None, 0, None, 0)
    raw = trades.trade_leg_collections(spark, d).first().legs[0]
    assert (raw.priceCurrencyId, raw.quantityUomId) == (None, None)


def test_null_values_are_dropped(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)],
              legs=[leg(2, 1, 10, "c", 2), leg(3, 1, 10, "d", 3), record(4, {"trade_leg_id": 10}, None)])
    assert legs_of(spark, d) == {1: []}
    assert trades.decode_leg_feed(spark, d).count() == 2


def test_delete_without_trade_id_finds_its_parent(spark, tmp_path):
    gone = leg(3, 7, 10, "d", 3)
    import json
    v = json.loads(gone["value"])
    del v["trade_id"]
    gone["value"] = json.dumps(v).encode()
    d = build(tmp_path, headers=[header(1, 7, "c", 1)], legs=[leg(2, 7, 10, "c", 2), gone])
    r = trades.last_known_parent(spark, d).first()
    assert (r.trade_leg_id, r.trade_id, r.leg) == (10, 7, None)


def test_only_deletes_give_parent_zero(spark, tmp_path):
    d = build(tmp_path, legs=[leg(2, 7, 10, "d", 2)])
    assert trades.last_known_parent(spark, d).first().trade_id == 0


def test_malformed_value_stops_the_decoder(spark, tmp_path):
    # A truncated value, made up for the test.
    bad = record(2, {"trade_id": 1}, None, raw=b'{"trade_id":1,"start_da')
    d = build(tmp_path, headers=[header(1, 1, "c", 1), bad])
    with pytest.raises(Exception, match="MALFORMED|Malformed|not a JSON object"):
        trades.decode_header_feed(spark, d).collect()


def test_unknown_fields_are_ignored_unless_strict(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1, confirm_status="ok")], legs=[leg(2, 1, 10, "c", 2)])
    assert trades.decode_header_feed(spark, d).count() == 1
    with pytest.raises(Exception, match="unknown field"):
        trades.strict_decode_feeds(spark, d).collect()
    rep = [(r.field, r.records, r.non_null, r.first_seq) for r in __import__("tradeflow.plans.audits", fromlist=["x"]).unknown_fields_report(spark, d).collect()]
    assert rep == [("confirm_status", 1, 1, 1)]


def test_strict_decode_passes_clean_feeds(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)], legs=[leg(2, 1, 10, "c", 2)])
    assert trades.strict_decode_feeds(spark, d).count() == 2


def test_wrapped_value_reads_its_payload(spark, tmp_path):
    inner = header(1, 1, "c", 1)
    import json
    wrapped = record(1, {"trade_id": 1}, {"schema": {"type": "struct"}, "payload": json.loads(inner["value"])})
    d = build(tmp_path, headers=[wrapped], legs=[leg(2, 1, 10, "c", 2)])
    assert legs_of(spark, d) == {1: [10]}


def test_replayed_old_change_has_no_effect(spark, tmp_path):
    old = leg(2, 1, 10, "c", 2, price="1.00")
    d = build(tmp_path, headers=[header(1, 1, "c", 1)], legs=[old, leg(3, 1, 10, "u", 3, price="2.00"), old])
    assert str(trades.current_trades(spark, d).first().tradeLegs[0].price) == "2.00"


def test_millisecond_timestamps_on_request(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1)])
    feed = read_feed(spark, d, "header_feed")
    micros = decode_header_changes(feed).select(F.year("execution_timestamp").alias("y")).first().y
    millis = decode_header_changes(feed, timestamp_unit="millis").select(
        F.date_format("execution_timestamp", "y").alias("y")
    ).first().y
    assert micros == 2023 and millis == "55215"


def test_balances_count_each_leg_once_and_a_moved_leg_in_its_new_trade(spark, tmp_path):
    d = build(tmp_path, headers=[header(1, 1, "c", 1), header(2, 2, "c", 1), header(9, 3, "d", 4)], legs=[
        leg(3, 1, 10, "c", 2, payer=5, receiver=6, price="2.00", quantity="3.00"),
        leg(4, 2, 10, "u", 3, payer=5, receiver=6, price="2.50", quantity="3.00"),  # moved to trade 2
        leg(5, 2, 11, "c", 3, payer=5, receiver=5, price="1.00", quantity="1.00"),  # both sides
        leg(6, 2, 12, "c", 3, payer=6, receiver=5, price=None),
        leg(7, 3, 13, "c", 3, payer=5, receiver=6),  # its trade is deleted
    ])
    found = {r.legal_entity_id: (r.payable, r.receivable, r.legs, r.unvalued_legs)
             for r in settlement.balances(settlement.legs_in_force(spark, d)).collect()}
    assert found == {5: (Decimal("8.5"), Decimal("1"), 3, 1), 6: (Decimal("0"), Decimal("7.5"), 2, 1)}


def test_amendments_skip_copies_deletes_and_returns(spark, tmp_path):
    changed = leg(3, 1, 10, "u", 8, price="2.50", currency=None)
    d = build(tmp_path, headers=[header(1, 1, "c", 1)], legs=[
        leg(2, 1, 10, "c", 7, price="2.5"), changed, changed, leg(4, 1, 10, "d", 9), leg(5, 1, 10, "c", 9, price="4.00")])
    found = [(r.seq, r.field, r.old_value, r.new_value, r.tx_id) for r in amendments.trade_amendments(spark, d).collect()]
    assert found == [(3, "price_currency_id", "1", None, 8)]
