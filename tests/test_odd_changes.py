"""Changes that lack a field or are not whole JSON objects; all made up here."""

import json

import pytest
from builders import header, leg, record, write_feed

from tradeflow.operators.envelopes import parse_envelopes
from tradeflow.plans import audits, trades
from tradeflow.streaming import checks


def without(change: dict, *fields: str) -> dict:
    value = json.loads(change["value"])
    return change | {"value": json.dumps({k: v for k, v in value.items() if k not in fields}).encode()}


@pytest.mark.parametrize("raw", [b"", b"  ", b'{"trade_id": 1} tail', b'{"trade_id": 1'])
def test_a_broken_value_stops_the_decoder(spark, tmp_path, raw):
    write_feed(str(tmp_path), "header_feed", [record(1, {"trade_id": 1}, None, raw=raw)])
    with pytest.raises(Exception, match="not a JSON object|MALFORMED"):
        trades.decode_header_feed(spark, str(tmp_path)).collect()


def test_a_change_without_an_operation_is_no_delete(spark, tmp_path):
    d = str(tmp_path)
    write_feed(d, "header_feed", [without(header(1, 7, "c", 1), "__op")])
    write_feed(d, "leg_feed", [without(leg(2, 7, 70, "c", 1), "__op")])
    assert [(r["tradeId"], len(r["tradeLegs"])) for r in trades.current_trades(spark, d).collect()] == [(7, 1)]


def test_key_mismatch_is_reported_beside_other_faults(spark, tmp_path):
    d = str(tmp_path)
    wrong = without(header(1, 7, "c", 1), "__source_txId") | {"key": b'{"trade_id": 8}'}
    write_feed(d, "header_feed", [wrong, header(2, 9, "c", 1)])
    write_feed(d, "leg_feed", [leg(3, 9, 90, "c", 1)])
    found = {r["reason"] for r in audits.feed_validation(spark, d).collect()}
    assert found == {"malformed", "key_mismatch"}
    assert {r["reason"] for r in checks.stream_feed_validation(spark, d, str(tmp_path / "work")).collect()} == found


def test_envelope_validity_is_about_json_only(spark):
    rows = [(b'{"op": "c", "ts_ms": "soon"}',), (b'{"op": "c"} tail',), (b'{"op": ',), (b"",)]
    assert [r["valid"] for r in parse_envelopes(spark.createDataFrame(rows, "value binary")).collect()] == [True, False, False, False]
