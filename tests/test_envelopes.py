"""Flattening and routing of raw change envelopes built by the test."""

import json

from builders import record, write_feed

from tradeflow.plans import envelopes


def envelope(seq, schema, table, op, before, after, tx, key):
    source = {"version": "2.x", "connector": "postgresql", "name": "etrm", "ts_ms": 1700000000000 + seq,
              "snapshot": "false", "db": "tradingdb", "sequence": None, "schema": schema, "table": table,
              "txId": tx, "lsn": 1000 + seq, "xmin": None}
    r = record(seq, key, {"before": before, "after": after, "source": source, "op": op, "ts_ms": 1700000000500})
    r["topic"] = f"etrm.{schema}.{table}"
    return r


def build(tmp_path):
    d = str(tmp_path)
    h1 = {"trade_id": 7, "start_date": 19417, "end_date": 19452, "execution_timestamp": 1680264000123456,
          "trade_type_id": 1}
    h2 = dict(h1, start_date=19418)
    leg = {"trade_leg_id": 70, "trade_id": 7, "payer_id": 1, "receiver_id": 2, "commodity_id": 1, "location_id": 1,
           "price": "2.84", "price_currency_id": None, "quantity": "10.00", "quantity_uom_id": 1}
    rows = [
        envelope(1, "public", "trade_header", "c", None, h1, 3000000000, {"trade_id": 7}),
        envelope(2, "public", "trade_header", "u", h1, h2, 3000000001, {"trade_id": 7}),
        envelope(3, "public", "trade_leg", "c", None, leg, 3000000001, {"trade_leg_id": 70}),
        envelope(4, "public", "trade_leg", "d", leg, None, 3000000002, {"trade_leg_id": 70}),
        record(5, {"trade_leg_id": 70}, None),
        envelope(6, "public", "currency", "u", None, {"currency_id": 1, "abbr": "EUR", "name": "Euro"}, 9, {"currency_id": 1}),
        envelope(7, "audit", "user_session", "c", None, {"id": 1}, 9, {"id": 1}),
        # A truncated value, made up for the test.
        record(8, {"trade_id": 7}, None, raw=b'{"before":null,"after":{"trade_id":7,'),
    ]
    rows[4]["topic"] = "etrm.public.trade_leg"
    rows[7]["topic"] = "etrm.public.trade_header"
    rows.append(dict(rows[1]))  # a repeated delivery of position 2
    write_feed(d, "envelope_feed", rows, topic="etrm.public.trade_header")
    return d, h1, h2, leg


def test_unwrap_keeps_listed_tables_with_metadata(spark, tmp_path):
    d, h1, h2, leg = build(tmp_path)
    got = {r.seq: (r.source_table, json.loads(r.key), json.loads(r.row))
           for r in envelopes.unwrap_envelopes(spark, d, include="  public.trade_header ,public.trade_leg ").collect()}

    def meta(op, tx, table, seq):
        return {"__op": op, "__source_txId": tx, "__source_table": table, "__source_ts_ms": 1700000000000 + seq,
                "__deleted": "true" if op == "d" else "false"}

    assert got == {
        1: ("trade_header", {"trade_id": 7}, h1 | meta("c", 3000000000, "trade_header", 1)),
        2: ("trade_header", {"trade_id": 7}, h2 | meta("u", 3000000001, "trade_header", 2)),
        3: ("trade_leg", {"trade_leg_id": 70}, leg | meta("c", 3000000001, "trade_leg", 3)),
        4: ("trade_leg", {"trade_leg_id": 70}, leg | meta("d", 3000000002, "trade_leg", 4)),
    }
    bad = [(r.topic, r.partition, r.offset) for r in envelopes.envelope_quarantine(spark, d).collect()]
    assert bad == [("etrm.public.trade_header", 0, 8)]


def test_route_by_table_and_key(spark, tmp_path):
    d, *_ = build(tmp_path)
    routed = envelopes.route_changes(spark, d).collect()
    assert len(routed) == 7  # repeats kept, tombstone and malformed value left out
    assert {r.topic for r in routed} == {"etrm.public.trade_header", "etrm.public.trade_leg", "etrm.public.currency",
                                         "etrm.audit.user_session"}
    by_key = {}
    for r in routed:
        by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 and min(p) in (0, 1, 2) for p in by_key.values())
    summary = {r.tx_id: (r.event_count, [(x.data_collection, x.event_count) for x in r.data_collections])
               for r in envelopes.envelope_transaction_markers(spark, d).collect()}
    assert summary[3000000001] == (2, [("public.trade_header", 1), ("public.trade_leg", 1)])
    assert summary[9] == (2, [("audit.user_session", 1), ("public.currency", 1)])
