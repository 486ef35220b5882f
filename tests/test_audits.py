"""Audits find the violations planted in rows built by each test."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from builders import header, leg, record, write_feed

from tradeflow.plans import audits, envelopes


def write(d, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{d}/{name}.parquet")


HEADER_EXPORT = pa.schema([("trade_id", pa.int64()), ("start_date", pa.date32()), ("end_date", pa.date32()),
                           ("execution_timestamp", pa.timestamp("us", tz="UTC")), ("trade_type_id", pa.int32())])
LEG_EXPORT = pa.schema([("trade_leg_id", pa.int64()), ("trade_id", pa.int64()), ("payer_id", pa.int64()),
                        ("receiver_id", pa.int64()), ("commodity_id", pa.int32()), ("location_id", pa.int32()),
                        ("price", pa.decimal128(10, 2)), ("price_currency_id", pa.int32()),
                        ("quantity", pa.decimal128(10, 2)), ("quantity_uom_id", pa.int32())])


def exports(tmp_path):
    d = str(tmp_path)
    day, ts = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    h = [dict(trade_id=1, start_date=day, end_date=day, execution_timestamp=ts, trade_type_id=1)] * 2
    h += [dict(trade_id=2, start_date=None, end_date=day, execution_timestamp=ts, trade_type_id=99)]
    write(d, "trade_header_export", h, HEADER_EXPORT)
    good = dict(trade_leg_id=10, trade_id=1, payer_id=1, receiver_id=2, commodity_id=1, location_id=1,
                price=Decimal("1.00"), price_currency_id=1, quantity=Decimal("5.00"), quantity_uom_id=1)
    legs = [good, dict(good, trade_leg_id=11, payer_id=99, price_currency_id=None),
            dict(good, trade_leg_id=12, trade_id=None, location_id=None), dict(good, trade_leg_id=13, trade_id=5)]
    write(d, "trade_leg_export", legs, LEG_EXPORT)
    write(d, "trade_type", [dict(trade_type_id=1, name="Spot")], pa.schema([("trade_type_id", pa.int32()), ("name", pa.string())]))
    write(d, "legal_entity", [dict(legal_entity_id=i, legal_entity_type_id=1, name="e") for i in (1, 2)],
          pa.schema([("legal_entity_id", pa.int64()), ("legal_entity_type_id", pa.int32()), ("name", pa.string())]))
    for name, col in [("commodity", "commodity_id"), ("delivery_location", "location_id")]:
        write(d, name, [{col: 1, "name": "x"}], pa.schema([(col, pa.int32()), ("name", pa.string())]))
    for name, col in [("currency", "currency_id"), ("uom", "uom_id")]:
        write(d, name, [{col: 1, "abbr": "a", "name": "x"}], pa.schema([(col, pa.int32()), ("abbr", pa.string()), ("name", pa.string())]))
    return d


def test_constraint_violations(spark, tmp_path):
    got = {(r.table_name, r.kind, r.column_name, r.key_value, r.rows) for r in audits.constraint_violations(spark, exports(tmp_path)).collect()}
    assert got == {
        ("trade_header_export", "duplicate_key", "trade_id", 1, 2),
        ("trade_header_export", "null", "start_date", 2, 1),
        ("trade_leg_export", "null", "trade_id", 12, 1),
        ("trade_leg_export", "null", "location_id", 12, 1),
    }


def test_foreign_key_orphans(spark, tmp_path):
    got = {(r.table_name, r.column_name, r.key_value, r.ref_value, r.rows) for r in audits.foreign_key_orphans(spark, exports(tmp_path)).collect()}
    assert got == {
        ("trade_header_export", "trade_type_id", 2, 99, 1),
        ("trade_leg_export", "payer_id", 11, 99, 1),
        ("trade_leg_export", "trade_id", 13, 5, 1),
    }


def test_snapshot_records_encode_each_distinct_row(spark, tmp_path):
    import json

    rows = envelopes.snapshot_changes(spark, exports(tmp_path)).collect()
    assert len(rows) == 2 + 4
    h = [json.loads(r.value) for r in rows if r.topic.endswith("trade_header") and json.loads(r.key) == {"trade_id": 1}]
    assert h == [{"trade_id": 1, "start_date": 20089, "end_date": 20089, "execution_timestamp": 1735689600000000,
                  "trade_type_id": 1, "__op": "r", "__source_txId": None, "__source_table": "trade_header",
                  "__source_ts_ms": 1767225600000, "__deleted": "false"}]
    legs = [json.loads(r.value) for r in rows if json.loads(r.key) == {"trade_leg_id": 11}]
    assert legs[0]["price"] == "1.00" and legs[0]["price_currency_id"] is None


def test_feed_validation_reasons(spark, tmp_path):
    d = str(tmp_path)
    ok = header(1, 1, "c", 1)
    # Values made up for the test: each breaks one rule.
    mistyped = record(2, {"trade_id": 2}, {"trade_id": "two", "__op": "c", "__source_txId": 1})
    mismatch = header(3, 3, "c", 1)
    mismatch["key"] = b'{"trade_id":33}'
    bad_op = header(4, 4, "x", 1)
    unknown = header(5, 5, "c", 1, note="n")
    tomb = record(6, {"trade_id": 5}, None)
    not_json = record(7, {"trade_id": 7}, None, raw=b"not json")
    write_feed(d, "header_feed", [ok, mistyped, mismatch, bad_op, unknown, tomb, not_json, ok])
    write_feed(d, "leg_feed", [leg(8, 1, 10, "c", 1)])
    got = {(r.offset, r.reason, r.records) for r in audits.feed_validation(spark, d).collect()}
    assert got == {(1, "repeated", 2), (2, "malformed", 1), (3, "key_mismatch", 1), (4, "bad_op", 1),
                   (5, "unknown_field", 1), (6, "null_value", 1), (7, "malformed", 1)}


def test_duplicates_and_key_partitions(spark, tmp_path):
    d = str(tmp_path)
    a = header(1, 1, "c", 1)
    changed = dict(a, value=a["value"].replace(b'"c"', b'"u"'))
    moved = dict(header(2, 1, "u", 2), partition=1)
    write_feed(d, "header_feed", [a, a, changed, moved])
    write_feed(d, "leg_feed", [leg(8, 1, 10, "c", 1)])
    write_feed(d, "txn_feed", [])
    write_feed(d, "envelope_feed", [], topic="etrm.public.trade_header")
    dup = [(r.offset, r.copies, r.identical) for r in audits.duplicate_deliveries(spark, d).collect()]
    assert dup == [(1, 3, False)]
    kp = [(r.topic, bytes(r.key), list(r.partitions), r.records) for r in audits.key_partition_consistency(spark, d).collect()]
    assert kp == [("etrm.public.trade_header", b'{"trade_id": 1}', [0, 1], 4)]
    assert audits.scan_topics_by_pattern(spark, d).count() == 5
    assert audits.scan_topics_by_pattern(spark, d, pattern=".*").count() == 5
    assert audits.scan_topics_by_pattern(spark, d, pattern="etrm\\.public").count() == 0
