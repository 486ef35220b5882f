"""Builds small feed tables from Python dicts in a data folder."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

FEED = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
])
TOPICS = {"header_feed": "etrm.public.trade_header", "leg_feed": "etrm.public.trade_leg", "txn_feed": "etrm.transaction"}


def record(seq, key, value, partition=0, raw=None):
    """One feed record; ``raw`` gives the value bytes verbatim."""
    v = raw if raw is not None else (None if value is None else json.dumps(value).encode())
    return {"key": json.dumps(key).encode(), "value": v, "partition": partition, "offset": seq}


def write_feed(data_dir: str, name: str, records: list[dict], topic: str | None = None) -> None:
    os.makedirs(data_dir, exist_ok=True)
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [dict(r, topic=r.get("topic", topic or TOPICS[name]), timestamp=ts) for r in records]
    pq.write_table(pa.Table.from_pylist(rows, schema=FEED), os.path.join(data_dir, f"{name}.parquet"))


def header(seq, trade, op, tx, start=19417, end=19452, ts=1680264000123456, ttype=1, ts_ms=1680264000123, **extra):
    v = {"trade_id": trade, "start_date": start, "end_date": end, "execution_timestamp": ts, "trade_type_id": ttype,
         "__op": op, "__source_txId": tx, "__source_table": "trade_header", "__source_ts_ms": ts_ms,
         "__deleted": "true" if op == "d" else "false"}
    v.update(extra)
    return record(seq, {"trade_id": trade}, v)


def leg(seq, trade, leg_id, op, tx, payer=1, receiver=2, price="2.84", currency=1, quantity="10000.00", uom=1,
        ts_ms=1680264000123, **extra):
    v = {"trade_leg_id": leg_id, "trade_id": trade, "payer_id": payer, "receiver_id": receiver, "commodity_id": 1,
         "location_id": 1, "price": price, "price_currency_id": currency, "quantity": quantity, "quantity_uom_id": uom,
         "__op": op, "__source_txId": tx, "__source_table": "trade_leg", "__source_ts_ms": ts_ms,
         "__deleted": "true" if op == "d" else "false"}
    v.update(extra)
    return record(seq, {"trade_leg_id": leg_id}, v)


def markers(seq, tx, tables: dict[str, int] | None, status="END"):
    dc = None if tables is None else [{"data_collection": k, "event_count": n} for k, n in tables.items()]
    v = {"status": status, "id": f"{tx}:{seq * 100}", "event_count": None if tables is None else sum(tables.values()),
         "data_collections": dc, "ts_ms": 1680264000123}
    return record(seq, {"id": f"{tx}:{seq * 100}"}, v)
