"""Plain-Python sequential fold of the change feeds, used as the expected
result of the Spark jobs.  It applies distinct changes one at a time in
offset order, exactly as a single-threaded consumer would."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

EPOCH = dt.date(1970, 1, 1)


def load_changes(path: str, before_ms: int | None = None) -> list[dict]:
    """Distinct non-null changes of one feed file, unwrapped, in offset order."""
    t = pq.read_table(path).to_pylist()
    seen = set()
    out = []
    for r in t:
        if r["value"] is None:
            continue
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        v = json.loads(r["value"], parse_float=Decimal)
        if isinstance(v.get("payload"), dict):
            v = v["payload"]
        k = json.loads(r["key"])
        v["_seq"] = r["offset"]
        v["_key"] = next(iter(k.values()))
        if before_ms is not None and v.get("__source_ts_ms") is not None and v["__source_ts_ms"] >= before_ms:
            continue
        out.append(v)
    return out


def dec(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def leg_doc(leg: dict, zero: bool = True) -> tuple:
    z = (lambda v: 0 if v is None else v) if zero else (lambda v: v)
    return (
        leg.get("trade_leg_id"), leg.get("trade_id"), leg.get("payer_id"), leg.get("receiver_id"),
        leg.get("commodity_id"), leg.get("location_id"), dec(leg.get("price")), z(leg.get("price_currency_id")),
        dec(leg.get("quantity")), z(leg.get("quantity_uom_id")),
    )


class Fold:
    """State of the trade job after each change."""

    def __init__(self):
        self.header: dict[int, dict] = {}  # trade -> latest header change
        self.legs: dict[int, dict[int, dict]] = {}  # trade -> ordered leg id -> leg (insertion order)
        self.has_leg_change: set[int] = set()

    def apply(self, change: dict, kind: str) -> int:
        t = change.get("trade_id")
        if kind == "h":
            self.header[change["_key"]] = change
            return t
        self.has_leg_change.add(t)
        m = self.legs.setdefault(t, {})
        lid = change["trade_leg_id"]
        if change["__op"] == "d":
            m.pop(lid, None)
        else:
            m[lid] = change  # dict keeps the place of an existing key
        return t

    def document(self, t: int, zero: bool = True):
        h = self.header.get(t)
        if h is None or t not in self.has_leg_change:
            return None
        if h["__op"] == "d":
            return "tombstone"
        return (
            t,
            EPOCH + dt.timedelta(days=h["start_date"]),
            EPOCH + dt.timedelta(days=h["end_date"]),
            h["execution_timestamp"],
            h["trade_type_id"],
            [leg_doc(x, zero) for x in self.legs.get(t, {}).values()],
        )


def merged(headers: list[dict], legs: list[dict]) -> list[tuple[str, dict]]:
    ev = [("h", c) for c in headers] + [("l", c) for c in legs]
    ev.sort(key=lambda e: e[1]["_seq"])
    return ev


def run(headers: list[dict], legs: list[dict], versions: bool = False):
    f = Fold()
    out = []
    for kind, c in merged(headers, legs):
        t = f.apply(c, kind)
        if versions:
            d = f.document(t)
            if d is not None:
                out.append((t, c["_seq"], d))
    return f, out


def current_trades(data_dir: str, before_ms: int | None = None) -> dict:
    h = load_changes(f"{data_dir}/header_feed.parquet", before_ms)
    legs = load_changes(f"{data_dir}/leg_feed.parquet", before_ms)
    f, _ = run(h, legs)
    res = {}
    for t in set(f.header) | f.has_leg_change:
        d = f.document(t)
        if d is not None and d != "tombstone":
            res[t] = d
    return res


def trade_versions(data_dir: str) -> list:
    h = load_changes(f"{data_dir}/header_feed.parquet")
    legs = load_changes(f"{data_dir}/leg_feed.parquet")
    _, out = run(h, legs, versions=True)
    return out


def current_trades_retracting_moves(data_dir: str) -> dict:
    """Fold where a leg lives only in the trade of its latest change."""
    h = load_changes(f"{data_dir}/header_feed.parquet")
    legs = load_changes(f"{data_dir}/leg_feed.parquet")
    header, named, where = {}, set(), {}
    coll: dict[int, dict] = {}
    for kind, c in merged(h, legs):
        if kind == "h":
            header[c["_key"]] = c
            continue
        t, lid = c["trade_id"], c["trade_leg_id"]
        named.add(t)
        old = where.get(lid)
        if old is not None and old != t:
            coll.get(old, {}).pop(lid, None)
        m = coll.setdefault(t, {})
        if c["__op"] == "d":
            m.pop(lid, None)
            where.pop(lid, None)
        else:
            m[lid] = c
            where[lid] = t
    res = {}
    for t in named:
        hh = header.get(t)
        if hh is None or hh["__op"] == "d":
            continue
        res[t] = (
            t, EPOCH + dt.timedelta(days=hh["start_date"]), EPOCH + dt.timedelta(days=hh["end_date"]),
            hh["execution_timestamp"], hh["trade_type_id"], [leg_doc(x) for x in coll.get(t, {}).values()],
        )
    return res
