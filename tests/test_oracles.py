"""Jobs against their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import json
import os

import duckdb
import pytest

from tradeflow.plans import  envelopes, replica


def canon(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return {k: canon(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [canon(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(data_dir: str, sql: str) -> list[str]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return sorted(json.dumps({c: canon(v) for c, v in zip(cols, r)}, sort_keys=True) for r in rel.fetchall())


def spark_rows(df) -> list[str]:
    return sorted(json.dumps({c: canon(r[c]) for c in df.columns}, sort_keys=True) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd", "sf01"])
def test_unwrapped_rows_equal_reference_sql_as_json(spark, request, data_root, which):
    d = os.path.join(data_root, "sf0.1") if which == "sf01" else request.getfixturevalue(which)
    got = sorted(
        (r.source_table, r.seq, r.key, json.dumps(json.loads(r.row), sort_keys=True))
        for r in envelopes.unwrap_envelopes(spark, d).collect()
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW envelope_feed AS SELECT * FROM read_parquet('{d}/envelope_feed.parquet')")
    expected = sorted(
        (t, s, k, json.dumps(json.loads(r), sort_keys=True))
        for t, s, k, r in con.sql(envelopes.UNWRAP_ENVELOPES_SQL).fetchall()
    )
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_records_equal_reference_sql_as_json(spark, request, which):
    d = request.getfixturevalue(which)

    def canon_json(text):
        return json.dumps(json.loads(text), sort_keys=True)

    got = sorted((r.topic, canon_json(r.key), canon_json(r.value)) for r in envelopes.snapshot_changes(spark, d).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("trade_header_export", "trade_leg_export"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    expected = sorted((t, canon_json(k), canon_json(v)) for t, k, v in con.sql(envelopes.SNAPSHOT_CHANGES_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_encoded_changes_equal_reference_sql_as_json(spark, request, which):
    d = request.getfixturevalue(which)

    def canon_json(text):
        return json.dumps(json.loads(text), sort_keys=True)

    got = sorted((r.seq, canon_json(r.key), canon_json(r.value)) for r in envelopes.encode_changes(spark, d).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW leg_feed AS SELECT * FROM read_parquet('{d}/leg_feed.parquet')")
    expected = sorted((s, canon_json(k), canon_json(v)) for s, k, v in con.sql(envelopes.ENCODE_CHANGES_SQL).fetchall())
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replicated_rows_equal_reference_sql_as_json(spark, request, tmp_path, which):
    d = request.getfixturevalue(which)

    def canon_json(text):
        return json.dumps(json.loads(text), sort_keys=True)

    rows = replica.replicate_captured_tables(spark, d, str(tmp_path / "replica")).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW envelope_feed AS SELECT * FROM read_parquet('{d}/envelope_feed.parquet')")
    expected = sorted((t, canon_json(k), canon_json(r), s, ms) for t, k, r, s, ms in con.sql(replica.REPLICATE_CAPTURED_TABLES_SQL).fetchall())
    assert sorted((r[0], canon_json(r[1]), canon_json(r[2]), r[3], r[4]) for r in rows) == expected
    written = spark.read.parquet(str(tmp_path / "replica" / "quarantine")).collect()
    assert sorted(written) == sorted(envelopes.envelope_quarantine(spark, d).collect())
