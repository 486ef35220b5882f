"""Plan checks: batch jobs stay in the JVM, the trade assembly keeps its
shuffles few, and scans read only the columns they need."""

import re

import pytest

from tradeflow.jobs import JOBS
from tradeflow.plans import audits, trades

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
EAGER = {"merge_trade_increment", "audit_stream_state", "decode_by_schema_history"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.startswith("stream_") and n not in EAGER))
def test_batch_plans_have_no_python(spark, small, name):
    assert not PYTHON_NODES.search(physical(JOBS[name](spark, small)))


def test_current_trades_shuffles(spark, small):
    plan = physical(trades.current_trades(spark, small))
    # header latest row, leg fold by (trade, leg), per-trade collection, and the join
    assert plan.count("Exchange hashpartitioning") <= 4


def test_leg_feed_read_once_with_two_columns(spark, small):
    plan = physical(trades.current_trades(spark, small))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    leg_scans = [s for s in scans if "key" not in s]
    assert len(scans) == 2 and len(leg_scans) == 1
    assert [c.split("#")[0] for c in leg_scans[0].split(",")] == ["value", "offset"]


def test_legs_are_read_twice_for_all_foreign_keys(spark, small):
    plan = physical(audits.foreign_key_orphans(spark, small))
    scans = [{c.split("#")[0] for c in cols.split(",")} for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    legs = [s for s in scans if "trade_leg_id" in s]
    assert len(scans) == 11 and len(legs) == 1 and sum(s == {"trade_id"} for s in scans) == 2
    references = {"trade_id", "payer_id", "receiver_id", "commodity_id", "location_id", "price_currency_id", "quantity_uom_id"}
    assert legs[0] == {"trade_leg_id"} | references
