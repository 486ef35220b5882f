"""Trade documents against a sequential single-threaded fold of the feeds."""

import brute_force as bf
import pytest
from helpers import trade_rows

from tradeflow.plans import trades


@pytest.mark.parametrize("which", ["small", "odd"])
def test_current_trades_equal_sequential_fold(spark, request, which):
    d = request.getfixturevalue(which)
    assert trade_rows(trades.current_trades(spark, d)) == bf.current_trades(d)


def test_trades_as_of_equal_fold_of_earlier_changes(spark, odd):
    from tradeflow.functions.time import iso_to_epoch_ms

    cut = iso_to_epoch_ms("2025-07-01T00:00:00Z")
    assert cut == 1751328000000
    assert trade_rows(trades.trades_as_of(spark, odd)) == bf.current_trades(odd, before_ms=cut)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_retracting_moves_equal_sequential_fold(spark, request, which):
    d = request.getfixturevalue(which)
    assert trade_rows(trades.current_trades_retracting_moves(spark, d)) == bf.current_trades_retracting_moves(d)


def test_legs_with_names_keep_every_live_leg(spark, small):
    from pyspark.sql import functions as F

    from tradeflow.plans import reporting

    named = reporting.trade_legs_with_names(spark, small)
    legs = trades.current_trade_legs(spark, small).where(F.col("tradeLegId").isNotNull())
    assert named.count() == legs.count()
    house = named.where("payerId = 1").select("payer").distinct().collect()
    assert [r.payer for r in house] == ["House Book Trading Desk"]
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") >= 6
