"""The household-finance tables: published together, with ids that stay unique."""

import pytest
from satstack.plans.ledger import normalize_rewards


def test_rewards_as_buys(spark):
    # A made-up reward, and one whose amount can't be read.
    rows = [(1, "e1", 1_700_000_000_500, "0.00012", 40000.0), (1, "e2", 0, "n/a", None)]
    got = normalize_rewards(spark.createDataFrame(rows, "portfolio_id long, eid string, timestampms long, amount string, exchange_rate double")).collect()
    assert [(r.id, r.source, r.type, r.amount_btc, r.exchange_rate) for r in got] == [("e1", "Gemini", "Buy", 0.00012, 40000.0), ("e2", "Gemini", "Buy", None, None)]
    assert got[0].amount_usd == pytest.approx(4.8) and got[0].timestamp.microsecond == 500_000 and got[1].amount_usd is None
