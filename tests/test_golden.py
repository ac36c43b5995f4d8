"""A 13-row ledger whose snapshots, KPIs and FIFO lots are worked out by hand.

The rows are made up for the test; each one pins a rule (rounding ties,
the cold-storage note, null notes, IBIT Sells in holdings, sources left out
of total profit).
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from satstack.plans import metrics as M
from satstack.plans import snapshots as S
from satstack.plans import tax as TX

ROWS = [
    ("t01", "2024-01-01 10:07:29", "Strike", "Buy", 0.5, 20000.0, 10.0, None),
    ("t02", "2024-01-01 10:07:30", "Gemini", "Buy", 0.25, 10000.0, None, "Reward"),
    ("t03", "2024-01-01 23:53:00", "Coinbase", "Buy", 1.0, 42000.0, 20.0, None),
    ("t04", "2024-01-02 12:00:00", "Coinbase", "Sell", 0.5, 22000.0, 5.0, None),
    ("t05", "2024-01-02 13:00:00", "Strike", "Send", 0.25, 11000.0, None, "Send to Cold Storage"),
    ("t06", "2024-01-02 13:30:00", "Sparrow", "Receive", 0.25, 0.0, None, None),
    ("t07", "2024-01-04 09:00:00", "Strike", "Send", 0.125, 5500.0, None, None),
    ("t08", "2024-01-04 10:00:00", "Strike", "Send", 0.0625, 2750.0, 1.0, "Payment"),
    ("t09", "2024-01-04 15:00:00", "IBIT", "Buy", 0.5, 23000.0, None, None),
    ("t10", "2024-01-05 08:00:00", "CashApp", "Buy", 0.125, 6000.0, 2.0, None),
    ("t11", "2024-01-05 09:00:00", "Exodus", "Buy", 0.25, 12000.0, None, None),
    ("t12", "2024-01-05 10:00:00", "IBIT", "Sell", 0.125, 6125.0, None, None),
    ("t13", "2024-01-05 11:00:00", "Gemini", "Send", 0.125, 6000.0, None, "Withdrawal"),
]
SCHEMA = (
    "id string, ts string, source string, type string, amount_btc double, amount_usd double, "
    "fee_usd double, notes string"
)


@pytest.fixture(scope="module")
def ledger(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.select(
        F.lit(1).cast("bigint").alias("portfolio_id"), "id", F.to_timestamp("ts").alias("timestamp"), "source", "type",
        "amount_btc", "amount_usd", F.lit(None).cast("double").alias("exchange_rate"),
        F.lit(None).cast("double").alias("fee_btc"), "fee_usd", "notes",
    )


@pytest.fixture(scope="module")
def closes(spark):
    rows = [("2024-01-01", 40000.0), ("2024-01-02", 44000.0), ("2024-01-04", 46000.0), ("2024-01-05", 48000.0)]
    return spark.createDataFrame(rows, "d string, close double").select(F.to_date("d").alias("date"), "close")


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame([("XXBTZUSD", 50000.0)], "pair string, price double")


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)


def test_daily_snapshots(ledger, closes):
    got = S.daily_snapshots(ledger, closes, dt.date(2024, 1, 6)).orderBy("date").collect()
    expected = [
        (dt.date(2024, 1, 1), 2, 0.75, 30000, 0.75, 0.75, 30000, 40000, 30000, None),
        (dt.date(2024, 1, 2), 4, 1.0, 42000, 0.5, 1.25, 72000, 44000, 55000, 83.333333),
        (dt.date(2024, 1, 3), 0, 0, 0, 0, 1.25, 72000, None, None, None),
        (dt.date(2024, 1, 4), 3, 0.5, 23000, 0.4375, 1.6875, 95000, 46000, 77625, None),
        (dt.date(2024, 1, 5), 4, 0.375, 18000, 0.125, 1.8125, 113000, 48000, 87000, 12.077295),
        (dt.date(2024, 1, 6), 0, 0, 0, 0, 1.8125, 113000, None, None, None),
    ]
    assert len(got) == len(expected)
    for r, e in zip(got, expected):
        assert r["date"] == e[0]
        assert r["transaction_count"] == e[1]
        vals = [r["btc_bought_today"], r["usd_spent_today"], r["net_btc_change"], r["cumulative_btc_holdings"],
                r["cumulative_cost_basis"], r["closing_price_usd"], r["portfolio_value_usd"]]
        for v, x in zip(vals, e[2:9]):
            assert close(v, x), (r, e)
        assert close(r["daily_return_pct"], e[9], tol=1e-5), (r, e)
        assert r["net_cost_basis_change"] == r["usd_spent_today"]
        assert r["snapshot_id"] == e[0].isoformat()


def test_portfolio_kpis(ledger, quotes):
    r = M.portfolio_kpis(ledger, quotes).collect()[0]
    assert close(r["total_btc_holdings"], 0.875)
    assert close(r["total_portfolio_value"], 43750)
    assert close(r["total_usd_profit"], 13750)
    assert close(r["total_cost_basis"], 113000)
    assert close(r["average_purchase_price"], 43047.619048, tol=1e-5)
    assert close(r["total_fees_paid"], 38)
    assert close(r["overall_return_percentage"], -61.283186, tol=1e-5)


def test_profit_by_source(ledger, quotes):
    got = {r["source"]: r["profit_usd"] for r in M.total_profit_by_source(ledger, quotes).collect()}
    assert got.keys() == {"Coinbase", "Gemini", "Exodus", "IBIT", "Strike"}
    for s, v in {"Coinbase": 5000, "Gemini": 2500, "Exodus": 500, "IBIT": 1875, "Strike": 3875}.items():
        assert close(got[s], v), (s, got[s])


def test_returns_of_a_zero_cost_receive(ledger, quotes):
    r = M.with_returns(ledger.filter("id = 't06'"), quotes).collect()[0]
    assert close(r["total_return"], 12500) and r["total_return_pct"] == 0.0


def test_fifo(ledger):
    got = sorted(
        (r["sell_id"], r["buy_id"], r["quantity_btc"], r["gain_usd"]) for r in TX.fifo_capital_gains(ledger).collect()
    )
    assert got == [("t04", "t01", 0.5, 2000.0), ("t12", "t02", 0.125, 1125.0)]


def test_empty_ledger_gives_empty_frames(ledger, closes, quotes):
    empty = ledger.limit(0)
    assert S.daily_snapshots(empty, closes, dt.date(2024, 1, 6)).count() == 0
    assert M.portfolio_kpis(empty, quotes).count() == 0
    assert TX.fifo_capital_gains(empty).count() == 0
