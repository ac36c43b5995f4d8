"""Manual entries and the table of all transactions, worked out by hand; all rows are made up for the test."""

import datetime as dt

from satstack.plans import manual
from satstack.plans.ledger import normalize_exports
from satstack.plans.transactions import all_transactions, refused_rows

SENT, TYPED = dt.datetime(2024, 5, 2, 10), dt.datetime(2024, 5, 1, 9)
ENTRIES = (
    "entry_id long, portfolio_id long, domain string, entered_at timestamp, timestamp timestamp, amount_usd double, notes string, source string, "
    "type string, amount_btc double, exchange_rate double, account_id string, description string, category string"
)
CANDLES = "pair string, timestamp long, close double"


def checked(spark, *rows):
    defaults = dict(portfolio_id=1, domain="bitcoin", entered_at=SENT, source="Strike", type="Buy", amount_btc=0.5, amount_usd=100.0)
    names = [field.split()[0] for field in ENTRIES.split(", ")]
    entries = [tuple({**dict.fromkeys(names), **defaults, "entry_id": i, **row}[n] for n in names) for i, row in enumerate(rows)]
    accounts = spark.createDataFrame([("A", 1, "checking"), ("B", 2, "checking"), ("R", 1, "brokerage")], "account_id string, portfolio_id long, account_type string")
    return manual.check_entries(spark.createDataFrame(entries, ENTRIES), accounts, spark.createDataFrame([("Strike",), ("Strike",)], "source string"))


def test_manual_entries(spark):
    bank = {"domain": "bank", "account_id": "A", "description": "Cash", "amount_usd": -5.0, "type": None, "source": None, "amount_btc": None}
    rows = checked(
        spark,
        {"type": " sELL "}, {"timestamp": TYPED, "exchange_rate": 7.0}, {"type": "Send", "amount_usd": None},
        {"type": "Gift"}, {"source": "strike"}, {"amount_btc": float("nan")}, {"amount_usd": 0.0}, {"type": None},
        bank, {**bank, "amount_usd": 3.0}, {**bank, "account_id": "B"}, {**bank, "account_id": "R"}, {**bank, "description": " \t"},
        {**bank, "amount_usd": float("nan")}, {"domain": "gold"},
    )
    got = {r.entry_id: r for r in rows.collect()}
    assert [got[i].reason for i in range(15)] == [
        None, None, None, "bad_type", "unknown_source", "bad_amount_btc", "bad_amount_usd", "bad_type",
        None, None, "unknown_account", "unknown_account", "no_description", "no_amount", "unknown_domain",
    ]
    assert (got[0].type, got[0].timestamp, got[0].exchange_rate) == ("Sell", SENT, 200.0)
    assert (got[1].timestamp, got[1].exchange_rate, got[2].exchange_rate) == (TYPED, 7.0, None)
    assert [(got[i].is_income, got[i].is_transfer) for i in (8, 9, 0)] == [(False, False), (True, False), (None, None)]
    ledger = {r.id: r for r in manual.ledger_entries(rows).collect()}
    assert set(ledger) == {"manual-0", "manual-1", "manual-2"} and ledger["manual-0"].source == "Strike"
    assert {(r.account_id, r.date, r.amount) for r in manual.bank_entries(rows).collect()} == {("A", SENT.date(), -5.0), ("A", SENT.date(), 3.0)}
