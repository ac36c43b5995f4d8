"""Entity links, assets beside bitcoin and the brokerage feed, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from satstack.plans import edits as ED
from satstack.plans import investments as INV
from satstack.plans import snapshots as S
from tests.test_quiet_days import shuffled_rows

ACCOUNTS = "account_id string, portfolio_id long, institution string"
TRADES = "account_id string, trade_date date, action string, symbol string, description string, quantity double, price double, fees double, amount double"
DAY = dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([("a", 1, "Broker")], ACCOUNTS)


def test_bitcoin_feed(spark, accounts):
    trade = ("a", DAY, " BUY", "btc ", "x", 0.5, 40000.0, 1.0, -20000.0)
    rows = [trade, trade, ("a", DAY, "Staking Reward", "BTC", None, 0.1, None, None, None), ("a", DAY, "Sell", "BTC", None, 0.0, None, None, 1.0),
            ("a", DAY, "Service Fee", "BTC", None, 1.0, None, None, -1.0), ("unknown", DAY, "Buy", "BTC", None, 1.0, 1.0, 0.0, -1.0), ("a", DAY, "Buy", "VTI", None, 1.0, 1.0, 0.0, -1.0)]
    feed, rejects = INV.bitcoin_feed(spark.createDataFrame(rows, TRADES), accounts)
    found = feed.collect()
    assert sorted((r.type, r.source, r.amount_btc, r.amount_usd) for r in found if r.amount_usd) == [("Buy", "Broker", 0.5, 20000.0)] * 2
    assert len(found) == 3 and len({r.id for r in found}) == 3
    assert {r.id for r in INV.bitcoin_feed(spark.createDataFrame(rows[::-1], TRADES), accounts)[0].collect()} == {r.id for r in found}
    assert sorted(r.reason for r in rejects.collect()) == ["no_quantity", "no_trade"]


def test_two_assets(spark, accounts):
    trades = [("a", DAY, "Buy", "VTI", None, 4.0, 50.0, 0.0, -200.0), ("a", DAY + dt.timedelta(1), "Sell", "VTI", None, 1.0, 60.0, 0.0, 60.0)]
    investments = INV.normalize_investments(spark.createDataFrame(trades, TRADES), accounts)
    ledger = spark.createDataFrame([(1, dt.datetime(2024, 1, 3, 12), "Buy", None, 0.5, 20000.0)], "portfolio_id long, timestamp timestamp, type string, notes string, amount_btc double, amount_usd double")
    closes = spark.createDataFrame([(dt.date(2024, 1, 3), 44000.0)], "date date, close double")
    prices = spark.createDataFrame([("VTI", DAY, 50.0)], "symbol string, date date, close double")
    got = S.multi_asset_snapshots(ledger, investments, closes, INV.filled_closes(prices, dt.date(2024, 1, 3)), dt.date(2024, 1, 3))
    assert sorted((r.asset, r.date.day, r.cumulative_quantity, r.value_usd, r.unrealized_pnl_usd) for r in got.collect()) == [
        ("BTC", 3, 0.5, 22000.0, 2000.0), ("VTI", 2, 4.0, 200.0, 0.0), ("VTI", 3, 3.0, 150.0, -50.0),
    ]


def test_every_link_both_ways(spark):
    columns = "portfolio_id long, source string, date date, account_id string, category string, month string, chosen boolean"
    here, there = (1, "s", DAY, "a", "c", "2024-01", True), (2, "t", DAY, "b", "d", "2024-01", False)
    names = {name for left, right, _ in ED.LINKS.values() for name in (left, right)}
    entities = {name: spark.createDataFrame([here, here, there, (None,) * 7], columns) for name in names}
    rows = ED.follow_all_links(entities, dict.fromkeys(names, "chosen")).collect()
    assert {(r.link, r.from_entity) for r in rows} == {(link, end) for link, ends in ED.LINKS.items() for end in ends[:2]}
    assert len(rows) == 24 and {r.portfolio_id for r in rows} == {1}


def test_rows_of_days_not_selected_are_not_shuffled(spark):
    days = spark.range(5000).select((F.col("id") % 50).alias("portfolio_id"), F.date_add(F.lit(DAY), (F.col("id") / 50).cast("int")).alias("date"))
    chosen = days.filter(F.col("date") == DAY).filter("portfolio_id < 20")
    linked = ED.follow_link(chosen.hint("merge"), days, "snapshot_transactions")
    assert shuffled_rows(linked) < 200
    assert sorted(linked.collect()) == [(i, DAY) for i in range(20)]
