"""Days without transactions are filled in where they are added up: they are never shuffled."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from satstack.plans import banking, investments, networth, returns, snapshots

START, END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
PORTFOLIOS = 100


def shuffled_rows(df) -> int:
    """Runs ``df`` and returns the number of rows that its shuffles wrote."""

    def walk(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(walk(plan.children().apply(i)) for i in range(plan.children().size()))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def _for_each_portfolio(spark, rows, schema):
    return spark.range(PORTFOLIOS).withColumnRenamed("id", "portfolio_id").crossJoin(F.broadcast(spark.createDataFrame(rows, schema)))


def _trades(spark):
    rows = [("ABC", dt.date(2024, 1, 10), "buy", 2.0), ("XYZ", dt.date(2024, 1, 12), "buy", 1.0), ("ABC", dt.date(2024, 2, 1), "sell", 2.0)]
    return _for_each_portfolio(spark, rows, "symbol string, date date, action string, quantity double")


def _prices(spark):
    rows = [("ABC", dt.date(2024, 1, 1), 5.0), ("ABC", dt.date(2024, 1, 20), 7.0), ("XYZ", dt.date(2024, 1, 15), 3.0)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_value_history_shuffles_only_days_with_trades(spark):
    history = investments.investment_value_history(_trades(spark), _prices(spark), END)
    assert shuffled_rows(history) < 20 * PORTFOLIOS
    found = {r.date: (r.investment_value_usd, r.position_count) for r in history.filter("portfolio_id = 7").collect()}
    assert len(found) == 82
    for day, value in {(1, 10): (10, 1), (1, 14): (10, 2), (1, 15): (13, 2), (1, 31): (17, 2), (2, 1): (3, 1), (3, 31): (3, 1)}.items():
        assert found[dt.date(2024, *day)] == value

def test_growth_of_positions_shuffles_only_days_with_trades(spark):
    held = investments.daily_positions(_trades(spark), _prices(spark), END)
    growth = returns.daily_growth(held.withColumn("domain", F.lit("investment")).withColumnRenamed("symbol", "asset"))
    assert shuffled_rows(growth) < 20 * PORTFOLIOS
    assert {r.date: r.growth for r in growth.filter("portfolio_id = 7").collect()}[dt.date(2024, 1, 20)] == 17 / 13

@pytest.fixture(scope="module")
def net_worth(spark):
    """Each portfolio has a bank account, a card, brokerage trades and a bitcoin purchase."""
    accounts = _for_each_portfolio(spark, [("checking",), ("credit_card",)], "account_type string").withColumn("account_id", F.concat("account_type", "portfolio_id"))
    bank = [("checking", dt.date(2023, 12, 1), 100.0), ("checking", dt.date(2024, 2, 1), 50.0), ("credit_card", dt.date(2024, 1, 5), -30.0)]
    bank = _for_each_portfolio(spark, bank, "account_type string, date date, amount double").withColumn("account_id", F.concat("account_type", "portfolio_id"))
    ledger = _for_each_portfolio(
        spark, [(dt.datetime(2024, 1, 3), "Buy", 2.0, 8.0, None)], "timestamp timestamp, type string, amount_btc double, amount_usd double, notes string"
    )
    closes = spark.createDataFrame([(dt.date(2024, 1, 3) + dt.timedelta(i), 4.0) for i in range(89)], "date date, close double")
    return networth.net_worth_snapshots(
        accounts, banking.account_balance(bank, END), investments.investment_value_history(_trades(spark), _prices(spark), END),
        snapshots.daily_snapshots(ledger, closes, END), START, END,
    )


def test_net_worth_shuffles_only_active_days(net_worth):
    assert shuffled_rows(net_worth) < 40 * PORTFOLIOS
    found = {r.date: (r.cash_usd, r.card_debt_usd, r.investment_usd, r.bitcoin_usd, r.daily_change_usd) for r in net_worth.filter("portfolio_id = 7").collect()}
    assert len(found) == 91
    for day, value in {(1, 1): (100, 0, 0, 0, None), (1, 3): (100, 0, 0, 8, 8), (1, 5): (100, 30, 0, 8, -30), (2, 1): (150, 30, 3, 8, 36)}.items():
        assert found[dt.date(2024, *day)] == value

def test_net_worth_shuffles_stored_snapshots_once(spark):
    accounts = _for_each_portfolio(spark, [("checking",)], "account_type string").withColumn("account_id", F.col("portfolio_id").cast("string"))
    bank = _for_each_portfolio(spark, [(START, 100.0)], "date date, amount double").withColumn("account_id", F.col("portfolio_id").cast("string"))
    days = [(START + dt.timedelta(i), float(i)) for i in range(91)]
    stored = _for_each_portfolio(spark, days, "date date, portfolio_value_usd double").localCheckpoint()
    history = investments.investment_value_history(_trades(spark), _prices(spark), END)
    worth = networth.net_worth_snapshots(accounts, banking.account_balance(bank, END), history, networth.stored_values(stored), START, END)
    assert shuffled_rows(worth) < (91 + 40) * PORTFOLIOS
    assert {r.date: r.total_net_worth for r in worth.filter("portfolio_id = 7").collect()}[END] == 193.0

def test_latest_net_worth_shuffles_only_active_days(net_worth):
    total = networth.total_net_worth(net_worth)
    assert shuffled_rows(total) < 40 * PORTFOLIOS
    assert {(r.as_of_date, r.total_net_worth) for r in total.collect()} == {(END, 131.0)}

def test_time_to_goal_shuffles_only_active_days(net_worth):
    goals = networth.time_to_goal(net_worth, [140.0], [0.0], START, END)
    assert shuffled_rows(goals) < 40 * PORTFOLIOS
    assert {(r.current_usd, r.first_reached, r.months_to_goal) for r in goals.collect()} == {(131.0, None, 4)}

def test_weekly_summary_shuffles_weeks_not_days(spark, net_worth):
    money = _for_each_portfolio(spark, [(dt.date(2024, 2, 1), 50.0)], "date date, amount double")
    flagged = _for_each_portfolio(spark, [(dt.datetime(2024, 1, 3),)], "timestamp timestamp")
    weeks = networth.weekly_summary(net_worth, money, money, flagged)
    assert shuffled_rows(weeks) < 80 * PORTFOLIOS
    found = {r.week_start: (r.net_worth_change_usd, r.spend_usd, r.flagged_count) for r in weeks.filter("portfolio_id = 7").collect()}
    assert found[dt.date(2024, 1, 1)] == (None, 0, 1) and found[dt.date(2024, 1, 29)] == (36, 50, 0)
