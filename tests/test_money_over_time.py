"""Recurring payments, returns, goals and price runs, worked out by hand on rows made up for the test."""

import datetime as dt
import json

import pytest

from satstack.plans.banking import recurring_payments
from satstack.plans.networth import time_to_goal
from satstack.plans.prices import candles_by_run, price_runs, run_report
from satstack.plans.returns import daily_growth, monthly_returns

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)


def test_rhythms(spark):
    def series(name, days, amount):
        return [(1, "A", START + n * DAY, f"{name}  {i}", amount + i) for i, n in enumerate(days)]

    rows = [
        *series("Rent #", [0, 31, 60, 91, 121], -900.0), *series("PAY", range(0, 98, 14), 100.0),
        *series("Shop", [0, 3, 40, 44, 90, 91, 160], -5.0), *series("Weekly", range(0, 25, 5), -5.0), *series("Short", [0, 30, 60], -5.0),
        (1, "A", START, None, -1.0), (1, "A", START, "Rent", None), (1, "A", START, "pay", 0.0),
    ]
    bank = spark.createDataFrame(rows, "portfolio_id long, account_id string, date date, description string, amount double")
    got = {r.merchant: r for r in recurring_payments(bank).collect()}
    assert set(got) == {"rent #", "pay"}
    assert (got["rent #"].gap_days, got["rent #"].direction, got["rent #"].typical_amount) == (30, "out", 898.0)
    assert (got["pay"].gap_days, got["pay"].occurrences, got["pay"].next_expected_date) == (14, 7, START + 98 * DAY)


@pytest.mark.parametrize("deposit", [0.0, 50.0])
def test_a_deposit_leaves_the_return_unchanged(spark, deposit):
    held = [(1, "bitcoin", "BTC", START + i * DAY, 2.0 + deposit * (i >= 2), 100.0 * 1.1**i) for i in range(4)]
    short = [(1, "bitcoin", "OLD", START + i * DAY, -1.0, 5.0 * (i + 1)) for i in range(4)]
    positions = spark.createDataFrame(held + short, "portfolio_id long, domain string, asset string, date date, qty double, close double")
    portfolios = spark.createDataFrame([(1,), (1,), (2,)], "portfolio_id long")
    rows = monthly_returns(daily_growth(positions), portfolios, ["bitcoin"], START, dt.date(2024, 2, 29)).orderBy("portfolio_id", "month").collect()
    assert [(r.portfolio_id, r.month, r.days_counted) for r in rows] == [(1, "2024-01", 3), (1, "2024-02", 0), (2, "2024-01", 0), (2, "2024-02", 0)]
    assert rows[0].return_pct == pytest.approx(33.1) and rows[1].cumulative_return_pct == pytest.approx(33.1)
    assert rows[1].return_pct is None and rows[2].cumulative_return_pct is None


def test_goals(spark):
    end, before = dt.date(2025, 12, 31), dt.date(2024, 12, 31)
    totals = {1: (0.0, 120.0), 2: (300.0, 60.0), 3: (90.0, 90.0)}  # rising, met and lost again, still
    rows = [(p, day, total) for p, pair in totals.items() for day, total in zip((before, end), pair)]
    nw = spark.createDataFrame(rows, "portfolio_id long, date date, total_net_worth double")
    got = {(r.portfolio_id, r.goal_usd, r.additional_monthly_income): (r.first_reached, r.months_to_goal) for r in time_to_goal(nw, [100.0, 150.0], [0.0, 30.0], before, end).collect()}
    assert got == {
        (1, 100.0, 0.0): (end, 0), (1, 100.0, 30.0): (end, 0), (1, 150.0, 0.0): (None, 3), (1, 150.0, 30.0): (None, 1),
        (2, 100.0, 0.0): (before, None), (2, 100.0, 30.0): (before, 4), (2, 150.0, 0.0): (before, None), (2, 150.0, 30.0): (before, 9),
        (3, 100.0, 0.0): (None, None), (3, 100.0, 30.0): (None, 1), (3, 150.0, 0.0): (None, None), (3, 150.0, 30.0): (None, 2),
    }
