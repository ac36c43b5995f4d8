"""Plan shapes that matter at scale."""

import re
from collections import Counter

import pytest

from satstack import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_windows_are_partitioned(spark, sf001):
    p = plan(jobs.daily_snapshots(spark, sf001))
    assert "SinglePartition" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(jobs.filter_transactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp)" in p or "PushedFilters: [In(source" in p or "In(source" in p


def test_kpis_read_only_needed_columns(spark, sf001):
    p = plan(jobs.portfolio_kpis(spark, sf001))
    for line in p.splitlines():
        if "ledger_txns" in line and "ReadSchema" in line:
            assert "exchange_rate" not in line and "fee_btc" not in line


def test_no_fact_window_on_one_partition(spark, sf001):
    for name in ["account_balance", "investment_value_history", "net_worth_snapshots", "spending_by_category"]:
        assert "SinglePartition" not in plan(getattr(jobs, name)(spark, sf001)), name


def test_fifo_windows_are_chunked(spark, sf001, monkeypatch):
    from satstack.operators import fifo

    # Keep the windows in the plan instead of reading them back from a checkpoint.
    monkeypatch.setattr(fifo, "reliable_checkpoint", lambda df: df)
    p = plan(jobs.fifo_capital_gains(spark, sf001))
    specs = [part for line in p.splitlines() for part in line.split("windowspecdefinition(")[1:]]
    assert specs
    for spec in specs:
        # Raw trades are windowed per (portfolio, day); the one-row-per-day
        # chunk table per portfolio, ordered by day.
        first, second = [x.strip() for x in spec.split(",")[:2]]
        assert first.startswith("portfolio_id") and second.startswith("_chunk"), spec


def test_asof_join_keeps_probes_out_of_windows(spark, sf001):
    p = plan(jobs.price_rewards_asof(spark, sf001))
    specs = [part for line in p.splitlines() for part in line.split("windowspecdefinition(")[1:]]
    assert specs
    # Windows run over lookup rows per time bucket, or over the per-bucket table.
    assert all(spec.startswith("_rb") for spec in specs)


@pytest.mark.parametrize("name", [
    "ingest_rewards", "build_ledger", "data_quality_report", "follow_link", "spending_anomalies", "weekly_summary", "net_worth_snapshots",
    "investment_value_history", "account_balance",
])
def test_large_tables_are_scanned_twice_at_most(spark, sf001, name):
    scans = Counter(re.findall(r"(\w+)\.parquet", jobs.__dict__[name](spark, sf001)._jdf.queryExecution().sparkPlan().toString()))
    for table in ("ledger_txns", "bank_txns", "invest_txns", "export_rows", "transfer_pages"):
        assert scans[table] <= 2, scans
