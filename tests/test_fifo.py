"""FIFO matching against a plain lot-queue replay over whole ledgers."""

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from satstack.plans import tax as TX
from tests.conftest import data_root


def brute_fifo(rows, left=None):
    """rows: (portfolio_id, id, ts, type, btc, usd) of valid Buys and Sells.  What is left of Buys is added to ``left``."""
    out = []
    by_p = collections.defaultdict(list)
    for r in rows:
        by_p[r[0]].append(r)
    for pid, rs in by_p.items():
        rs.sort(key=lambda r: (r[2], 0 if r[3] == "Buy" else 1, r[1], r[4], r[5]))
        lots = collections.deque()
        for _, rid, ts, typ, btc, usd in rs:
            q = max(1, round(btc * TX.UNITS_PER_BTC))
            if typ == "Buy":
                lots.append([q, rid, btc, usd])
                continue
            while q > 0 and lots:
                take = min(q, lots[0][0])
                out.append((pid, rid, lots[0][1], take))
                lots[0][0] -= take
                q -= take
                if lots[0][0] == 0:
                    lots.popleft()
            if q > 0:
                out.append((pid, rid, None, q))
        if left is not None:
            left += [(pid, rid, q) for q, rid, _, _ in lots]
    return sorted(out, key=lambda r: (r[0], r[1], r[2] or "", r[3]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fifo_matches_lot_queue(spark, folder):
    path = f"{data_root()}/{folder}/ledger_txns.parquet"
    rows = duckdb.connect().execute(
        f"SELECT portfolio_id, id, epoch_us(timestamp), type, amount_btc, amount_usd FROM read_parquet('{path}') "
        "WHERE type IN ('Buy','Sell') AND timestamp IS NOT NULL AND amount_btc > 0 AND amount_usd IS NOT NULL"
    ).fetchall()
    expected = brute_fifo(rows)
    got = TX.fifo_capital_gains(spark.read.parquet(path)).select(
        "portfolio_id", "sell_id", "buy_id", F.round(F.col("quantity_btc") * TX.UNITS_PER_BTC).cast("long").alias("q")
    ).collect()
    got = sorted(((r[0], r[1], r[2], r[3]) for r in got), key=lambda r: (r[0], r[1], r[2] or "", r[3]))
    assert got == expected
    left = []
    brute_fifo(rows, left)
    quotes = spark.createDataFrame([("XXBTZUSD", 50000.0)], "pair string, price double")
    lots = TX.open_tax_lots(spark.read.parquet(path), quotes).select(
        "portfolio_id", "buy_id", F.round(F.col("remaining_btc") * TX.UNITS_PER_BTC).cast("long")
    ).collect()
    assert sorted(map(tuple, lots)) == sorted(lot for lot in left if lot[2] >= TX.LEAST_LOT_BTC * TX.UNITS_PER_BTC)


def test_open_lots_by_hand(spark):
    # Made-up trades: one lot partly sold, one bought on a leap day, and a portfolio without sales.
    rows = [(1, "a", "2023-05-01 23:59:59", "Buy", 1.0, 100.0), (1, "b", "2024-02-29 12:00:00", "Buy", 2.0, 300.0),
            (1, "s", "2024-03-01 00:00:00", "Sell", 0.75, 100.0), (1, "x", "2024-03-02 00:00:00", "Send", 1.0, 100.0), (2, "c", "2024-01-01 00:00:00", "Buy", 4.0, 8.0)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, id string, ts string, type string, amount_btc double, amount_usd double")
    quotes = spark.createDataFrame([("XXBTZUSD", 200.0)], "pair string, price double")
    ledger = df.withColumn("timestamp", F.to_timestamp("ts"))
    got = {r.buy_id: (r.remaining_btc, r.cost_usd, r.market_value_usd, r.unrealized_gain_usd, str(r.long_term_from)) for r in TX.open_tax_lots(ledger, quotes).collect()}
    assert got == {"a": (0.25, 25.0, 50.0, 25.0, "2024-05-02"), "b": (2.0, 300.0, 400.0, 100.0, "2025-03-01"), "c": (4.0, 8.0, 800.0, 792.0, "2025-01-02")}
    unpriced = TX.open_tax_lots(ledger, quotes.limit(0)).collect()
    assert len(unpriced) == 3 and all(r.market_value_usd is None and r.unrealized_gain_usd is None for r in unpriced)


def test_tax_year_by_hand(spark):
    # Made-up rows of one owner: wages, a refund, interest of both kinds, a dividend and three sales.
    day = lambda text: F.to_date(F.lit(text))
    bank = spark.createDataFrame(
        [("ACME payroll 7", 100.0), ("Dir Dep x", 20.0), ("PAYROLL fix", -5.0), ("Interest payment", 1.5), ("Shop", -9.0), (None, 4.0)], "description string, amount double"
    ).select(F.lit(1).cast("long").alias("portfolio_id"), day("2024-12-31").alias("date"), "description", "amount")
    inv = spark.createDataFrame([("dividend", 7.0), ("interest", 0.5), ("buy", -50.0), ("dividend", None)], "action string, amount_usd double").select(
        F.lit(1).cast("long").alias("portfolio_id"), day("2024-01-01").alias("date"), "action", "amount_usd"
    )
    gains = spark.createDataFrame([(False, 3.0, "2024-06-01"), (True, -2.0, "2024-06-01"), (True, 10.0, "2025-01-01")], "long_term boolean, gain_usd double, d string").select(
        F.lit(1).cast("long").alias("portfolio_id"), F.to_timestamp("d").alias("disposed"), "long_term", "gain_usd"
    )
    got = {r.year: tuple(r)[2:] for r in TX.tax_year_summary(bank, inv, gains).collect()}
    assert got == {2024: (120.0, 7.0, 2.0, 3.0, -2.0), 2025: (0.0, 0.0, 0.0, 0.0, 10.0)}


def test_oversold_sell_keeps_its_quantity(spark):
    # Made-up trades: a Sell larger than the holdings, then a later Buy.
    rows = [(1, "b1", "2024-01-01 00:00:00", "Buy", 1.0, 100.0), (1, "s1", "2024-01-02 00:00:00", "Sell", 1.5, 300.0),
            (1, "b2", "2024-01-03 00:00:00", "Buy", 1.0, 100.0), (1, "s2", "2024-01-04 00:00:00", "Sell", 0.5, 100.0)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, id string, ts string, type string, amount_btc double, amount_usd double")
    df = df.withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    got = sorted(
        ((r["sell_id"], r["buy_id"] or "", r["quantity_btc"], r["gain_usd"]) for r in TX.fifo_capital_gains(df).collect())
    )
    # s1 takes all of b1, 0.5 is unmatched (gain = proceeds); s2 takes b2, not a lot sold short.
    assert got == [("s1", "", 0.5, 100.0), ("s1", "b1", 1.0, 100.0), ("s2", "b2", 0.5, 50.0)]


def test_trades_of_very_different_sizes(spark):
    # Made-up trades: one huge Buy after many tiny ones, some below a satoshi, and a Sell across all of them.
    rows = [(1, f"b{i:03}", i, "Buy", 3e-9 if i % 3 else 0.001 * i, 1.0) for i in range(1, 300)]
    rows += [(1, "b_huge", 300, "Buy", 50_000.0, 1e9), (1, "s_tiny", 301, "Sell", 4e-9, 1.0)]
    rows += [(1, f"s{i:03}", 301 + i, "Sell", 0.002 * i, 1.0) for i in range(1, 150)] + [(1, "s_most", 900, "Sell", 49_000.0, 1e9)]
    df = spark.createDataFrame(rows, "portfolio_id bigint, id string, s bigint, type string, amount_btc double, amount_usd double")
    got = TX.fifo_capital_gains(df.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")).collect()
    pieces = sorted(((1, r.sell_id, r.buy_id, round(r.quantity_btc * TX.UNITS_PER_BTC)) for r in got), key=lambda r: (r[1], r[2] or "", r[3]))
    assert pieces == brute_fifo(rows)
