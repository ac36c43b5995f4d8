"""Properties that must hold over whole tables."""

from pyspark.sql import functions as F

from satstack import jobs
from satstack.plans import ledger as L
from satstack.plans import snapshots as S
from satstack.plans import tax as TX
from satstack.sources.tables import Tables


def test_lookups_keep_every_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    n = t.ledger_txns.count()
    assert L.backfill_exchange_rate(t.ledger_txns, t.candles_15m).count() == n
    assert jobs.price_rewards_asof(spark, odd_dir).count() == jobs.parse_transfer_pages(spark, odd_dir).filter(
        "type = 'Reward'").select("portfolio_id", "eid", "timestampms").distinct().count()


def test_spines_have_no_gaps(spark, odd_dir):
    snaps = jobs.daily_snapshots(spark, odd_dir)
    spans = snaps.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n"), (F.datediff(F.max("date"), F.min("date")) + 1).alias("days")
    )
    assert spans.filter("n != days").count() == 0
    bal = jobs.account_balance(spark, odd_dir).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), (F.datediff(F.max("date"), F.min("date")) + 1).alias("days")
    )
    assert bal.filter("n != days").count() == 0


def test_a_portfolio_does_not_depend_on_others(spark, odd_dir):
    t = Tables(spark, odd_dir)
    closes = jobs._closes(t)
    one = t.ledger_txns.select("portfolio_id").distinct().orderBy("portfolio_id").first()[0]
    alone = S.daily_snapshots(t.ledger_txns.filter(F.col("portfolio_id") == one), closes, jobs.SNAPSHOT_AS_OF)
    together = S.daily_snapshots(t.ledger_txns, closes, jobs.SNAPSHOT_AS_OF).filter(F.col("portfolio_id") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_fifo_conserves_quantity(spark, odd_dir):
    ledger = Tables(spark, odd_dir).ledger_txns
    sells = ledger.filter(
        (F.col("type") == "Sell") & F.col("timestamp").isNotNull() & (F.col("amount_btc") > 0) & F.col("amount_usd").isNotNull()
    ).groupBy("portfolio_id", F.col("id").alias("sell_id")).agg(F.sum(F.round(F.col("amount_btc") * 1e8)).alias("sold"))
    pieces = TX.fifo_capital_gains(ledger).groupBy("portfolio_id", "sell_id").agg(
        F.sum(F.round(F.col("quantity_btc") * 1e8)).alias("matched")
    )
    j = sells.join(pieces, ["portfolio_id", "sell_id"], "full")
    assert j.filter(F.col("sold").isNull() | F.col("matched").isNull() | (F.col("sold") != F.col("matched"))).count() == 0
    buys = ledger.filter(
        (F.col("type") == "Buy") & F.col("timestamp").isNotNull() & (F.col("amount_btc") > 0) & F.col("amount_usd").isNotNull()
    ).groupBy("portfolio_id", F.col("id").alias("buy_id")).agg(F.sum(F.round(F.col("amount_btc") * 1e8)).alias("bought"))
    used = TX.fifo_capital_gains(ledger).filter(F.col("buy_id").isNotNull()).groupBy("portfolio_id", "buy_id").agg(
        F.sum(F.round(F.col("quantity_btc") * 1e8)).alias("used")
    )
    assert used.join(buys, ["portfolio_id", "buy_id"], "left").filter(
        F.col("bought").isNull() | (F.col("used") > F.col("bought"))
    ).count() == 0
