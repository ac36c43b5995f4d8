"""Daily portfolio snapshots and the series derived from them.

Transactions are first reduced to one row per portfolio and day; only then
do the running windows run, partitioned by portfolio.  A window partition
is therefore bounded by the calendar (days since the first transaction),
however many transactions a portfolio has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.functions.money import BTC_SCALE
from satstack.functions.rules import signed_btc_delta
from satstack.functions.time import month_key, round_quarter_hour
from satstack.operators.spine import kept_together

DEC = f"decimal(28,{BTC_SCALE})"
ACTIVITY = ["transaction_count", "btc_bought_today", "usd_spent_today", "net_btc_change", "net_cost_basis_change"]
SNAPSHOT_COLUMNS = [
    "portfolio_id", "date", *ACTIVITY, "cumulative_btc_holdings", "cumulative_cost_basis",
    "closing_price_usd", "portfolio_value_usd", "daily_return_pct", "snapshot_id",
]


def daily_activity(ledger: DataFrame, keys: list[str] = ["portfolio_id"]) -> DataFrame:
    """Per key and day: counts and exact (decimal) sums of the day's activity."""
    rows = ledger.filter(F.col("timestamp").isNotNull()).withColumn(
        "date", F.to_date(round_quarter_hour(F.col("timestamp")))
    )
    is_buy = F.col("type") == "Buy"
    delta = signed_btc_delta(F.col("type"), F.col("notes"), F.col("amount_btc"))
    return rows.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.when(is_buy, F.col("amount_btc")).cast(DEC)).alias("btc_bought_today"),
        F.sum(F.when(is_buy, F.col("amount_usd")).cast(DEC)).alias("usd_spent_today"),
        F.sum(delta.cast(DEC)).alias("net_btc_change"),
    )


def daily_snapshots(ledger: DataFrame, closes: DataFrame, as_of, keys: list[str] = ["portfolio_id"]) -> DataFrame:
    """One row per key and day from the first transaction date to ``as_of``.

    ``closes`` is ``(date, close)`` with one row per day (calendar-bounded,
    broadcast), or has one row per key and day.  Value is holdings times that
    day's close, with no forward fill; the daily return compares with the
    previous day's value.  The ledger is read once: each active day is
    followed by the quiet days up to the next one.
    """
    end = F.to_date(F.lit(str(as_of)))
    active = daily_activity(ledger, keys).filter(F.col("date") <= end).withColumnRenamed("date", "_active")
    active = kept_together(active, keys[0])
    following = F.lead("_active").over(Window.partitionBy(*keys).orderBy("_active"))
    days = active.withColumn("_last", F.coalesce(F.date_sub(following, 1), end)).withColumn(
        "date", F.explode(F.sequence("_active", "_last"))
    )
    on_day = lambda c, kind: F.coalesce(F.when(F.col("date") == F.col("_active"), F.col(c)), F.lit(0).cast(kind)).alias(c)
    daily = days.select(
        *keys, "date", on_day("transaction_count", "bigint"), *(on_day(c, DEC) for c in ("btc_bought_today", "usd_spent_today", "net_btc_change"))
    )
    running = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("cumulative_btc_holdings", F.sum("net_btc_change").over(running)).withColumn(
        "cumulative_cost_basis", F.sum("usd_spent_today").over(running)
    )
    close_keys = ["date"] + [k for k in keys if k in closes.columns]
    closes = closes.select(*close_keys, F.col("close").alias("closing_price_usd"))
    priced = daily.join(F.broadcast(closes) if close_keys == ["date"] else closes, close_keys, "left")
    value = F.col("cumulative_btc_holdings").cast("double") * F.col("closing_price_usd")
    priced = priced.withColumn("portfolio_value_usd", value)
    prev = F.lag("portfolio_value_usd").over(Window.partitionBy(*keys).orderBy("date"))
    ret = F.when(prev != 0, (F.col("portfolio_value_usd") - prev) / prev * 100)
    out = priced.withColumn("daily_return_pct", ret)
    return out.select(
        *keys,
        "date",
        "transaction_count",
        F.col("btc_bought_today").cast("double").alias("btc_bought_today"),
        F.col("usd_spent_today").cast("double").alias("usd_spent_today"),
        F.col("net_btc_change").cast("double").alias("net_btc_change"),
        F.col("usd_spent_today").cast("double").alias("net_cost_basis_change"),
        F.col("cumulative_btc_holdings").cast("double").alias("cumulative_btc_holdings"),
        F.col("cumulative_cost_basis").cast("double").alias("cumulative_cost_basis"),
        "closing_price_usd",
        "portfolio_value_usd",
        "daily_return_pct",
        F.date_format("date", "yyyy-MM-dd").alias("snapshot_id"),
    )


def performance_series(snapshots: DataFrame) -> DataFrame:
    """Value against cost basis per day, with profit and return percent."""
    profit = F.col("portfolio_value_usd") - F.col("cumulative_cost_basis")
    return snapshots.select(
        "portfolio_id", "date", "portfolio_value_usd", "cumulative_cost_basis",
        profit.alias("profit_usd"),
        F.when(F.col("cumulative_cost_basis") != 0, profit / F.col("cumulative_cost_basis") * 100).alias("return_pct"),
    )


def accumulation_series(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("portfolio_id", "date", "cumulative_btc_holdings", "cumulative_cost_basis")


def unrealized_pnl(snapshots: DataFrame) -> DataFrame:
    """Market value less cumulative cost basis (sold bitcoin stays a cost)."""
    return snapshots.select(
        "portfolio_id", "date", (F.col("portfolio_value_usd") - F.col("cumulative_cost_basis")).alias("unrealized_pnl_usd")
    )


def drawdown_and_rolling(snapshots: DataFrame, window_rows: int = 7) -> DataFrame:
    """Drawdown from the running peak value and an n-row rolling mean of value."""
    w = Window.partitionBy("portfolio_id").orderBy("date")
    peak = F.max("portfolio_value_usd").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mean = F.avg("portfolio_value_usd").over(w.rowsBetween(1 - window_rows, Window.currentRow))
    out = snapshots.select("portfolio_id", "date", "portfolio_value_usd", peak.alias("peak_value_usd"), mean.alias("rolling_mean_7"))
    dd = F.when(F.col("peak_value_usd") != 0, F.col("portfolio_value_usd") / F.col("peak_value_usd") - 1)
    return out.select("portfolio_id", "date", "portfolio_value_usd", "peak_value_usd", dd.alias("drawdown"), "rolling_mean_7")


def growth_since_inception(snapshots: DataFrame) -> DataFrame:
    """Percent growth from the first snapshot with a non-null, non-zero value.

    The base is found with an aggregate per portfolio and joined back.
    """
    base = (
        snapshots.filter(F.col("portfolio_value_usd").isNotNull() & (F.col("portfolio_value_usd") != 0))
        .groupBy("portfolio_id")
        .agg(F.min_by("portfolio_value_usd", "date").alias("base_value"), F.min("date").alias("_base_date"))
    )
    j = snapshots.join(base, "portfolio_id", "left")
    growth = F.when(F.col("date") >= F.col("_base_date"), (F.col("portfolio_value_usd") / F.col("base_value") - 1) * 100)
    return j.select("portfolio_id", "date", "base_value", growth.alias("growth_pct"))


def dca_monthly(ledger: DataFrame) -> DataFrame:
    """Per portfolio and month of Buys: count, dollars, bitcoin and average price."""
    buys = ledger.filter((F.col("type") == "Buy") & F.col("timestamp").isNotNull())
    m = month_key(round_quarter_hour(F.col("timestamp")))
    agg = buys.groupBy("portfolio_id", m.alias("month")).agg(
        F.count(F.lit(1)).alias("buy_count"),
        F.coalesce(F.sum(F.col("amount_usd").cast(DEC)), F.lit(0).cast(DEC)).alias("usd"),
        F.coalesce(F.sum(F.col("amount_btc").cast(DEC)), F.lit(0).cast(DEC)).alias("btc"),
    )
    usd = F.col("usd").cast("double")
    btc = F.col("btc").cast("double")
    return agg.select(
        "portfolio_id", "month", "buy_count", usd.alias("usd_spent"), btc.alias("btc_bought"),
        F.when(btc != 0, usd / btc).alias("avg_price_usd"),
    )


def multi_asset_snapshots(ledger: DataFrame, investments: DataFrame, btc_closes: DataFrame, asset_closes: DataFrame, as_of) -> DataFrame:
    """Daily snapshots and their metrics per portfolio, held asset and day.

    Bitcoin comes from the ledger, traded symbols from the normalised
    brokerage rows (rewards and splits add quantity at no cost).
    ``asset_closes`` is ``(symbol, date, close)``.
    """
    columns = ["portfolio_id", "asset", "timestamp", "type", "notes", "amount_btc", "amount_usd"]
    bitcoin = ledger.withColumn("asset", F.lit("BTC")).select(*columns)
    traded = investments.filter(F.col("symbol").isNotNull() & F.col("action").isin("buy", "reward", "split", "sell")).select(
        "portfolio_id", F.col("symbol").alias("asset"), F.col("date").cast("timestamp").alias("timestamp"),
        F.when(F.col("action") == "sell", "Sell").otherwise("Buy").alias("type"), F.lit(None).cast("string").alias("notes"),
        F.col("quantity").alias("amount_btc"), F.when(F.col("action") == "buy", F.abs("amount_usd")).alias("amount_usd"),
    )
    closes = btc_closes.select(F.lit("BTC").alias("asset"), "date", "close").unionByName(
        asset_closes.select(F.col("symbol").alias("asset"), "date", "close")
    )
    days = daily_snapshots(bitcoin.unionByName(traded), closes, as_of, keys=["portfolio_id", "asset"])
    profit = F.col("portfolio_value_usd") - F.col("cumulative_cost_basis")
    return days.select(
        "portfolio_id", "asset", "date", "transaction_count",
        F.col("btc_bought_today").alias("quantity_bought_today"), "usd_spent_today",
        F.col("net_btc_change").alias("net_quantity_change"), F.col("cumulative_btc_holdings").alias("cumulative_quantity"),
        "cumulative_cost_basis", "closing_price_usd", F.col("portfolio_value_usd").alias("value_usd"), "daily_return_pct",
        profit.alias("unrealized_pnl_usd"), F.when(F.col("cumulative_cost_basis") != 0, profit / F.col("cumulative_cost_basis") * 100).alias("return_pct"),
    )
