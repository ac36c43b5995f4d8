"""Brokerage transactions: normalisation, holdings and value history.

Positions are rebuilt from history: quantities are reduced to one row per
portfolio, symbol and day before any running window, so each window
partition is bounded by the calendar.  Only days with trades are shuffled; the
days between them are filled in where they are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.operators.spine import day_spine, fill_days, kept_together

QTY = "decimal(28,8)"

# Raw brokerage actions (trimmed, lower-cased) to the nine standard actions.
ACTION_MAP = {
    "buy": "buy",
    "reinvest shares": "buy",
    "sell": "sell",
    "qualified dividend": "dividend",
    "cash dividend": "dividend",
    "bank interest": "interest",
    "moneylink deposit": "contribution",
    "moneylink withdrawal": "withdrawal",
    "service fee": "fee",
    "stock split": "split",
    "staking reward": "reward",
}
ADDS = ["buy", "reward", "split"]
BTC_SYMBOL = "BTC"


def _typed(invest_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    acct = accounts.select("account_id", "portfolio_id")
    m = F.create_map(*[F.lit(x) for kv in ACTION_MAP.items() for x in kv])
    action = F.coalesce(F.try_element_at(m, F.lower(F.trim(F.col("action")))), F.lit("other"))
    return invest_txns.join(acct, "account_id", "inner").select(
        "portfolio_id", "account_id",
        F.col("trade_date").alias("date"),
        F.upper(F.trim(F.col("symbol"))).alias("symbol"),
        F.col("description").alias("asset_name"),
        action.alias("action"),
        "quantity",
        F.col("price").alias("price_per_unit"),
        "fees",
        F.col("amount").alias("amount_usd"),
    )


def normalize_investments(invest_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed investment rows of known accounts; bitcoin rows are routed away."""
    return _typed(invest_txns, accounts).filter(~F.col("symbol").eqNullSafe(F.lit(BTC_SYMBOL)))


def with_transaction_ids(typed: DataFrame) -> DataFrame:
    """Adds a ``transaction_id``: the digest of the row and the number of its copy, in whatever order rows are read."""
    # Equal rows are counted first and numbered afterwards: no window over a hot account.
    counted = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    key = F.to_json(F.struct(*typed.columns, "_copy"), {"ignoreNullFields": "false"})
    return rows.select(*typed.columns, F.sha2(key, 256).alias("transaction_id"))


def bitcoin_feed(invest_txns: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bitcoin rows of brokerage exports in ledger form; returns (feed, rejects).

    Buys and rewards become ledger Buys, Sells stay Sells.  Rows of another
    action or without a quantity are rejected with a ``reason``.
    """
    typed = _typed(invest_txns, accounts).filter(F.col("symbol") == BTC_SYMBOL)
    rows = with_transaction_ids(typed)
    type_ = F.when(F.col("action").isin("buy", "reward"), "Buy").when(F.col("action") == "sell", "Sell")
    no_quantity = F.col("quantity").isNull() | F.isnan("quantity") | (F.col("quantity") == 0)
    rows = rows.withColumn("type", type_).withColumn(
        "reason", F.when(F.col("type").isNull(), "no_trade").when(no_quantity, "no_quantity")
    )
    sources = accounts.select("account_id", F.col("institution").alias("source"))
    feed = rows.filter(F.col("reason").isNull()).join(sources, "account_id").select(
        "portfolio_id",
        F.col("transaction_id").alias("id"),
        F.col("date").cast("timestamp").alias("timestamp"),
        "source", "type",
        F.abs("quantity").alias("amount_btc"),
        F.abs("amount_usd").alias("amount_usd"),
        F.col("price_per_unit").alias("exchange_rate"),
        F.lit(None).cast("double").alias("fee_btc"),
        F.col("fees").alias("fee_usd"),
        F.col("asset_name").alias("notes"),
    )
    return feed, rows.filter(F.col("reason").isNotNull()).select(*typed.columns, "reason")


def _qty_delta():
    return (
        F.when(F.col("action").isin(ADDS), F.col("quantity"))
        .when(F.col("action") == "sell", -F.col("quantity"))
    ).cast(QTY)


def latest_closes(asset_prices: DataFrame, as_of) -> DataFrame:
    """Per symbol, the close on its latest date on or before ``as_of``."""
    p = asset_prices.filter(F.col("date") <= F.to_date(F.lit(str(as_of))))
    return p.groupBy("symbol").agg(F.max(F.struct("date", "close")).getField("close").alias("last_close"))


def investment_holdings(inv: DataFrame, asset_prices: DataFrame, as_of) -> DataFrame:
    rows = inv.filter(F.col("symbol").isNotNull())
    agg = rows.groupBy("portfolio_id", "account_id", "symbol").agg(
        F.coalesce(F.sum(_qty_delta()), F.lit(0).cast(QTY)).cast("double").alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("action") == "buy", -F.col("amount_usd")).cast(QTY)), F.lit(0).cast(QTY)).cast("double").alias("cost_basis_usd"),
    )
    # One row per symbol of the market price table: a bounded side.
    j = agg.join(F.broadcast(latest_closes(asset_prices, as_of)), "symbol", "left")
    mv = F.col("quantity") * F.col("last_close")
    return j.select(
        "portfolio_id", "account_id", "symbol", "quantity", "cost_basis_usd", "last_close",
        mv.alias("market_value_usd"), (mv - F.col("cost_basis_usd")).alias("unrealized_return_usd"),
    )


def filled_closes(asset_prices: DataFrame, end) -> DataFrame:
    """Per symbol and calendar day to ``end``: the close of the latest date on or before.

    One row per symbol and day: bounded by the calendar and the symbol list.
    """
    p = asset_prices.groupBy("symbol", "date").agg(F.max("close").alias("close"))
    starts = p.groupBy("symbol").agg(F.min("date").alias("first"))
    spine = day_spine(starts, ["symbol"], "first", end)
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.join(p, ["symbol", "date"], "left").select(
        "symbol", "date", F.last("close", ignorenulls=True).over(w).alias("close")
    )


def closes_by_symbol(asset_prices: DataFrame, end) -> DataFrame:
    """Per symbol: its first day (``_first``) and the ``_closes`` of all days from then to ``end``, in order."""
    days = filled_closes(asset_prices, end).groupBy("symbol").agg(
        F.min("date").alias("_first"), F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_days")
    )
    return days.select("symbol", "_first", F.transform("_days", lambda day: day["close"]).alias("_closes"))


def daily_positions(inv: DataFrame, asset_prices: DataFrame, end) -> DataFrame:
    """Per portfolio, symbol and day from its first trade on: quantity held (``qty``) and the latest ``close``."""
    rows = inv.filter(F.col("symbol").isNotNull())
    deltas = rows.groupBy("portfolio_id", "symbol", "date").agg(F.sum(_qty_delta()).alias("dq"))
    w = Window.partitionBy("portfolio_id", "symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traded = kept_together(deltas, "portfolio_id").withColumn("qty", F.sum(F.coalesce("dq", F.lit(0).cast(QTY))).over(w))
    pos = fill_days(traded, ["portfolio_id", "symbol"], end, [], ["qty"])
    # One row per symbol of the market price table, with eight bytes a day: a bounded side.
    priced = pos.join(F.broadcast(closes_by_symbol(asset_prices, end)), "symbol", "left")
    return priced.select("portfolio_id", "symbol", "date", "qty", F.get("_closes", F.datediff("date", "_first")).alias("close"))


def investment_value_history(inv: DataFrame, asset_prices: DataFrame, end) -> DataFrame:
    """Per portfolio and day: value of all positions and the count of open ones."""
    priced = daily_positions(inv, asset_prices, end)
    value = F.coalesce((F.col("qty").cast("double") * F.col("close")).cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    # Positions run on from their first day, so a portfolio's days have no gaps.
    return priced.groupBy("portfolio_id", "date").agg(
        F.sum(value).cast("double").alias("investment_value_usd"), F.count(F.when(F.col("qty") != 0, 1)).alias("position_count")
    )
