"""Realised capital gains (FIFO) and the yearly tax summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.operators.fifo import fifo_match, open_lots
from satstack.plans.banking import INTEREST_MARKER, WAGE_MARKERS, _contains_any, _or_zero
from satstack.plans.prices import BTC_PAIR

#: Hundredths of a satoshi; a 64-bit sum of them holds many times all bitcoin there can be.
UNITS_PER_BTC = 10**10


#: A smaller rest of a purchase counts as sold.
LEAST_LOT_BTC = 0.000000005

TRADE_ORDER = ["timestamp", "_rank", "id", "amount_btc", "amount_usd"]


def _trades(ledger: DataFrame) -> DataFrame:
    """Buys and Sells with a time and amounts, in units of 1e-10 BTC; a smaller trade counts as one unit."""
    return ledger.filter(
        F.col("type").isin("Buy", "Sell")
        & F.col("timestamp").isNotNull()
        & (F.col("amount_btc") > 0)
        & F.col("amount_usd").isNotNull()
    ).select(
        "portfolio_id",
        F.when(F.col("type") == "Buy", "buy").otherwise("sell").alias("side"),
        F.greatest(F.round(F.col("amount_btc") * UNITS_PER_BTC).cast("bigint"), F.lit(1)).alias("qty"),
        "id", "timestamp", "amount_btc", "amount_usd",
        F.when(F.col("type") == "Buy", 0).otherwise(1).alias("_rank"),
    )


def open_tax_lots(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every Buy not yet fully sold, with what is left of it at cost and at the spot price.

    ``long_term_from`` is the first day on which a sale of it counts as long-term.
    Repeated Buys are lots of their own.
    """
    lots = open_lots(_trades(ledger), ["portfolio_id"], F.to_date("timestamp"), TRADE_ORDER)
    left = F.col("quantity") / F.lit(UNITS_PER_BTC)
    lots = lots.select("portfolio_id", "buy", left.alias("remaining_btc")).filter(F.col("remaining_btc") >= LEAST_LOT_BTC)
    # One row at most: the quote of one pair.
    spot = quotes.filter(F.col("pair") == BTC_PAIR).select("pair", "price")
    lots = lots.withColumn("pair", F.lit(BTC_PAIR)).join(F.broadcast(spot), "pair", "left")
    cost, value = F.col("remaining_btc") * F.col("buy.amount_usd") / F.col("buy.amount_btc"), F.col("remaining_btc") * F.col("price")
    return lots.select(
        "portfolio_id", F.col("buy.id").alias("buy_id"), F.col("buy.timestamp").alias("acquired"), "remaining_btc",
        cost.alias("cost_usd"), value.alias("market_value_usd"), (value - cost).alias("unrealized_gain_usd"),
        F.date_add(F.add_months(F.to_date("buy.timestamp"), 12), 1).alias("long_term_from"),
    )


def fifo_capital_gains(ledger: DataFrame) -> DataFrame:
    """Every Sell matched to the oldest remaining Buys of its portfolio.

    Sources are pooled; Sends and Receives are ignored; oversold quantity
    gives one row without a Buy whose gain is the whole proceeds.
    """
    pieces = fifo_match(_trades(ledger), ["portfolio_id"], F.to_date("timestamp"), TRADE_ORDER)
    q = F.col("quantity") / F.lit(UNITS_PER_BTC)
    cost = q * F.col("buy.amount_usd") / F.col("buy.amount_btc")
    proceeds = q * F.col("sell.amount_usd") / F.col("sell.amount_btc")
    acq, disp = F.col("buy.timestamp"), F.col("sell.timestamp")
    return pieces.select(
        "portfolio_id",
        F.col("sell.id").alias("sell_id"),
        F.col("buy.id").alias("buy_id"),
        acq.alias("acquired"),
        disp.alias("disposed"),
        q.alias("quantity_btc"),
        cost.alias("cost_usd"),
        proceeds.alias("proceeds_usd"),
        (proceeds - F.coalesce(cost, F.lit(0.0))).alias("gain_usd"),
        F.datediff(F.to_date(disp), F.to_date(acq)).cast("int").alias("holding_days"),
        F.coalesce(F.to_date(disp) > F.add_months(F.to_date(acq), 12), F.lit(False)).alias("long_term"),
    )


def tax_year_summary(bank: DataFrame, inv: DataFrame, gains: DataFrame) -> DataFrame:
    """Per portfolio and year: wages, dividends, interest, short and long gains."""
    d = "decimal(38,8)"
    pos = F.col("amount") > 0
    b = bank.select(
        "portfolio_id", F.year("date").alias("year"),
        F.when(pos & _contains_any(F.col("description"), WAGE_MARKERS), F.col("amount")).cast(d).alias("wages"),
        F.lit(None).cast(d).alias("div"),
        F.when(pos & _contains_any(F.col("description"), [INTEREST_MARKER]), F.col("amount")).cast(d).alias("interest"),
        F.lit(None).cast(d).alias("st"), F.lit(None).cast(d).alias("lt"),
    )
    i = inv.select(
        "portfolio_id", F.year("date").alias("year"),
        F.lit(None).cast(d).alias("wages"),
        F.when(F.col("action") == "dividend", F.col("amount_usd")).cast(d).alias("div"),
        F.when(F.col("action") == "interest", F.col("amount_usd")).cast(d).alias("interest"),
        F.lit(None).cast(d).alias("st"), F.lit(None).cast(d).alias("lt"),
    )
    g = gains.select(
        "portfolio_id", F.year("disposed").alias("year"),
        F.lit(None).cast(d).alias("wages"), F.lit(None).cast(d).alias("div"), F.lit(None).cast(d).alias("interest"),
        F.when(~F.col("long_term"), F.col("gain_usd")).cast(d).alias("st"),
        F.when(F.col("long_term"), F.col("gain_usd")).cast(d).alias("lt"),
    )
    u = b.unionByName(i).unionByName(g)
    agg = u.groupBy("portfolio_id", "year").agg(
        *[F.sum(c).alias(c) for c in ["wages", "div", "interest", "st", "lt"]],
        *[F.count(c).alias(f"_n_{c}") for c in ["wages", "div", "interest", "st", "lt"]],
    )
    any_row = sum(F.col(f"_n_{c}") for c in ["wages", "div", "interest", "st", "lt"]) > 0
    return agg.filter(any_row).select(
        "portfolio_id", F.col("year").cast("int").alias("year"),
        _or_zero("wages").alias("wages_usd"), _or_zero("div").alias("dividends_usd"), _or_zero("interest").alias("interest_usd"),
        _or_zero("st").alias("short_term_gain_usd"), _or_zero("lt").alias("long_term_gain_usd"),
    )
