"""Portfolio KPIs, source summaries and per-transaction returns.

The spot price comes from a one-row-per-pair quote table; joining it with a
broadcast (or ``crossJoin`` of one row) adds one constant column and never
multiplies rows.  All KPIs of a portfolio come from one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satstack.functions.money import BTC_SCALE
from satstack.functions.rules import PRICED_SOURCES, buy_sell_sign, profit_sign, source_type
from satstack.functions.time import round_quarter_hour
from satstack.plans.prices import BTC_PAIR

DEC = f"decimal(28,{BTC_SCALE})"


def spot_price(quotes: DataFrame, pair: str = BTC_PAIR) -> DataFrame:
    """One-row frame ``(p)`` with the pair's spot price."""
    return quotes.filter(F.col("pair") == pair).select(F.col("price").alias("p"))


def with_spot(df: DataFrame, quotes: DataFrame, pair: str = BTC_PAIR) -> DataFrame:
    """Adds column ``p`` (null without a quote).

    The quote side has at most one row (one per pair), so the broadcast
    left join adds a constant column and never multiplies rows.
    """
    return df.join(F.broadcast(spot_price(quotes, pair)), F.lit(True), "left")


def _dsum(c: Column) -> Column:
    return F.coalesce(F.sum(c.cast(DEC)), F.lit(0).cast(DEC))


def _signed_profit_sums(sign: Column):
    """Exact sums of sign*btc and sign*usd over rows with both amounts."""
    both = F.col("amount_btc").isNotNull() & F.col("amount_usd").isNotNull()
    s = F.when(both, sign)
    return _dsum(s * F.col("amount_btc")), _dsum(s * F.col("amount_usd"))


def profit_expr(btc_sum: str, usd_sum: str) -> Column:
    """Profit at spot: p * sum(sign*btc) - sum(sign*usd)."""
    return F.col("p") * F.col(btc_sum).cast("double") - F.col(usd_sum).cast("double")


def portfolio_kpis(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """The dashboard's live figures per portfolio, from a single aggregate."""
    src, typ = F.col("source"), F.col("type")
    holdings = F.when((src == "IBIT") | ((src == "Sparrow") & (typ == "Receive")), F.col("amount_btc"))
    sign = F.when(src.isin(PRICED_SOURCES), profit_sign(src, typ, F.col("notes")))
    sbtc, susd = _signed_profit_sums(sign)
    is_buy = typ == "Buy"
    agg = ledger.groupBy("portfolio_id").agg(
        _dsum(holdings).alias("h"),
        sbtc.alias("sb"),
        susd.alias("su"),
        _dsum(F.when(is_buy, F.col("amount_usd"))).alias("cost"),
        _dsum(F.when(is_buy, F.col("amount_btc"))).alias("buy_btc"),
        _dsum(F.col("fee_usd")).alias("fees"),
    )
    j = with_spot(agg, quotes)
    h = F.col("h").cast("double")
    cost = F.col("cost").cast("double")
    buy_btc = F.col("buy_btc").cast("double")
    value = h * F.col("p")
    return j.select(
        "portfolio_id",
        F.col("p").alias("spot_price"),
        h.alias("total_btc_holdings"),
        value.alias("total_portfolio_value"),
        profit_expr("sb", "su").alias("total_usd_profit"),
        cost.alias("total_cost_basis"),
        F.when(buy_btc > 0, cost / buy_btc).otherwise(F.lit(0.0)).alias("average_purchase_price"),
        F.col("fees").cast("double").alias("total_fees_paid"),
        F.when(cost > 0, (value - cost) / cost * 100).otherwise(F.lit(0.0)).alias("overall_return_percentage"),
    )


def total_profit_by_source(ledger: DataFrame, quotes: DataFrame, sources=PRICED_SOURCES) -> DataFrame:
    """Five rows per portfolio: profit of each priced source (Strike Send rule)."""
    src, typ = F.col("source"), F.col("type")
    sign = profit_sign(src, typ, F.col("notes"))
    sums = []
    for i, name in enumerate(sources):
        sbtc, susd = _signed_profit_sums(F.when(src == name, sign))
        sums += [sbtc.alias(f"sb{i}"), susd.alias(f"su{i}")]
    profits = [
        F.struct(F.lit(name).alias("source"), F.coalesce(profit_expr(f"sb{i}", f"su{i}"), F.lit(0.0)).alias("profit_usd"))
        for i, name in enumerate(sources)
    ]
    return with_spot(ledger.groupBy("portfolio_id").agg(*sums), quotes).select("portfolio_id", F.inline(F.array(*profits)))


def source_profit(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per portfolio and every source present: Buys less Sells at spot, no Send rule."""
    sbtc, susd = _signed_profit_sums(buy_sell_sign(F.col("type")))
    agg = ledger.groupBy("portfolio_id", "source").agg(sbtc.alias("sb"), susd.alias("su"))
    return with_spot(agg, quotes).select("portfolio_id", "source", profit_expr("sb", "su").alias("profit_usd"))


def source_summary(ledger: DataFrame) -> DataFrame:
    """Per portfolio and source: first/last rounded time, count, Buy totals, kind."""
    rts = round_quarter_hour(F.col("timestamp"))
    is_buy = F.col("type") == "Buy"
    agg = ledger.groupBy("portfolio_id", "source").agg(
        F.min(rts).alias("first_transaction_date"),
        F.max(rts).alias("last_transaction_date"),
        F.count(F.lit(1)).alias("total_transactions"),
        _dsum(F.when(is_buy, F.col("amount_btc"))).cast("double").alias("total_btc_purchased"),
        _dsum(F.when(is_buy, F.col("amount_usd"))).cast("double").alias("total_usd_spent"),
    )
    return agg.select(
        "portfolio_id", "source", "first_transaction_date", "last_transaction_date", "total_transactions",
        "total_btc_purchased", "total_usd_spent",
        F.lit(True).alias("is_active"),
        F.lower("source").alias("source_id"),
        F.col("source").alias("source_name"),
        source_type(F.col("source")).alias("source_type"),
    )


def classify_sources(ledger: DataFrame) -> DataFrame:
    """Every distinct source name with its kind and lower-case id."""
    names = ledger.select("source").distinct()
    return names.select("source", source_type(F.col("source")).alias("source_type"), F.lower("source").alias("source_id"))


def source_transaction_count(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("portfolio_id", "source").agg(F.count(F.lit(1)).alias("transaction_count")).select(
        "portfolio_id", "source", F.lower("source").alias("source_id"), "transaction_count"
    )


def source_total_value(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    agg = ledger.groupBy("portfolio_id", "source").agg(
        _dsum(F.when(F.col("type") == "Buy", F.col("amount_btc"))).cast("double").alias("total_btc_purchased")
    )
    return with_spot(agg, quotes).select(
        "portfolio_id", "source", "total_btc_purchased", (F.col("total_btc_purchased") * F.col("p")).alias("total_value_usd")
    )


def with_returns(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each row's return at spot, whatever its type, and return percent."""
    ret = F.col("amount_btc") * F.col("p") - F.col("amount_usd")
    pct = F.when(F.col("amount_usd") == 0, F.when(ret.isNotNull(), F.lit(0.0))).otherwise(ret / F.col("amount_usd") * 100)
    cols = ledger.columns
    return with_spot(ledger, quotes).select(*cols, ret.alias("total_return"), pct.alias("total_return_pct"))


def btc_purchasing_power(amounts: DataFrame, quotes: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Adds ``btc_at_spot``: the dollar amount in bitcoin at the spot price."""
    cols = amounts.columns
    return with_spot(amounts, quotes).select(
        *cols, "p", F.when(F.col("p") != 0, F.abs(F.col(amount_col)) / F.col("p")).alias("btc_at_spot")
    )
