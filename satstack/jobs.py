"""Published jobs: one ``(spark, data_dir)`` function per table or report.

Each function reads the stored tables under ``data_dir`` and returns a lazy
DataFrame.  Business parameters (the as-of date, reporting end date, the
explorer's filter) are module constants, passed to the plan functions,
which take them as arguments.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.functions.money import FINE_SCALE, exact_sum0
from satstack.functions.time import month_key
from satstack.plans import banking as B
from satstack.plans import categorizer as CAT
from satstack.plans import edits as ED
from satstack.plans import investments as INV
from satstack.plans import ledger as L
from satstack.plans import manual as MAN
from satstack.plans import metrics as M
from satstack.plans import prices as PR
from satstack.plans import networth as NW
from satstack.plans import quality as Q
from satstack.plans import returns as RET
from satstack.plans import rewards as RW
from satstack.plans import tax as TX
from satstack.plans import snapshots as S
from satstack.plans import transactions as TXN
from satstack.plans import uploads as UP
from satstack.sources import payloads as P
from satstack.session import new_run_dir, reliable_checkpoint
from satstack.sources.storage import publish_tables, read_published
from satstack.sources.tables import Tables
from satstack.streaming import build as BUILD
from satstack.streaming import ingest as ST

# Snapshot horizon and reporting end used by the published reports.
SNAPSHOT_AS_OF = dt.date(2026, 1, 1)
REPORT_END = dt.date(2025, 12, 31)
YEAR_BEFORE_END = dt.date(2024, 12, 31)
NET_WORTH_START = dt.date(2024, 1, 1)
FORECAST_END = dt.date(2026, 3, 31)

# Net worth to reach, and income to add each month.
GOALS_USD = [100000.0, 250000.0]
EXTRA_INCOMES_USD = [0.0, 2000.0]

# The dashboard explorer's saved filter.
EXPLORER_SOURCES = ["Strike", "Coinbase"]
EXPLORER_TYPES = ["Buy", "Sell"]
EXPLORER_START = "2024-01-01 00:00:00"
EXPLORER_END = "2024-12-31 23:59:59.999999"

# The filter panel's saved selection.
PANEL_SOURCES = ["Gemini", "Exodus"]
PANEL_TYPES = ["Buy", "Receive", "Send"]
PANEL_START = "2023-06-01 00:00:00"
PANEL_END = "2025-06-30 23:59:59.999999"


# Rows from which entity links are followed.
LINK_SELECTIONS = {
    "transaction": "flagged",
    "source": "source in ('Strike', 'Coinbase')",
    "snapshot": "daily_return_pct < -10",
    "bank_transaction": "amount <= -1000",
    "investment_transaction": "action = 'sell'",
    "account": "is_active",
    "category_month": "pct_of_total_spending > 50",
    "net_worth": "daily_change_pct < -10",
}


# ---- prices -----------------------------------------------------------------

def _candles(t: Tables) -> DataFrame:
    return PR.ingest_daily_prices(t.price_pages)


def _closes(t: Tables) -> DataFrame:
    return PR.daily_closes(_candles(t))


def _quotes(t: Tables) -> DataFrame:
    return P.get_current_price(t.price_pages)


def parse_ohlc_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per candle entry of every good OHLC page, with its page and position."""
    t = Tables(spark, data_dir)
    return P.parse_ohlc_pages(t.price_pages).select(
        "request_id", "pos", "size", "timestamp", "open", "high", "low", "close", "vwap", "volume", "trade_count", "last"
    )


def ohlc_page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each good OHLC page, the next request's cursor and whether paging is done."""
    return P.ohlc_page_cursor(Tables(spark, data_dir).price_pages)


def payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response that must stop its ingestion run before anything is written."""
    t = Tables(spark, data_dir)
    return P.payload_errors(t.price_pages, t.transfer_pages)


def get_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spot price per pair from the latest good ticker response."""
    return _quotes(Tables(spark, data_dir))


def parse_transfer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transfer object of every good transfer page, with defaults for missing fields."""
    return P.parse_transfer_pages(Tables(spark, data_dir).transfer_pages)


def ingest_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily candle table after replaying all landed OHLC pages from an empty store."""
    return _candles(Tables(spark, data_dir))


def new_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landed OHLC page, the complete candles that no earlier page brought."""
    return PR.new_candles(Tables(spark, data_dir).price_pages)


def candle_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, the latest stored candle time or the configured start."""
    t = Tables(spark, data_dir)
    pairs = t.price_pages.filter(F.col("endpoint") == "OHLC")
    return PR.candle_watermark(pairs, _candles(t))


def dedupe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pair and minute of the one-minute candles, with the number of copies."""
    return PR.dedupe_candles(Tables(spark, data_dir).candles_1m)


def daily_close_from_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes derived from the quarter-hour candles."""
    return PR.daily_close_from_intraday(Tables(spark, data_dir).candles_15m)


# ---- ledger -----------------------------------------------------------------

def normalize_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Strike export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "Strike")


def normalize_coinbase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Coinbase export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "Coinbase")


def normalize_cashapp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CashApp export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "CashApp")


def normalize_sparrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Sparrow export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "Sparrow")


def normalize_exodus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Exodus export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "Exodus")


def normalize_gemini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Gemini export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "Gemini")


def normalize_ibit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted IBIT export rows in ledger form, keyed by upload and row."""
    return L.normalize_source(Tables(spark, data_dir).export_rows, "IBIT")


def _published_master(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    root = new_run_dir(spark, f"{source.lower()}_master")
    publish_tables(spark, {"master": L.load_master(Tables(spark, data_dir).export_rows, source)}, root)
    return read_published(spark, root, "master")


def load_strike_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Strike export uploads as one table, exactly as uploaded; written and read back."""
    return _published_master(spark, data_dir, "Strike")


def load_sparrow_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Sparrow export uploads as one table, exactly as uploaded; written and read back."""
    return _published_master(spark, data_dir, "Sparrow")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows the ledger build refuses, with the reason and a count per upload and reason."""
    return L.quarantine(Tables(spark, data_dir).export_rows)


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded export file: repeats, unreadable rows and history missing before it."""
    return UP.audit_uploads(L.normalize_exports(Tables(spark, data_dir).export_rows))


def round_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger timestamp rounded to the nearest quarter hour, and its UTC date."""
    return L.round_timestamps(Tables(spark, data_dir).ledger_txns)


def backfill_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with missing rates filled from the quarter-hour close of the rounded time."""
    t = Tables(spark, data_dir)
    return L.backfill_exchange_rate(t.ledger_txns, t.candles_15m)


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger filtered by the filter panel's saved selection."""
    return L.filter_transactions(
        Tables(spark, data_dir).ledger_txns, PANEL_SOURCES, PANEL_TYPES, PANEL_START, PANEL_END
    )


def transaction_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explorer's filtered transactions with each row's return at the spot price."""
    t = Tables(spark, data_dir)
    rows = L.filter_transactions(t.ledger_txns, EXPLORER_SOURCES, EXPLORER_TYPES, EXPLORER_START, EXPLORER_END)
    return M.with_returns(rows, _quotes(t))


# ---- snapshots --------------------------------------------------------------

def _snapshots(t: Tables) -> DataFrame:
    return S.daily_snapshots(t.ledger_txns, _closes(t), SNAPSHOT_AS_OF)


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily holdings, cost basis, value and return of every portfolio up to the as-of date."""
    return _snapshots(Tables(spark, data_dir))


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: value against cost basis, profit and return."""
    return S.performance_series(_snapshots(Tables(spark, data_dir)))


def accumulation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: bitcoin held and dollars invested so far."""
    return S.accumulation_series(_snapshots(Tables(spark, data_dir)))


def unrealized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: market value less cumulative cost basis."""
    return S.unrealized_pnl(_snapshots(Tables(spark, data_dir)))


def drawdown_and_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: drawdown from the running peak and a seven-row mean of value."""
    return S.drawdown_and_rolling(_snapshots(Tables(spark, data_dir)))


def snapshot_growth_since_inception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: growth since the first snapshot with a value."""
    return S.growth_since_inception(_snapshots(Tables(spark, data_dir)))


def dca_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and month of Buys: count, dollars, bitcoin and average price."""
    return S.dca_monthly(Tables(spark, data_dir).ledger_txns)


# ---- metrics ----------------------------------------------------------------

def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's live figures per portfolio at the spot price."""
    t = Tables(spark, data_dir)
    return M.portfolio_kpis(t.ledger_txns, _quotes(t))


def total_profit_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, profit at spot of each of the five priced sources."""
    t = Tables(spark, data_dir)
    return M.total_profit_by_source(t.ledger_txns, _quotes(t))


def source_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and source present: Buys less Sells at the spot price."""
    t = Tables(spark, data_dir)
    return M.source_profit(t.ledger_txns, _quotes(t))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and source: first and last transaction, counts, Buy totals and kind."""
    return M.source_summary(Tables(spark, data_dir).ledger_txns)


def classify_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source name in the ledger with its kind."""
    return M.classify_sources(Tables(spark, data_dir).ledger_txns)


def source_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and source: the number of ledger rows."""
    return M.source_transaction_count(Tables(spark, data_dir).ledger_txns)


def source_total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and source: bitcoin ever bought there, valued at spot."""
    t = Tables(spark, data_dir)
    return M.source_total_value(t.ledger_txns, _quotes(t))


# ---- rewards ----------------------------------------------------------------


def _rewards(t: Tables) -> DataFrame:
    return RW.ingest_rewards(t.transfer_pages, t.export_rows, t.candles_1m)


def reward_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card-reward account: the end of its static export history, the stored maximum and the threshold."""
    t = Tables(spark, data_dir)
    return RW.reward_watermark(t.transfer_pages, t.export_rows)


def ingest_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card-reward table after replaying all landed transfer pages from an empty store."""
    return _rewards(Tables(spark, data_dir))


def price_rewards_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reward priced with the close of the first minute at or after it."""
    t = Tables(spark, data_dir)
    return RW.price_rewards_asof(t.transfer_pages, t.candles_1m)


def normalize_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested card rewards as ledger Buys of source Gemini."""
    return L.normalize_rewards(_rewards(Tables(spark, data_dir)))


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted export row and ingested reward as one priced ledger."""
    t = Tables(spark, data_dir)
    return L.build_ledger(t.export_rows, _rewards(t), t.candles_15m)


# ---- banking ----------------------------------------------------------------

def _bank(t: Tables) -> DataFrame:
    return B.normalize_bank(t.bank_txns, t.fin_accounts)


def _classified(t: Tables) -> DataFrame:
    return B.classified(t.bank_txns, t.fin_accounts)


def _spend(t: Tables) -> DataFrame:
    return B.with_btc_equivalent(B.spending_rows(_classified(t)), _closes(t))


def _monthly_spend(t: Tables) -> DataFrame:
    return B.spending_by_category(_spend(t))


def normalize_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank and card rows of known accounts, signed so money in is positive, repeats numbered."""
    return _bank(Tables(spark, data_dir)).select(
        "portfolio_id", "account_id", "account_type", "date", "description", "amount", "n"
    )


def categorize_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank row's spending category and income flag from description rules."""
    return B.categorize(_bank(Tables(spark, data_dir))).select(*B.ROW_KEY, "category", "is_income")


def detect_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank row flagged when it moves money between the owner's accounts."""
    return _classified(Tables(spark, data_dir)).select(*B.ROW_KEY, "is_transfer")


def btc_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank row's amount in bitcoin at that day's close."""
    t = Tables(spark, data_dir)
    return B.with_btc_equivalent(_bank(t), _closes(t)).select(*B.ROW_KEY, "close_usd", "btc_equivalent")


def btc_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank row's amount in bitcoin at spot, and its historical bitcoin valued at spot."""
    t = Tables(spark, data_dir)
    eq = B.with_btc_equivalent(_bank(t), _closes(t))
    spot = M.btc_purchasing_power(eq, _quotes(t))
    return spot.select(
        *B.ROW_KEY, "btc_at_spot", (F.col("btc_equivalent") * F.col("p")).alias("usd_at_spot_of_historical_btc")
    )


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily running balance of every account, exact in cents, with days since zero."""
    return B.account_balance(_bank(Tables(spark, data_dir)), REPORT_END).drop("balance_cents", "change_cents")


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spending per portfolio and category with shares and bitcoin equivalents."""
    return _monthly_spend(Tables(spark, data_dir))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income, expenses, contributions, bitcoin buys and savings rate."""
    t = Tables(spark, data_dir)
    return B.monthly_cash_flow(_classified(t), B.spending_rows(_classified(t)), t.ledger_txns)


def personal_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, category and month: trailing spend against a year earlier."""
    return B.personal_inflation(_monthly_spend(Tables(spark, data_dir)))


def personal_inflation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and month: spending-weighted inflation beside the official index."""
    t = Tables(spark, data_dir)
    return B.personal_inflation_rate(B.personal_inflation(_monthly_spend(t)), t.cpi_monthly)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular paychecks, bills and transfers of each account, with rhythm, usual amount and next date."""
    return B.recurring_payments(_bank(Tables(spark, data_dir)))


def forecast_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's cash day by day for three months, and how large a purchase each day allows."""
    t = Tables(spark, data_dir)
    return B.forecast_cash(_bank(t), t.fin_accounts, REPORT_END, FORECAST_END)


def spending_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually large charges, first-seen merchants and monthly category spikes."""
    t = Tables(spark, data_dir)
    spend = reliable_checkpoint(_spend(t))
    return B.spending_anomalies(spend, B.spending_by_category(spend))


def stable_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A content id for each bank row that survives re-imports."""
    return B.stable_transaction_id(_bank(Tables(spark, data_dir)))


def learn_bank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank's own labels learned from descriptions and predicted for every row."""
    return CAT.learn_bank_categories(_bank(Tables(spark, data_dir))).select(*B.ROW_KEY, "predicted_label", "confidence")


# ---- investments and net worth ----------------------------------------------

def _inv(t: Tables) -> DataFrame:
    return INV.normalize_investments(t.invest_txns, t.fin_accounts)


def _inv_history(t: Tables) -> DataFrame:
    return INV.investment_value_history(_inv(t), t.asset_prices, REPORT_END)


def _net_worth(t: Tables) -> DataFrame:
    balances = B.account_balance(_bank(t), REPORT_END)
    return NW.net_worth_snapshots(t.fin_accounts, balances, _inv_history(t), _snapshots(t), NET_WORTH_START, REPORT_END)


def normalize_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokerage rows of known accounts in typed form; bitcoin rows are routed away."""
    return _inv(Tables(spark, data_dir))


def investment_btc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitcoin trades of brokerage exports in ledger form; refused rows are written beside it with a reason."""
    t = Tables(spark, data_dir)
    feed, rejects = INV.bitcoin_feed(t.invest_txns, t.fin_accounts)
    rejects.write.parquet(f"{new_run_dir(spark, 'investment_btc_feed')}/rejects")
    return feed


def investment_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and symbol: quantity, cost, value at the latest close and return."""
    t = Tables(spark, data_dir)
    return INV.investment_holdings(_inv(t), t.asset_prices, REPORT_END)


def investment_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: value of its positions and the count of open ones."""
    return _inv_history(Tables(spark, data_dir))


def net_worth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day: cash, investments and bitcoin less card debt."""
    return _net_worth(Tables(spark, data_dir))


def total_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio: the latest day's net worth and its parts."""
    return NW.total_net_worth(_net_worth(Tables(spark, data_dir)))


def time_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months until each portfolio's net worth reaches the goals, with and without extra income."""
    return NW.time_to_goal(_net_worth(Tables(spark, data_dir)), GOALS_USD, EXTRA_INCOMES_USD, YEAR_BEFORE_END, REPORT_END)


def compare_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of each portfolio's bitcoin beside those of its brokerage positions."""
    t = Tables(spark, data_dir)
    closes = INV.filled_closes(_closes(t).withColumn("symbol", F.lit(INV.BTC_SYMBOL)), REPORT_END).select("date", "close")
    # One row per calendar day: a calendar-bounded side.
    bitcoin = _snapshots(t).join(t.fin_accounts, "portfolio_id", "left_semi").join(F.broadcast(closes), "date").select(
        "portfolio_id", F.lit("bitcoin").alias("domain"), F.lit(INV.BTC_SYMBOL).alias("asset"), "date", F.col("cumulative_btc_holdings").alias("qty"), "close"
    )
    traded = INV.daily_positions(_inv(t), t.asset_prices, REPORT_END).select(
        "portfolio_id", F.lit("investment").alias("domain"), F.col("symbol").alias("asset"), "date", F.col("qty").cast("double").alias("qty"), "close"
    )
    # Each domain by itself: of what both have in common, only months are shuffled.
    return RET.monthly_returns(
        RET.daily_growth(bitcoin).unionByName(RET.daily_growth(traded)), t.fin_accounts, ["bitcoin", "investment"], NET_WORTH_START, REPORT_END
    )


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and week: net-worth change, spending, income, savings rate and flags."""
    t = Tables(spark, data_dir)
    cls = reliable_checkpoint(_classified(t))
    flagged = ED.flagged_transactions(ED.apply_edits(t.ledger_txns, t.edit_log))
    return NW.weekly_summary(_net_worth(t), B.spending_rows(cls), B.income_rows(cls), flagged)


# The household-finance tables, each with the columns that its summary adds up.
FINANCE_TABLES = {
    "Bank_Transactions_Unified": ("amount", "btc_equivalent"),
    "Investment_Transactions_Unified": ("amount_usd", "btc_equivalent"),
    "Spending_Categories_Monthly": ("total_spent", "btc_equivalent_spent"),
    "Net_Worth_Snapshots": ("total_net_worth", None),
    "Monthly_Cash_Flow": ("net_savings", None),
    "Personal_Inflation_Metrics": ("weight_in_budget", None),
}


def build_finance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and publishes all household-finance tables together; returns rows and totals per table and portfolio."""
    t = Tables(spark, data_dir)
    closes = _closes(t)
    bank = reliable_checkpoint(B.with_btc_equivalent(_classified(t), closes).withColumn("transaction_id", B.transaction_id()))
    traded = reliable_checkpoint(B.with_btc_equivalent(INV.with_transaction_ids(_inv(t)), closes, "amount_usd"))
    spend = B.spending_rows(bank)
    monthly = reliable_checkpoint(B.spending_by_category(spend))
    history = INV.investment_value_history(traded, t.asset_prices, REPORT_END)
    tables = [
        bank, traded, monthly,
        NW.net_worth_snapshots(t.fin_accounts, B.account_balance(bank, REPORT_END), history, _snapshots(t), NET_WORTH_START, REPORT_END),
        B.monthly_cash_flow(bank, spend, t.ledger_txns),
        B.personal_inflation(monthly),
    ]
    root = new_run_dir(spark, "finance_tables")
    publish_tables(spark, dict(zip(FINANCE_TABLES, tables, strict=True)), root)
    return reduce(DataFrame.unionByName, [
        read_published(spark, root, name).groupBy(F.lit(name).alias("table_name"), "portfolio_id").agg(
            F.count(F.lit(1)).alias("row_count"), exact_sum0(F.col(total), FINE_SCALE).alias("total"),
            (exact_sum0(F.col(bitcoin), FINE_SCALE) if bitcoin else F.lit(None).cast("double")).alias("total_btc"),
        )
        for name, (total, bitcoin) in FINANCE_TABLES.items()
    ])


def financial_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitcoin, bank and investment rows in one view with dollar and bitcoin amounts."""
    t = Tables(spark, data_dir)
    closes = _closes(t)
    return NW.financial_transactions(t.ledger_txns, B.with_btc_equivalent(_bank(t), closes), _inv(t), closes)


# ---- gains, edits, quality --------------------------------------------------

def fifo_capital_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Sell matched first in, first out to earlier Buys, with gains and holding periods."""
    return TX.fifo_capital_gains(Tables(spark, data_dir).ledger_txns)


def open_tax_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bitcoin purchase not yet fully sold, with its unrealised gain and long-term date."""
    t = Tables(spark, data_dir)
    return TX.open_tax_lots(t.ledger_txns, _quotes(t))


def tax_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and year: wages, dividends, interest and realised gains."""
    t = Tables(spark, data_dir)
    return TX.tax_year_summary(_bank(t), _inv(t), TX.fifo_capital_gains(t.ledger_txns))


def apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its latest user flag and review notes."""
    t = Tables(spark, data_dir)
    return ED.apply_edits(t.ledger_txns, t.edit_log)


def apply_setting_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active state of accounts and sources after the latest user edits."""
    t = Tables(spark, data_dir)
    return ED.apply_setting_edits(t.fin_accounts, t.ledger_txns, t.edit_log)


def get_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue: transactions currently flagged by a user."""
    t = Tables(spark, data_dir)
    return ED.flagged_transactions(ED.apply_edits(t.ledger_txns, t.edit_log))


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All properties of the transactions named by any transaction edit."""
    t = Tables(spark, data_dir)
    return ED.transaction_detail(t.ledger_txns, ED.edited_transaction_ids(t.edit_log))


def follow_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six entity links walked both ways from the rows that call for review."""
    t = Tables(spark, data_dir)
    # Most entities take part in several walks, and some are made from others.
    bank, traded, snapshots = map(reliable_checkpoint, (_classified(t), _inv(t), _snapshots(t)))
    spend = B.with_btc_equivalent(B.spending_rows(bank), _closes(t))
    history = INV.investment_value_history(traded, t.asset_prices, REPORT_END)
    entities = {
        "transaction": reliable_checkpoint(ED.transactions_for_link(ED.apply_edits(t.ledger_txns, t.edit_log))),
        "source": reliable_checkpoint(M.source_summary(t.ledger_txns)),
        "snapshot": snapshots,
        "bank_transaction": bank.withColumn("month", month_key(F.col("date"))),
        "investment_transaction": traded,
        "account": t.fin_accounts,
        "category_month": reliable_checkpoint(B.spending_by_category(spend)),
        "net_worth": reliable_checkpoint(
            NW.net_worth_snapshots(t.fin_accounts, B.account_balance(bank, REPORT_END), history, NW.stored_values(snapshots), NET_WORTH_START, REPORT_END)
        ),
    }
    return ED.follow_all_links(entities, LINK_SELECTIONS)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass or fail row per data-quality check."""
    t = Tables(spark, data_dir)
    return Q.data_quality_report(t.ledger_txns, t.candles_15m, t.bank_txns, t.invest_txns)


# ---- streams and the scheduled build ----------------------------------------

def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the daily price stream over the landed price pages until caught up."""
    run = new_run_dir(spark, "stream_daily_prices")
    q = ST.stream_daily_prices(spark, data_dir, f"{run}/store", f"{run}/checkpoint", glob="price_pages.parquet")
    q.awaitTermination()
    return ST.stored_candles(spark, f"{run}/store")


def stream_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the card-reward stream over the landed transfer pages until caught up."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_rewards")
    q = ST.stream_rewards(spark, data_dir, f"{run}/store", f"{run}/checkpoint", t.export_rows, t.candles_1m,
                          glob="transfer_pages.parquet")
    q.awaitTermination()
    return ST.stored_rewards(spark, f"{run}/store")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One four-hourly refresh over everything landed so far; returns the ledger."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "incremental_refresh")
    return ST.incremental_refresh(
        spark, data_dir, data_dir, f"{run}/store", f"{run}/checkpoint", t.candles_1m, t.candles_15m,
        exports_glob="export_rows.parquet", pages_glob="transfer_pages.parquet",
    )


def scheduled_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards, ledger, snapshots and source summary written as tables.

    Returns one row per published table with its path and row count.
    """
    return BUILD.scheduled_build(spark, data_dir, new_run_dir(spark, "scheduled_build"), SNAPSHOT_AS_OF)


def multi_asset_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshots with the held asset as an extra key (bitcoin and traded symbols)."""
    t = Tables(spark, data_dir)
    closes = INV.filled_closes(t.asset_prices, SNAPSHOT_AS_OF)
    return S.multi_asset_snapshots(t.ledger_txns, _inv(t), _closes(t), closes, SNAPSHOT_AS_OF)


# ---- manual entries

def _entries(t: Tables) -> DataFrame:
    return MAN.check_entries(t.manual_entries, t.fin_accounts, t.ledger_txns)


def manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction that users typed in: accepted with its defaults, or refused with a reason."""
    return _entries(Tables(spark, data_dir)).select(*MAN.CHECKED_COLUMNS)


def record_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classified bank rows with the accepted bank transactions that users typed in."""
    t = Tables(spark, data_dir)
    return B.record_bank_transactions(_classified(t), MAN.bank_entries(_entries(t)))


def record_manual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with the accepted bitcoin transactions that users typed in, and one row with a reason for each refused one."""
    t = Tables(spark, data_dir)
    entries = _entries(t).filter(F.col("domain") == "bitcoin")
    accepted = t.ledger_txns.select(*L.LEDGER_COLUMNS).unionByName(MAN.ledger_entries(entries))
    refused = t.manual_entries.join(entries.filter("not accepted").select("entry_id", F.col("reason").alias("rejected_reason")), "entry_id")
    refused = refused.withColumn("id", F.col("entry_id").cast("string")).select(
        *[c for c in L.LEDGER_COLUMNS if not c.startswith("fee")], "rejected_reason"
    )
    return accepted.unionByName(refused, allowMissingColumns=True)


# ---- all transactions -------------------------------------------------------

def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bitcoin transaction of exports, card rewards, brokerage accounts and users' entries, once each.

    The table is published together with the rows that no feed could use.
    """
    t = Tables(spark, data_dir)
    exports = L.normalize_exports(t.export_rows)
    brokerage, no_trades = INV.bitcoin_feed(t.invest_txns, t.fin_accounts)
    entries = _entries(t)
    tables = {
        "transactions": TXN.all_transactions(
            exports.filter("reason is null"), L.normalize_rewards(_rewards(t)), brokerage, MAN.ledger_entries(entries), t.candles_15m
        ),
        "refused": TXN.refused_rows(
            exports.filter("reason is not null"),
            P.payload_errors(t.price_pages.limit(0), t.transfer_pages),
            no_trades,
            entries.filter("domain = 'bitcoin' and not accepted").select("entry_id", "portfolio_id", "reason"),
        ),
    }
    root = new_run_dir(spark, "transactions")
    publish_tables(spark, tables, root)
    return read_published(spark, root, "transactions")


def run_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled price runs found in the landed pages: what each appended, and where the next one starts.

    Candles and the bad pages of failed runs are written beside the report.
    """
    pages = Tables(spark, data_dir).price_pages
    runs = PR.price_runs(pages)
    root = new_run_dir(spark, "daily_prices")
    publish_tables(spark, {"candles": PR.candles_by_run(pages, runs), "bad_pages": runs.filter("bad")}, root)
    return PR.run_report(runs, read_published(spark, root, "candles"))
