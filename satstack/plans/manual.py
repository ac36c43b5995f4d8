"""Transactions that users type in: checks, defaults and their way into the ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satstack.plans.banking import CARD_TYPES, CASH_TYPES, clean_description
from satstack.plans.ledger import LEDGER_COLUMNS

TYPES = ["Buy", "Sell", "Send", "Receive"]
TRADES = ["Buy", "Sell"]
CHECKED_COLUMNS = [
    "entry_id", "portfolio_id", "domain", "accepted", "reason", "timestamp", "type", "exchange_rate", "is_income", "is_transfer",
]


def _number(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The name of the first condition that doesn't hold; null counts as not holding."""
    return F.coalesce(*(F.when(~F.coalesce(holds, F.lit(False)), reason) for holds, reason in checks))


def check_entries(entries: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every entry with ``accepted``, the ``reason`` of a refusal, and its defaults filled in.

    A bitcoin entry needs a standard type (in any case and padding), a source that
    the ledger knows, a positive quantity and, for Buys and Sells, a positive
    dollar amount.  A bank entry needs a bank or card account of its portfolio, a
    description and an amount.  A missing time is the one at which the form was
    sent, and a missing rate the price paid.  Bank entries count as income when
    money comes in, and never as transfers.
    """
    sources = ledger.select("source").distinct().withColumn("_source", F.lit(True))
    banks = accounts.filter(F.col("account_type").isin(CASH_TYPES + CARD_TYPES)).select("account_id", "portfolio_id", F.lit(True).alias("_account"))
    e = entries.join(sources, "source", "left").join(banks, ["account_id", "portfolio_id"], "left")
    e = e.withColumns({name: _number(name) for name in ("amount_btc", "amount_usd", "exchange_rate")})
    e = e.withColumn("type", F.initcap(F.trim("type")))
    bitcoin = _first_failure(
        (F.col("type").isin(TYPES), "bad_type"),
        (F.col("_source"), "unknown_source"),
        (F.col("amount_btc") > 0, "bad_amount_btc"),
        (~F.col("type").isin(TRADES) | (F.col("amount_usd") > 0), "bad_amount_usd"),
    )
    bank = _first_failure(
        (F.col("_account"), "unknown_account"),
        (clean_description(F.col("description")) != "", "no_description"),
        (F.col("amount_usd").isNotNull(), "no_amount"),
    )
    is_bitcoin, is_bank = F.col("domain") == "bitcoin", F.col("domain") == "bank"
    e = e.withColumn("reason", F.when(is_bitcoin, bitcoin).when(is_bank, bank).otherwise("unknown_domain"))
    e = e.withColumn("accepted", F.col("reason").isNull())
    rate = F.coalesce("exchange_rate", F.when(F.col("amount_btc") != 0, F.col("amount_usd") / F.col("amount_btc")))
    defaults = {
        "timestamp": F.coalesce("timestamp", "entered_at"),
        "type": F.when(is_bitcoin, F.col("type")),
        "exchange_rate": F.when(is_bitcoin, rate),
        "is_income": F.when(is_bank, F.col("amount_usd") > 0),
        "is_transfer": F.when(is_bank, F.lit(False)),
    }
    return e.withColumns({name: F.when(F.col("accepted"), value) for name, value in defaults.items()}).drop("_source", "_account")


def ledger_entries(checked: DataFrame) -> DataFrame:
    """Accepted bitcoin entries in ledger form; an entry keeps its id however often it is taken in."""
    nothing = F.lit(None).cast("double")
    return checked.filter((F.col("domain") == "bitcoin") & F.col("accepted")).withColumns(
        {"id": F.concat(F.lit("manual-"), F.col("entry_id").cast("string")), "fee_btc": nothing, "fee_usd": nothing}
    ).select(*LEDGER_COLUMNS)


def bank_entries(checked: DataFrame) -> DataFrame:
    """Accepted bank entries as rows of their account."""
    return checked.filter((F.col("domain") == "bank") & F.col("accepted")).select(
        "account_id", F.to_date("timestamp").alias("date"), "description", F.col("amount_usd").alias("amount")
    )
