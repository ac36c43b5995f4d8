"""Business rules of the bitcoin ledger, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLD_STORAGE_NOTE = "Send to Cold Storage"

# Source kinds used by the source summary.
EXCHANGES = ["Gemini", "Coinbase", "Strike", "CashApp"]
WALLETS = ["Sparrow", "Exodus"]
BROKERAGES = ["IBIT"]

# Sources whose profit enters the total profit figure (CashApp and Sparrow
# are left out, while cost basis includes every source).
PRICED_SOURCES = ["Coinbase", "Gemini", "Exodus", "IBIT", "Strike"]


def source_type(source: Column) -> Column:
    """Exchange, Wallet, Brokerage or Unknown; exact, case-sensitive names."""
    return (
        F.when(source.isin(EXCHANGES), "Exchange")
        .when(source.isin(WALLETS), "Wallet")
        .when(source.isin(BROKERAGES), "Brokerage")
        .otherwise("Unknown")
    )


def signed_btc_delta(type_: Column, notes: Column, amount_btc: Column) -> Column:
    """Holdings change used by the daily snapshots.

    Buys add, Sells subtract, Sends subtract unless the note is exactly the
    cold-storage note.  A Send with null notes adds nothing (SQL null logic),
    Receives add nothing, and a null amount adds nothing.
    """
    return (
        F.when(type_ == "Buy", amount_btc)
        .when(type_ == "Sell", -amount_btc)
        .when((type_ == "Send") & (notes != COLD_STORAGE_NOTE), -amount_btc)
        .otherwise(F.lit(0.0))
    )


def profit_sign(source: Column, type_: Column, notes: Column) -> Column:
    """+1 for Buys, -1 for Sells, and for Strike -1 for Sends not to cold storage.

    Unlike ``signed_btc_delta``, a Strike Send with null notes counts.
    """
    return (
        F.when(type_ == "Buy", 1)
        .when(type_ == "Sell", -1)
        .when(
            (source == "Strike")
            & (type_ == "Send")
            & ~notes.eqNullSafe(F.lit(COLD_STORAGE_NOTE)),
            -1,
        )
        .otherwise(0)
    )


def buy_sell_sign(type_: Column) -> Column:
    """+1 for Buys, -1 for Sells, 0 otherwise."""
    return F.when(type_ == "Buy", 1).when(type_ == "Sell", -1).otherwise(0)
