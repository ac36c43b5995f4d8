"""Parsing and exact summing of money and quantities.

Double sums depend on the order rows arrive in.  Sums here go through a
decimal type, which is exact and order-free, then back to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantities carry 8 decimals (satoshis); 18 leaves room for derived ratios.
BTC_SCALE = 8
FINE_SCALE = 18


def exact_sum(c: Column, scale: int = BTC_SCALE) -> Column:
    """Order-independent sum of a double column; null when all are null."""
    precision = 38 if scale > 10 else 28
    return F.sum(c.cast(f"decimal({precision},{scale})")).cast("double")


def exact_sum0(c: Column, scale: int = BTC_SCALE) -> Column:
    """Like ``exact_sum`` but 0.0 over no non-null rows."""
    return F.coalesce(exact_sum(c, scale), F.lit(0.0))


def cents(c: Column) -> Column:
    """A dollar amount as exact cents (decimal, half-up)."""
    return c.cast("decimal(20,2)")


def parse_number(text: Column) -> Column:
    """A plain decimal number; null when empty or not a finite number."""
    t = F.trim(text)
    v = t.try_cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), None).otherwise(v)


def parse_money(text: Column) -> Column:
    """Money text such as ``$1,234.56``: ``$`` and thousands commas dropped."""
    return parse_number(F.regexp_replace(text, r"[$,]", ""))


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.when(den != 0, num / den)
