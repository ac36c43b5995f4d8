"""Returns of positions as their prices move, free of deposits, purchases and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.functions.time import month_key
from satstack.operators.spine import month_spine

LEAST_BASE_USD = 0.01


def daily_growth(positions: DataFrame) -> DataFrame:
    """Per portfolio, domain and day: what the positions of the day before are worth now, against then.

    ``positions`` has one row for each ``portfolio_id``, ``domain``, ``asset`` and
    day without gaps, with ``qty`` and ``close``.  Short positions and those
    without a price the day before are left out, and so are days on which what is
    left was worth less than a cent.
    """
    asset = Window.partitionBy("portfolio_id", "domain", "asset").orderBy("date")
    held = positions.select(
        "portfolio_id", "domain", "date", F.lag(F.col("qty").cast("double")).over(asset).alias("_qty"), F.lag("close").over(asset).alias("_before"), "close"
    ).filter((F.col("_qty") > 0) & F.col("_before").isNotNull())
    days = held.groupBy("portfolio_id", "domain", "date").agg(
        F.sum(F.col("_qty") * F.col("_before")).alias("_base"), F.sum(F.col("_qty") * F.col("close")).alias("_now")
    )
    return days.filter(F.col("_base") >= LEAST_BASE_USD).select("portfolio_id", "domain", "date", (F.col("_now") / F.col("_base")).alias("growth"))


def monthly_returns(growth: DataFrame, portfolios: DataFrame, domains: list[str], start, end) -> DataFrame:
    """Chained returns of each portfolio and domain, by month and since ``start``; null where no day counts."""
    first, last = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    bounds = portfolios.select("portfolio_id").distinct().select(
        "portfolio_id", F.explode(F.array(*map(F.lit, domains))).alias("domain"), first.alias("_first"), F.trunc(last, "month").alias("_last")
    )
    months = month_spine(bounds, ["portfolio_id", "domain"], "_first", "_last")
    months = months.select("portfolio_id", "domain", month_key(F.col("month_start")).alias("month"))
    counted = growth.filter(F.col("date").between(first, last)).groupBy("portfolio_id", "domain", month_key(F.col("date")).alias("month")).agg(
        F.product("growth").alias("_month"), F.count(F.lit(1)).alias("_days")
    )
    so_far = Window.partitionBy("portfolio_id", "domain").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(counted, ["portfolio_id", "domain", "month"], "left").select(
        "portfolio_id", "domain", "month",
        ((F.col("_month") - 1) * 100).alias("return_pct"),
        ((F.product("_month").over(so_far) - 1) * 100).alias("cumulative_return_pct"),
        F.coalesce("_days", F.lit(0)).cast("bigint").alias("days_counted"),
    )
