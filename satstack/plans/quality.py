"""Data-quality checks: one pass/fail row per named check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satstack.plans.ledger import backfill_exchange_rate

OUT_OF_RANGE_START = "2009-01-03 00:00:00"
OUT_OF_RANGE_END = "2026-01-01 00:00:00"


def _counted(df: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def _checks(figures: DataFrame) -> DataFrame:
    """One row per column of a single row of figures."""
    values = [F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in figures.columns]
    return figures.select(F.explode(F.array(*values)).alias("_c")).select("_c.*")


def _ledger_figures(ledger: DataFrame, candles_15m: DataFrame) -> DataFrame:
    rows = backfill_exchange_rate(_counted(ledger), candles_15m, ["copies"])
    ts = F.col("timestamp")
    out_of_range = (ts < F.lit(OUT_OF_RANGE_START).cast("timestamp")) | (ts > F.lit(OUT_OF_RANGE_END).cast("timestamp"))
    ids = rows.groupBy("portfolio_id", "source", "id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"),
        _rows_where(F.col("amount_btc").isNull() | F.col("amount_usd").isNull()).alias("null_amounts"),
        _rows_where(ts.isNull()).alias("null_timestamps"),
        _rows_where(out_of_range).alias("out_of_range"),
        _rows_where(F.col("exchange_rate").isNull()).alias("no_rate"),
    )
    return ids.agg(
        F.sum(F.col("rows") - F.col("versions")).alias("ledger_repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("ledger_conflicting_ids"),
        F.sum("null_amounts").alias("ledger_null_amounts"),
        F.sum("null_timestamps").alias("ledger_null_timestamps"),
        F.sum("out_of_range").alias("ledger_out_of_range"),
        (F.sum("no_rate") / F.sum("rows")).alias("ledger_missing_rate"),
    )


def _export_figures(rows: DataFrame, name: str) -> DataFrame:
    return _counted(rows).agg(
        F.sum(F.col("copies") - 1).alias(f"{name}_repeated_rows"), _rows_where(F.col("amount").isNull()).alias(f"{name}_null_amounts")
    )


def data_quality_report(ledger: DataFrame, candles_15m: DataFrame, bank: DataFrame, invest: DataFrame) -> DataFrame:
    """Checks over the ledger, bank and brokerage tables; ``pass`` when 0.  Each table is read once."""
    figures = [_ledger_figures(ledger, candles_15m), _export_figures(bank, "bank"), _export_figures(invest, "invest")]
    out = reduce(DataFrame.unionByName, map(_checks, figures))
    return out.withColumn("status", F.when(F.col("value") == 0, "pass").otherwise("fail"))
