"""The static file of quarter-hour candles, in comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.sources.storage import publish_tables, read_published

CANDLES = (
    "pair string, timestamp bigint, open double, high double, low double, close double, vwap double, volume double, trade_count bigint"
)
COLUMNS = [field.split()[0] for field in CANDLES.split(", ")]


def read_price_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The candles of the file or folder ``path``, and the lines that can't be read with their ``reason``.

    Lines are parsed with declared types, and each distinct one counts once.
    Header lines are left out wherever they stand, as are empty lines.  A candle
    needs a time and a close; other fields that can't be read are null.
    """
    lines = spark.read.text(path).filter(~F.trim(F.replace("value", F.lit('"'), F.lit(""))).isin("", ",".join(COLUMNS)))
    parsed = lines.select(F.col("value").alias("line"), F.from_csv("value", CANDLES, {"escape": '"'}).alias("candle"))
    reason = F.when(F.col("candle.timestamp").isNull(), "bad_timestamp").when(F.col("candle.close").isNull(), "bad_close")
    parsed = parsed.withColumn("reason", reason)
    return parsed.filter("reason is null").select("candle.*").distinct(), parsed.filter("reason is not null").select("line", "reason")


def import_price_file(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Publishes the file's candles under ``root``, together with the lines that couldn't be read, and returns them."""
    candles, refused = read_price_file(spark, path)
    publish_tables(spark, {"candles_15m": candles, "refused_lines": refused}, root)
    return read_published(spark, root, "candles_15m")
