"""One table of all bitcoin transactions, from every feed, each transaction once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.plans.ledger import LEDGER_COLUMNS, backfill_exchange_rate


def latest_uploads(exports: DataFrame) -> DataFrame:
    """One row per portfolio, source and id of accepted export rows: the whole row of the latest upload.

    Without an id, each line of an upload is a transaction of its own.
    """
    line = F.struct("upload_id", "row_no")
    unnamed = F.trim(F.coalesce("id", F.lit(""))) == ""
    latest = exports.groupBy("portfolio_id", "source", "id", F.when(unnamed, line).alias("_line")).agg(
        F.max_by(F.struct(*[c for c in LEDGER_COLUMNS if c not in ("portfolio_id", "source", "id")]), line).alias("_row")
    )
    return latest.select("portfolio_id", "source", "id", "_row.*").select(*LEDGER_COLUMNS)


def all_transactions(exports: DataFrame, rewards: DataFrame, brokerage: DataFrame, manual: DataFrame, candles_15m: DataFrame) -> DataFrame:
    """All feeds in ledger form, priced, with the name of their ``feed``.

    A card reward that the exchange's own export lists as well is taken from there.
    """
    exported = exports.filter(F.col("source") == "Gemini").select("portfolio_id", "id")
    feeds = {
        "export": latest_uploads(exports),
        "reward": rewards.join(exported, ["portfolio_id", "id"], "left_anti"),
        "brokerage": brokerage,
        "manual": manual,
    }
    rows = [df.select(F.lit(name).alias("feed"), *LEDGER_COLUMNS) for name, df in feeds.items()]
    return backfill_exchange_rate(reduce(DataFrame.unionByName, rows), candles_15m, ["feed"])


def refused_rows(exports: DataFrame, pages: DataFrame, brokerage: DataFrame, manual: DataFrame) -> DataFrame:
    """What each feed couldn't use: ``feed``, ``reason`` and the row as JSON."""
    feeds = {"export": exports, "reward": pages, "brokerage": brokerage, "manual": manual}
    rows = [
        df.select(F.lit(name).alias("feed"), "reason", F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("refused_row"))
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, rows)
