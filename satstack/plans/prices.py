"""Daily candles from landed OHLC pages, and candle tables in general.

The OHLC endpoint returns up to 720 daily candles from a cursor, the last
of which may be the still-open day.  Replaying the landed pages in fetch
order stores each complete candle the first time it is seen; later pages
never change a stored candle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.functions.time import epoch_seconds_date
from satstack.sources.payloads import CANDLE_FIELDS, parse_ohlc_pages, with_page_fields

# Resume point when no candle is stored yet: 2021-01-08 00:00 UTC.
DEFAULT_CANDLE_START = 1610064000
BTC_PAIR = "XXBTZUSD"

# Longest time between two pages of one fetching run.
RUN_GAP = "1 hour"

CANDLE_COLUMNS = ["pair", "timestamp", "date", *CANDLE_FIELDS, "trade_count"]


def kept_entries(price_pages: DataFrame) -> DataFrame:
    """Entries of good pages without each page's last (possibly open) entry."""
    return parse_ohlc_pages(price_pages).filter(
        (F.col("pos") < F.col("size") - 1) & F.col("timestamp").isNotNull()
    )


def first_seen(entries: DataFrame) -> DataFrame:
    """One row per (pair, timestamp): the entry of the earliest page and position.

    An aggregate (with map-side partial aggregation), not a window, so a
    timestamp repeated on many pages never gathers in one task.
    """
    order = F.struct("fetched_at", "request_id", "pos")
    payload = F.struct(*[c for c in entries.columns if c not in ("pair", "timestamp", "size", "last")])
    return entries.groupBy("pair", "timestamp").agg(F.min_by(payload, order).alias("e")).select(
        "pair", "timestamp", "e.*"
    )


def to_candle_rows(first: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    return first.select(
        *others,
        "pair",
        "timestamp",
        F.date_format(F.timestamp_seconds("timestamp"), "yyyy-MM-dd").alias("date"),
        *CANDLE_FIELDS,
        "trade_count",
    )


def ingest_daily_prices(price_pages: DataFrame) -> DataFrame:
    """The candle table after replaying all landed pages from an empty store."""
    return to_candle_rows(first_seen(kept_entries(price_pages)))


def new_candles(price_pages: DataFrame) -> DataFrame:
    """For each page, the kept entries whose timestamp no earlier page brought."""
    return first_seen(kept_entries(price_pages)).select(
        "request_id", "fetched_at", "pair", "timestamp", "close"
    )


def new_candles_for_batch(batch_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Candles a batch of good pages adds to a stored candle table."""
    fresh = first_seen(kept_entries(batch_pages))
    return to_candle_rows(fresh).join(stored.select("pair", "timestamp"), ["pair", "timestamp"], "left_anti")


def price_runs(price_pages: DataFrame) -> DataFrame:
    """Landed OHLC pages with the run that fetched them (``run_at``) and whether it ``failed``.

    A page belongs to the run of the pair's page before it unless more than
    ``RUN_GAP`` lies between them.  One bad page fails its run.
    """
    pages = with_page_fields(price_pages.filter(F.col("endpoint") == "OHLC"))
    bad = (F.col("status_code") != 200) | F.col("has_error")
    runs = pages.select("pair", "fetched_at", "request_id", bad.alias("bad")).groupBy(
        "pair", F.session_window("fetched_at", f"{RUN_GAP} 1 microsecond").alias("_run")
    ).agg(F.min("fetched_at").alias("run_at"), F.max("bad").alias("failed"), F.collect_list(F.struct("request_id", "bad")).alias("_pages"))
    return runs.select("pair", "run_at", "failed", F.explode("_pages").alias("_page")).select("pair", "run_at", "failed", "_page.*")


def candles_by_run(price_pages: DataFrame, runs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Candles that each run appends (``run_at``), as if the runs followed each other on what is ``stored``.

    Runs follow in time, so the first page that has a candle, of those whose run
    didn't fail, is the one that stores it.
    """
    good = runs.filter(~F.col("failed")).select("pair", "request_id", "run_at")
    entries = kept_entries(price_pages).join(good, ["pair", "request_id"])
    if stored is not None:
        entries = entries.join(stored.select("pair", "timestamp"), ["pair", "timestamp"], "left_anti")
    first = first_seen(entries)
    return to_candle_rows(first, ["run_at"])


def run_report(runs: DataFrame, candles: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per pair and run: its pages, whether it failed, what it appended and where the next one starts."""
    added = candles.groupBy("pair", "run_at").agg(F.count(F.lit(1)).alias("added"), F.max("timestamp").alias("latest"))
    report = runs.groupBy("pair", "run_at", "failed").agg(F.count(F.lit(1)).alias("pages")).join(added, ["pair", "run_at"], "left")
    report = report.withColumn("stored", F.lit(None).cast("bigint"))
    if stored is not None:
        report = report.drop("stored").join(stored.groupBy("pair").agg(F.max("timestamp").alias("stored")), "pair", "left")
    so_far = Window.partitionBy("pair").orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "pair", "run_at", "pages", "failed", F.coalesce("added", F.lit(0)).cast("bigint").alias("candles_appended"),
        F.coalesce(F.greatest(F.max("latest").over(so_far), "stored"), F.lit(DEFAULT_CANDLE_START)).cast("bigint").alias("next_since"),
    )


def candle_watermark(pairs: DataFrame, stored: DataFrame, start: int = DEFAULT_CANDLE_START) -> DataFrame:
    """Per pair: the latest stored candle time, or ``start`` when none is stored."""
    latest = stored.groupBy("pair").agg(F.max("timestamp").alias("_max"))
    return (
        pairs.select("pair").distinct()
        .join(latest, "pair", "left")
        .select("pair", F.coalesce("_max", F.lit(start)).cast("bigint").alias("watermark"))
    )


def daily_closes(candles: DataFrame, pair: str = BTC_PAIR) -> DataFrame:
    """``(date, close)`` of one pair's daily candle table, one row per date.

    The result has one row per calendar day, a size bounded by the calendar,
    which is what makes broadcasting it into per-day joins safe.
    """
    return (
        candles.filter(F.col("pair") == pair)
        .groupBy(F.to_date("date").alias("date"))
        .agg(F.min_by("close", "timestamp").alias("close"))
    )


def dedupe_candles(candles: DataFrame) -> DataFrame:
    """One row per (pair, timestamp); repeated landings are equal copies."""
    return candles.groupBy("pair", "timestamp").agg(
        *[F.first(c).alias(c) for c in CANDLE_FIELDS],
        F.first("trade_count").alias("trade_count"),
        F.count(F.lit(1)).alias("copies"),
    )


def daily_close_from_intraday(candles_15m: DataFrame, pair: str = BTC_PAIR) -> DataFrame:
    """Close of each UTC day's latest quarter-hour candle (largest on repeats)."""
    rows = candles_15m.filter(F.col("pair") == pair).withColumn("date", epoch_seconds_date(F.col("timestamp")))
    return rows.groupBy("date").agg(
        F.max(F.struct("timestamp", "close")).getField("close").alias("close"),
        F.count_distinct("timestamp").alias("candle_count"),
        F.max("timestamp").alias("last_timestamp"),
    )


def quarter_hour_closes(candles_15m: DataFrame, pair: str = BTC_PAIR) -> DataFrame:
    """``(timestamp, close)`` per quarter hour; repeated candle rows count once."""
    return (
        candles_15m.filter(F.col("pair") == pair)
        .groupBy("timestamp")
        .agg(F.max("close").alias("close"))
    )
