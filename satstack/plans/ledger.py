"""The unified bitcoin ledger: export normalisers, quarantine, backfill.

Each source's CSV export is read as all-text columns and normalised by a
layout (time format, type words, number format).  All seven layouts run
in one pass over the export rows: the layout is chosen per row by a CASE
on ``source``, so the plan is a single scan and projection.  Rows that
cannot be read go to a quarantine with a reason instead of the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from satstack.functions.money import parse_money, parse_number
from satstack.functions.time import round_quarter_hour
from satstack.plans.prices import quarter_hour_closes

LEDGER_COLUMNS = [
    "portfolio_id", "id", "timestamp", "source", "type", "amount_btc", "amount_usd",
    "exchange_rate", "fee_btc", "fee_usd", "notes",
]
EXPORT_TEXT_COLUMNS = [
    "source", "file_name", "tx_time", "raw_type", "amount_btc", "amount_usd", "rate",
    "fee", "fee_currency", "notes", "ref_id",
]


@dataclass(frozen=True)
class Layout:
    """How one source's export reads: time pattern, type words, number style."""

    source: str
    time_format: str
    types: dict[str, str]
    money: str = "plain"        # "plain", "dollars" ($ and commas) or "plain_abs"
    btc_suffix: str | None = None


# Export layouts.  Type words are compared after trimming and lower-casing.
LAYOUTS = [
    Layout("Strike", "MMM dd yyyy HH:mm:ss",
           {"purchase": "Buy", "sell": "Sell", "withdrawal": "Send", "deposit": "Receive"}, money="dollars"),
    Layout("Coinbase", "yyyy-MM-dd'T'HH:mm:ss'Z'",
           {"buy": "Buy", "sell": "Sell", "send": "Send", "receive": "Receive"}, money="plain_abs"),
    Layout("CashApp", "yyyy-MM-dd HH:mm:ss 'UTC'",
           {"bitcoin buy": "Buy", "bitcoin sale": "Sell", "bitcoin withdrawal": "Send",
            "bitcoin deposit": "Receive"}, money="dollars"),
    Layout("Sparrow", "yyyy-MM-dd HH:mm", {"sent": "Send", "received": "Receive"}),
    Layout("Exodus", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
           {"buy": "Buy", "sell": "Sell", "withdrawal": "Send", "deposit": "Receive"}, btc_suffix=" BTC"),
    Layout("Gemini", "yyyy-MM-dd'T'HH:mm:ss",
           {"buy": "Buy", "reward": "Buy", "sell": "Sell", "debit": "Send", "credit": "Receive"}),
    Layout("IBIT", "MM/dd/yyyy", {"buy": "Buy", "sell": "Sell"}, money="dollars"),
]
LAYOUT_BY_SOURCE = {lay.source: lay for lay in LAYOUTS}

# Declared all-text schema of a raw export CSV file (header row expected).
EXPORT_CSV_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in
     ["tx_time", "raw_type", "amount_btc", "amount_usd", "rate", "fee", "fee_currency", "notes", "ref_id"]]
)


def read_export_csv(spark: SparkSession, paths: list[str], source: str, portfolio_id: int, upload_id: int) -> DataFrame:
    """Reads uploaded CSV files of one source with a declared all-text schema.

    Produces the export-row form ``(upload_id, portfolio_id, source,
    file_name, row_no, ...)`` that the normalisers read.  Each file is an upload
    of its own: the first has ``upload_id``, and the others follow in the order of
    ``paths``.
    """
    files = [
        spark.read.schema(EXPORT_CSV_SCHEMA).option("header", True).csv(path).withColumns({
            "upload_id": F.lit(number).cast("bigint"), "file_name": F.lit(path.rsplit("/", 1)[-1]), "_mono": F.monotonically_increasing_id()
        })
        for number, path in enumerate(paths, upload_id)
    ]
    row_no = F.row_number().over(Window.partitionBy("upload_id").orderBy("_mono")).cast("int")
    return reduce(DataFrame.unionByName, files).select(
        "upload_id", F.lit(portfolio_id).cast("bigint").alias("portfolio_id"), F.lit(source).alias("source"), "file_name", row_no.alias("row_no"),
        *EXPORT_CSV_SCHEMA.names,
    )


def _by_source(fn) -> Column:
    """CASE source WHEN <layout> THEN fn(layout) ... END."""
    expr = None
    for lay in LAYOUTS:
        cond = F.col("source") == lay.source
        expr = F.when(cond, fn(lay)) if expr is None else expr.when(cond, fn(lay))
    return expr


def _type_of(lay: Layout) -> Column:
    m = F.create_map(*[F.lit(x) for kv in lay.types.items() for x in kv])
    return F.try_element_at(m, F.lower(F.trim(F.col("raw_type"))))


def _time_of(lay: Layout) -> Column:
    t = F.trim(F.col("tx_time"))
    return F.when(t != "", F.try_to_timestamp(t, F.lit(lay.time_format)))


def _btc_of(lay: Layout) -> Column:
    text = F.col("amount_btc")
    if lay.btc_suffix:
        text = F.regexp_replace(F.trim(text), f"{lay.btc_suffix.strip()}$", "")
    return F.abs(parse_number(text))


def _money_of(lay: Layout, c: Column) -> Column:
    if lay.money == "dollars":
        return parse_money(c)
    if lay.money == "plain_abs":
        return F.abs(parse_number(c))
    return parse_number(c)


def normalize_exports(export_rows: DataFrame) -> DataFrame:
    """All export rows in ledger form, each with a ``reason`` (null if accepted).

    The first reason that applies: ``unknown_type`` (type word not in the
    source's layout), ``bad_time`` (time empty or unreadable), ``bad_amount``
    (amount_btc not a number), ``unknown_source`` (no layout for the source).
    """
    type_ = _by_source(_type_of)
    ts = _by_source(_time_of)
    btc = _by_source(_btc_of)
    usd = _by_source(lambda lay: _money_of(lay, F.col("amount_usd")))
    rate = _by_source(lambda lay: _money_of(lay, F.col("rate")))
    fee = _by_source(lambda lay: F.when(F.col("fee_currency") == "USD", _money_of(lay, F.col("fee"))))
    known = F.col("source").isin(list(LAYOUT_BY_SOURCE))
    rows = export_rows.select(
        "upload_id", "row_no", "portfolio_id", "file_name",
        F.col("ref_id").alias("id"),
        ts.alias("timestamp"),
        F.col("source"),
        type_.alias("type"),
        btc.alias("amount_btc"),
        usd.alias("amount_usd"),
        rate.alias("exchange_rate"),
        F.lit(None).cast("double").alias("fee_btc"),
        fee.alias("fee_usd"),
        "notes",
        known.alias("_known"),
    )
    reason = (
        F.when(~F.col("_known"), "unknown_source")
        .when(F.col("type").isNull(), "unknown_type")
        .when(F.col("timestamp").isNull(), "bad_time")
        .when(F.col("amount_btc").isNull(), "bad_amount")
    )
    return rows.withColumn("reason", reason).drop("_known")


NORMALIZED_COLUMNS = ["upload_id", "row_no", *LEDGER_COLUMNS]


def normalize_source(export_rows: DataFrame, source: str) -> DataFrame:
    """Accepted rows of one source, in ledger form with ``upload_id, row_no``."""
    rows = normalize_exports(export_rows.filter(F.col("source") == source))
    return rows.filter(F.col("reason").isNull()).select(*NORMALIZED_COLUMNS)


def quarantine(export_rows: DataFrame) -> DataFrame:
    """Refused export rows with their reason and the count per upload and reason."""
    bad = normalize_exports(export_rows).filter(F.col("reason").isNotNull())
    bad = bad.select("upload_id", "row_no", "source", "file_name", "reason")
    # Per-upload counts as an aggregate joined back: no window over a hot upload.
    counts = bad.groupBy("upload_id", "reason").agg(F.count(F.lit(1)).alias("rows_in_reason"))
    return bad.join(counts, ["upload_id", "reason"]).select(
        "upload_id", "row_no", "source", "file_name", "reason", "rows_in_reason"
    )


def load_master(export_rows: DataFrame, source: str) -> DataFrame:
    """Union of every upload of one source, exactly as uploaded (UNION ALL)."""
    return export_rows.filter(F.col("source") == source)


def normalize_rewards(rewards: DataFrame) -> DataFrame:
    """Ingested card rewards as ledger Buys of source Gemini."""
    btc = parse_number(F.col("amount"))
    return rewards.select(
        "portfolio_id",
        F.col("eid").alias("id"),
        F.timestamp_millis("timestampms").alias("timestamp"),
        F.lit("Gemini").alias("source"),
        F.lit("Buy").alias("type"),
        btc.alias("amount_btc"),
        (btc * F.col("exchange_rate")).alias("amount_usd"),
        F.col("exchange_rate").cast("double").alias("exchange_rate"),
        F.lit(None).cast("double").alias("fee_btc"),
        F.lit(None).cast("double").alias("fee_usd"),
        F.lit(None).cast("string").alias("notes"),
    )


def with_rounded_timestamp(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("rounded_timestamp", round_quarter_hour(F.col("timestamp")))


def backfill_exchange_rate(ledger: DataFrame, candles_15m: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Adds ``rounded_timestamp``; fills a null rate from that quarter hour's close.

    Of columns that aren't the ledger's, only ``others`` are kept.

    A left equi-join on the rounded epoch second keeps every ledger row.  The
    quarter-hour closes are deduplicated first so no row is multiplied.
    """
    closes = quarter_hour_closes(candles_15m).select(
        F.col("timestamp").alias("_qh"), F.col("close").alias("_close")
    )
    rows = with_rounded_timestamp(ledger).withColumn("_qh", F.unix_seconds("rounded_timestamp"))
    # One row per quarter hour (96 a day): a calendar-bounded side, so the
    # ledger, the largest table, is never shuffled for this lookup.
    joined = rows.join(F.broadcast(closes), "_qh", "left")
    return joined.select(
        *others, *[F.coalesce("exchange_rate", "_close").alias(c) if c == "exchange_rate" else F.col(c) for c in LEDGER_COLUMNS],
        "rounded_timestamp",
    )


def build_ledger(export_rows: DataFrame, reward_rows: DataFrame, candles_15m: DataFrame) -> DataFrame:
    """Every accepted export row and every ingested reward, priced (UNION ALL)."""
    exports = normalize_exports(export_rows).filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS)
    ledger = reduce(DataFrame.unionByName, [exports, normalize_rewards(reward_rows)])
    return backfill_exchange_rate(ledger, candles_15m)


def filter_transactions(ledger: DataFrame, sources=None, types=None, start=None, end=None) -> DataFrame:
    """The dashboard filter panel: conditions ANDed, empty sets ignored.

    The time range is inclusive; a null timestamp fails it.  Filters are
    plain predicates, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if sources:
        cond = cond & F.col("source").isin(list(sources))
    if types:
        cond = cond & F.col("type").isin(list(types))
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return ledger.filter(cond)


def round_timestamps(ledger: DataFrame) -> DataFrame:
    r = round_quarter_hour(F.col("timestamp"))
    return ledger.select("portfolio_id", "id", "timestamp", r.alias("rounded_timestamp"), F.to_date(r).alias("rounded_date"))
