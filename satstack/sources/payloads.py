"""Parsers for landed API responses.

Responses are landed as rows ``(request_id, fetched_at, status_code, body)``;
the OHLC and ticker pages also carry ``endpoint``, ``pair`` and ``since``.
Bodies are parsed on the executors with ``from_json``; nothing reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satstack.functions.money import parse_number

# Top level of an OHLC or ticker body: the pair's payload and "last" are kept
# as raw JSON text inside the result map and parsed per pair afterwards.
PAGE_SCHEMA = "struct<error:array<string>,result:map<string,string>>"
# Candle entries mix numbers and strings, so every field is read as text.
CANDLE_LIST_SCHEMA = "array<array<string>>"
TICKER_SCHEMA = "struct<c:array<string>>"
TRANSFER_LIST_SCHEMA = (
    "array<struct<type:string,status:string,timestampms:string,eid:string,"
    "currency:string,amount:string,method:string>>"
)

CANDLE_FIELDS = ["open", "high", "low", "close", "vwap", "volume"]


def _page(body: Column) -> Column:
    return F.from_json(body, PAGE_SCHEMA)


def with_page_fields(pages: DataFrame) -> DataFrame:
    """Adds ``has_error``, ``entries`` (the pair's candle list) and ``last``."""
    page = _page(F.col("body"))
    return (
        pages.withColumn("_page", page)
        .withColumn("has_error", F.coalesce(F.size("_page.error") > 0, F.lit(False)))
        .withColumn(
            "entries",
            F.from_json(F.try_element_at(F.col("_page.result"), F.col("pair")), CANDLE_LIST_SCHEMA),
        )
        .withColumn(
            "last",
            F.coalesce(
                F.try_element_at(F.col("_page.result"), F.lit("last")).try_cast("bigint"),
                F.lit(0).cast("bigint"),
            ),
        )
        .drop("_page")
    )


def good_ohlc_pages(price_pages: DataFrame) -> DataFrame:
    """OHLC pages with status 200 and an empty or missing error list."""
    pages = price_pages.filter((F.col("endpoint") == "OHLC") & (F.col("status_code") == 200))
    return with_page_fields(pages).filter(~F.col("has_error"))


def parse_ohlc_pages(price_pages: DataFrame) -> DataFrame:
    """One typed row per candle entry of every good OHLC page, last included.

    ``pos`` is the 0-based position and ``size`` the length of the page's
    list; an empty list gives no rows.
    """
    pages = good_ohlc_pages(price_pages).filter(F.col("entries").isNotNull())
    exploded = pages.select(
        "request_id",
        "fetched_at",
        "pair",
        "last",
        F.size("entries").alias("size"),
        F.posexplode("entries").alias("pos", "entry"),
    )
    return exploded.select(
        "request_id",
        "fetched_at",
        "pair",
        F.col("pos").cast("int").alias("pos"),
        F.col("size").cast("int").alias("size"),
        parse_number(F.get(F.col("entry"), 0)).cast("bigint").alias("timestamp"),
        *[parse_number(F.get(F.col("entry"), i + 1)).alias(name) for i, name in enumerate(CANDLE_FIELDS)],
        parse_number(F.get(F.col("entry"), 7)).cast("bigint").alias("trade_count"),
        "last",
    )


def ohlc_page_cursor(price_pages: DataFrame) -> DataFrame:
    """Where the fetcher resumes after each good OHLC page, and whether it stops.

    ``next_since`` is ``result.last`` (0 when missing); ``complete`` counts
    entries other than the possibly open last one.  Paging is done when the
    list is empty, the cursor does not advance, or under 2 candles are complete.
    """
    pages = good_ohlc_pages(price_pages)
    n = F.coalesce(F.size("entries"), F.lit(0))
    complete = F.greatest(n - 1, F.lit(0)).cast("int")
    return pages.select(
        "request_id",
        "since",
        F.col("last").alias("next_since"),
        complete.alias("complete"),
        ((n == 0) | F.coalesce(F.col("last") <= F.col("since"), F.lit(False)) | (complete < 2)).alias("done"),
    )


def get_current_price(price_pages: DataFrame) -> DataFrame:
    """Spot price per pair: ``result.<pair>.c[0]`` of the latest good ticker page.

    Latest by ``fetched_at``, ties broken by the highest ``request_id``.
    """
    page = _page(F.col("body"))
    ticker = F.from_json(F.try_element_at(page.getField("result"), F.col("pair")), TICKER_SCHEMA)
    quotes = (
        price_pages.filter((F.col("endpoint") == "Ticker") & (F.col("status_code") == 200))
        .select("pair", "fetched_at", "request_id", parse_number(F.get(ticker.getField("c"), 0)).alias("price"))
        .filter(F.col("price").isNotNull())
    )
    latest = F.max(F.struct("fetched_at", "request_id", "price"))
    return quotes.groupBy("pair").agg(latest.alias("q")).select(
        "pair", F.col("q.price").alias("price"), F.col("q.fetched_at").alias("fetched_at")
    )


def payload_errors(price_pages: DataFrame, transfer_pages: DataFrame) -> DataFrame:
    """Every landed response that must fail its ingestion run.

    Non-200 responses of either table (reason ``status``), and OHLC pages
    with status 200 whose body has a non-empty error list (reason ``error``).
    """
    status_p = price_pages.filter(F.col("status_code") != 200).select(
        F.lit("price_pages").alias("source_table"), "request_id", "status_code", F.lit("status").alias("reason")
    )
    errors = (
        with_page_fields(price_pages.filter((F.col("endpoint") == "OHLC") & (F.col("status_code") == 200)))
        .filter(F.col("has_error"))
        .select(F.lit("price_pages").alias("source_table"), "request_id", "status_code", F.lit("error").alias("reason"))
    )
    status_t = transfer_pages.filter(F.col("status_code") != 200).select(
        F.lit("transfer_pages").alias("source_table"), "request_id", "status_code", F.lit("status").alias("reason")
    )
    return status_p.unionByName(errors).unionByName(status_t)


def parse_transfer_pages(transfer_pages: DataFrame) -> DataFrame:
    """One row per element of every status-200 transfer page that is an array.

    A missing ``timestampms`` reads as 0 and a missing ``eid`` as ``''``;
    ``eid`` is text, so ``7`` and ``"7"`` are equal.
    """
    items = F.from_json(F.col("body"), TRANSFER_LIST_SCHEMA)
    pages = transfer_pages.filter(F.col("status_code") == 200).withColumn("_items", items)
    exploded = pages.filter(F.col("_items").isNotNull()).select(
        "request_id", "portfolio_id", "fetched_at", F.posexplode("_items").alias("pos", "t")
    )
    ts = F.col("t.timestampms")
    return exploded.select(
        "request_id",
        "portfolio_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("t.type").alias("type"),
        F.col("t.status").alias("status"),
        F.coalesce(parse_number(ts).cast("bigint"), F.lit(0).cast("bigint")).alias("timestampms"),
        F.coalesce(F.col("t.eid"), F.lit("")).alias("eid"),
        F.col("t.currency").alias("currency"),
        F.col("t.amount").alias("amount"),
        F.col("t.method").alias("method"),
    )
