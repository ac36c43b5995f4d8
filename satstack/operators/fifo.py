"""First-in-first-out lot matching as interval arithmetic.

Every Buy owns the interval of cumulative bought quantity it adds.  A Sell
disposes of the next stretch of that axis, but never more than was bought
before it: with ``Q`` the cumulative sold quantity and ``B`` the cumulative
bought quantity before the Sell, the disposed position after Sell j is

    D_j = Q_j + min(0, min over Sells i <= j of (B_i - Q_i)),

a running minimum, so oversold quantity is dropped instead of consuming
later Buys.  A Sell's matched stretch is ``[D_{j-1}, D_j)``.

Two levels keep every window small, however many trades one portfolio has:
running sums and minima run per (key, chunk) - a chunk is a contiguous
stretch of the order, such as one day - and the chunk offsets come from a
window over one row per chunk.

Matching is then two point-in-interval joins (``operators.intervals``):
a piece of (Sell, Buy) starts either at the Sell's start, which lies in one
Buy interval, or at a Buy's start strictly inside a Sell interval.  No pair
of trades is ever enumerated.

Quantities are whole units in ``bigint``, so the
sums and differences are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satstack.operators.intervals import interval_join
from satstack.session import reliable_checkpoint

QTY = "bigint"


def _prefix(trades: DataFrame, keys: list[str], chunk: str, order_cols: list[str]) -> DataFrame:
    """Adds global ``_b``, ``_q`` and the Sell bounds ``_d0``, ``_d``."""
    zero = F.lit(0).cast(QTY)
    is_buy = F.col("side") == "buy"
    local = Window.partitionBy(*keys, chunk).orderBy(*order_cols)
    run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = local.rowsBetween(Window.unboundedPreceding, -1)
    t = trades.withColumn("_lb", F.sum(F.when(is_buy, F.col("qty")).otherwise(zero)).over(run)).withColumn(
        "_lq", F.sum(F.when(~is_buy, F.col("qty")).otherwise(zero)).over(run)
    )
    x = F.when(~is_buy, F.col("_lb") - F.col("_lq"))
    t = t.withColumn("_lx", F.min(x).over(run)).withColumn("_lx_prev", F.min(x).over(prior))

    chunks = t.groupBy(*keys, chunk).agg(
        F.sum(F.when(is_buy, F.col("qty")).otherwise(zero)).alias("_tb"),
        F.sum(F.when(~is_buy, F.col("qty")).otherwise(zero)).alias("_tq"),
        F.min("_lx").alias("_mloc"),
    )
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_boff", F.coalesce(F.sum("_tb").over(before), zero)).withColumn(
        "_qoff", F.coalesce(F.sum("_tq").over(before), zero)
    )
    chunks = chunks.withColumn("_pmin", F.min(F.col("_boff") - F.col("_qoff") + F.col("_mloc")).over(before))
    t = t.join(chunks.select(*keys, chunk, "_boff", "_qoff", "_pmin"), [*keys, chunk])

    shift = F.col("_boff") - F.col("_qoff")
    t = t.withColumn("_b", F.col("_boff") + F.col("_lb")).withColumn("_q", F.col("_qoff") + F.col("_lq"))
    mn = F.least(F.col("_pmin"), shift + F.col("_lx"))
    mn_prev = F.least(F.col("_pmin"), shift + F.col("_lx_prev"))
    d = F.col("_q") + F.least(zero, F.coalesce(mn, zero))
    d0 = (F.col("_q") - F.col("qty")) + F.least(zero, F.coalesce(mn_prev, zero))
    return t.withColumn("_d", F.when(~is_buy, d)).withColumn("_d0", F.when(~is_buy, d0))


def fifo_match(trades: DataFrame, keys: list[str], chunk: Column, order_cols: list[str]) -> DataFrame:
    """Pieces of FIFO matching.

    ``trades``: rows with ``side`` ('buy' or 'sell'), ``qty`` (whole units,
    > 0) and payload columns, ordered within ``keys`` by ``order_cols``.
    ``chunk`` must not decrease along that order (for example the trade's
    day when the order starts with the time).  Returns one row per piece:
    keys, ``sell`` and ``buy`` (structs of the payload; ``buy`` null for
    unmatched sold quantity) and ``quantity`` (whole units).
    """
    payload = [c for c in trades.columns if c not in keys]
    t = trades.withColumn("_row", F.struct(*payload)).withColumn("qty", F.col("qty").cast(QTY)).withColumn("_chunk", chunk)
    # The windowed frame feeds five branches below; materialise it once.
    t = reliable_checkpoint(_prefix(t, keys, "_chunk", order_cols))
    row_type = t.schema["_row"].dataType
    buys = t.filter(F.col("side") == "buy").select(
        *keys, (F.col("_b") - F.col("qty")).alias("_bs"), F.col("_b").alias("_be"), F.col("_row").alias("buy")
    )
    sells = t.filter(F.col("side") == "sell").select(*keys, "_d0", "_d", "qty", F.col("_row").alias("sell"))
    # (a) Pieces starting at a Sell's start: the Buy interval holding it.
    a = interval_join(sells.filter(F.col("_d") > F.col("_d0")), "_d0", buys, "_bs", "_be", keys, ["_be", "buy"])
    a = a.select(*keys, "sell", "buy", (F.least("_d", "_be") - F.col("_d0")).alias("quantity"))
    # (b) Pieces starting at a Buy's start strictly inside a Sell interval.
    inside = sells.select(*keys, (F.col("_d0") + 1).alias("_lo"), F.col("_d").alias("_hi"), "sell")
    b = interval_join(buys, "_bs", inside, "_lo", "_hi", keys, ["_hi", "sell"])
    b = b.select(*keys, "sell", "buy", (F.least("_hi", "_be") - F.col("_bs")).alias("quantity"))
    unmatched = sells.withColumn("_un", F.col("qty") - (F.col("_d") - F.col("_d0"))).filter(F.col("_un") > 0).select(
        *keys, "sell", F.lit(None).cast(row_type).alias("buy"), F.col("_un").alias("quantity")
    )
    return a.unionByName(b).unionByName(unmatched)


def open_lots(trades: DataFrame, keys: list[str], chunk: Column, order_cols: list[str]) -> DataFrame:
    """What is left of each Buy after all Sells: keys, ``buy`` (struct of the payload) and ``quantity`` (whole units, > 0).

    Arguments are those of ``fifo_match``.  Sells take the oldest quantity first,
    so all of them together have taken the axis up to the last one's end.
    """
    payload = [c for c in trades.columns if c not in keys]
    t = trades.withColumn("_row", F.struct(*payload)).withColumn("qty", F.col("qty").cast(QTY)).withColumn("_chunk", chunk)
    t = reliable_checkpoint(_prefix(t, keys, "_chunk", order_cols).select(*keys, "side", "qty", "_b", "_d", "_row"))
    # Read back from files, so that the join can be split where one key has most trades.
    taken = reliable_checkpoint(t.groupBy(*keys).agg(F.coalesce(F.max("_d"), F.lit(0)).alias("_taken")))
    left = F.least(F.col("_b") - F.col("_taken"), F.col("qty"))
    return t.filter(F.col("side") == "buy").join(taken, keys).select(*keys, F.col("_row").alias("buy"), left.alias("quantity")).filter("quantity > 0")
