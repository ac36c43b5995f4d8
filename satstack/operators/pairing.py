"""One-to-one pairing of opposite legs: the k-th debit with the k-th credit.

Legs are grouped by an equality key (for transfers: portfolio, date and
absolute amount) and numbered on each side in a caller-given order.  A second
window over (key, k) then sees both legs of a pair, so rows are never joined to
themselves.  Rows that are dealt by columns of the key already aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_pairs(rows: DataFrame, group_keys: list[str], side: Column, party: str, order_cols: list[str], name: str) -> DataFrame:
    """Adds the boolean ``name``: whether the row pairs with a leg of the other side.

    ``side`` is ``'debit'``, ``'credit'`` or null (not pairable).  The k-th
    debit and credit pair when their ``party`` columns differ.
    """
    order = Window.partitionBy(*group_keys, "_side").orderBy(*order_cols)
    legs = rows.withColumn("_side", side).withColumn("_k", F.row_number().over(order))
    both = Window.partitionBy(*group_keys, "_k")
    debit, credit = (F.max(F.when(F.col("_side") == s, F.col(party))).over(both) for s in ("debit", "credit"))
    paired = F.col("_side").isNotNull() & F.coalesce(debit != credit, F.lit(False))
    return legs.withColumn(name, paired).drop("_side", "_k")
