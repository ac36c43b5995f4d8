"""Calendar spines: one row per key and day (or month) over a date range.

Per-key spines keep every later window bounded by the calendar, not by the
number of transactions of a key, so a very large portfolio costs no more
than a small one once activity is reduced to days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.isoformat()[:10]
    return F.to_date(F.lit(d))


def day_spine(starts: DataFrame, keys: list[str], start_col: str, end) -> DataFrame:
    """One row per key and date from ``start_col`` to ``end`` inclusive.

    Keys whose start lies after ``end`` get no rows (``sequence`` would count
    down otherwise).
    """
    end_c = _as_date(end)
    return starts.filter(F.col(start_col) <= end_c).select(
        *keys, F.explode(F.sequence(F.col(start_col), end_c)).alias("date")
    )


def kept_together(rows: DataFrame, key: str) -> DataFrame:
    """Deals ``rows`` by ``key``, so that later windows, groupings and joins that include it don't shuffle again.

    For rows of active days that are yet to be filled up: only these cross the
    network, not every day.  The number of partitions is fixed, as adaptive
    execution would merge them by their size before they are filled.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def fill_days(active: DataFrame, keys: list[str], end, columns: list[str], carried: Sequence[str] = ()) -> DataFrame:
    """Rows of single days, one per key and date, with the quiet days after each up to the next or to ``end``.

    On quiet days ``columns`` are null, and ``carried`` are as on the active day
    before.  ``active`` is read once.
    """
    end_c = _as_date(end)
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    days = active.filter(F.col("date") <= end_c).withColumn("_last", F.coalesce(F.date_sub(following, 1), end_c))
    days = days.withColumnRenamed("date", "_active").withColumn("date", F.explode(F.sequence("_active", "_last")))
    return days.select(*keys, "date", *[F.when(F.col("date") == F.col("_active"), F.col(c)).alias(c) for c in columns], *carried)


def month_spine(bounds: DataFrame, keys: list[str], first_col: str, last_col: str) -> DataFrame:
    """One row per key and first-of-month from ``first_col`` to ``last_col``."""
    return bounds.select(
        *keys,
        F.explode(
            F.sequence(F.col(first_col), F.col(last_col), F.expr("interval 1 month"))
        ).alias("month_start"),
    )
