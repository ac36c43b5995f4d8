"""An audit of uploaded export files: repeats, unreadable rows and missing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE = ["portfolio_id", "source", "upload_id"]
OWNER = ["portfolio_id", "source"]


def _containing_uploads(refs: DataFrame) -> DataFrame:
    """Per file, the lowest upload of its owner that alone holds all of the file's references; maybe the file itself.

    Files with equal references are one set, named by the lowest upload.  Of other
    sets, only those that hold a set's rarest reference can contain it, and they
    are compared in full.
    """
    sets = refs.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("ref_id").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64("ref_id", F.lit(1)).cast("decimal(38,0)")).alias("_h2"),
    )
    same = [*OWNER, "size", "_h1", "_h2"]
    lowest = sets.groupBy(*same).agg(F.min("upload_id").alias("set_id"))
    held = refs.join(lowest.select(*OWNER, F.col("set_id").alias("upload_id"), "size"), FILE).withColumnRenamed("upload_id", "set_id")
    shared = held.groupBy(*OWNER, "ref_id").agg(F.count(F.lit(1)).alias("_sets"))
    rarest = held.join(shared, [*OWNER, "ref_id"]).groupBy(*OWNER, "set_id", "size").agg(
        F.min(F.struct("_sets", "ref_id")).alias("_r")
    ).filter("_r._sets > 1").select(*OWNER, "set_id", "size", F.col("_r.ref_id").alias("ref_id"))
    others = held.select(*OWNER, "ref_id", F.col("set_id").alias("other"), F.col("size").alias("_other_size"))
    pairs = rarest.join(others, [*OWNER, "ref_id"]).filter("other < set_id and _other_size > size").select(*OWNER, "set_id", "size", "other")
    found = pairs.join(held.select(*OWNER, "set_id", "ref_id"), [*OWNER, "set_id"]).join(others, [*OWNER, "ref_id", "other"])
    whole = found.groupBy(*OWNER, "set_id", "size", "other").agg(F.count(F.lit(1)).alias("_n")).filter("_n = size")
    around = whole.groupBy(*OWNER, "set_id").agg(F.min("other").alias("_around"))
    named = lowest.join(around, [*OWNER, "set_id"], "left").withColumn("holder", F.least("set_id", "_around"))
    return sets.join(named, same).select(*FILE, "holder")


def _days_before(accepted: DataFrame) -> DataFrame:
    """Per owner and day with accepted rows: its first time and the day before it that has any."""
    days = accepted.groupBy(*OWNER, F.to_date("timestamp").alias("_day")).agg(F.min("timestamp").alias("_first"))
    return days.withColumn("_before", F.lag("_day").over(Window.partitionBy(*OWNER).orderBy("_day")))


def audit_uploads(exports: DataFrame) -> DataFrame:
    """One row per uploaded file, from export rows in ledger form with their ``reason`` of refusal.

    Rows are recognised by their reference alone.  ``repeated_rows`` were in an
    earlier file of the same owner and source, ``copy_of`` is the first file that
    had all of them, and ``gap_days`` lie between the file's first transaction and
    the one before it in any file.
    """
    rows = exports.withColumnRenamed("id", "ref_id")
    time = F.when(F.col("reason").isNull(), F.col("timestamp"))
    files = rows.groupBy(*FILE).agg(
        F.min_by("file_name", "row_no").alias("file_name"), F.count(F.lit(1)).alias("row_count"), F.count("reason").alias("rejected_rows"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time"),
    )
    refs = rows.filter(F.trim("ref_id") != "").groupBy(*FILE, "ref_id").agg(F.count(F.lit(1)).alias("_rows"))
    earliest = F.min("upload_id").over(Window.partitionBy(*OWNER, "ref_id"))
    repeated = refs.withColumn("_earliest", earliest).filter("_earliest < upload_id").groupBy(*FILE).agg(F.sum("_rows").alias("repeated_rows"))
    days = _days_before(rows.filter("reason is null"))
    out = files.join(repeated, FILE, "left").join(_containing_uploads(refs), FILE, "left").withColumn("_day", F.to_date("first_time"))
    out = out.join(days, [*OWNER, "_day"], "left")
    gap = F.when(F.col("_first") < F.col("first_time"), F.lit(0)).otherwise(F.datediff("_day", "_before"))
    return out.select(
        *FILE, "file_name", "row_count", "rejected_rows", "first_time", "last_time",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.when(F.col("holder") < F.col("upload_id"), F.col("holder")).alias("copy_of"), gap.cast("int").alias("gap_days"),
    )
