"""Latest-edit overlay: user edits kept in an append-only log, merged on read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_edits(edit_log: DataFrame, entity: str, fields: list[str]) -> DataFrame:
    """One row per key of ``entity`` with the winning value of each field.

    The edit with the highest ``edit_seq`` of a (key, field) wins, a null
    value included.  Columns: ``key`` and, per field, ``<field>`` (the value)
    and ``has_<field>`` (whether any edit exists).
    """
    edits = edit_log.filter((F.col("entity") == entity) & F.col("field").isin(fields))
    latest = edits.groupBy("key", "field").agg(
        F.max(F.struct("edit_seq", "value")).getField("value").alias("value")
    )
    return latest.groupBy("key").agg(
        *[F.max(F.when(F.col("field") == f, F.struct(F.col("value").alias("v")))).alias(f"_{f}") for f in fields]
    ).select(
        "key",
        *[F.col(f"_{f}.v").alias(f) for f in fields],
        *[F.col(f"_{f}").isNotNull().alias(f"has_{f}") for f in fields],
    )


def flag_value(value) -> "F.Column":
    """Edit text ``true``/``false`` after trimming and case-folding; else null."""
    v = F.lower(F.trim(value))
    return F.when(v == "true", True).when(v == "false", False)
