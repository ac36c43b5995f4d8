"""Intermediate results of jobs that run in several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from satstack.session import reliable_checkpoint

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """Python workers get rows in batches of about ``size`` bytes from jobs that run meanwhile, however long the rows are."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def finished(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` in the shared folder and lets go of the shuffle files that led to it.

    A job of many steps then needs the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        return reliable_checkpoint(df.select("*"))
    finally:
        spark.conf.set(CLEANUP, before)
