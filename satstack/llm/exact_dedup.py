"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, joined to the index by a sort-merge anti-join that leaves
the index where it lies, and what is new is appended.  Only DataFrame
operations are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.llm.steps import finished

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of the UTF-8 text with each run of white space as one space.

    A null text counts as empty.
    """
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


class DigestIndex:
    """Digests seen so far, each with the id of the row that stays.

    ``path`` holds the table's files, so that a later session can open the same
    index again; without it, the files lie in the warehouse.  ``buckets`` must
    be the same each time.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64, name: str | None = None):
        self.spark = spark
        self.name = name or f"digest_index_{uuid.uuid4().hex}"
        place = f"LOCATION '{path}'" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}"
        )
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Appends the digests of a batch (``digest``, ``id``) that the index lacks; the smallest id stays.

        Adding the same batch again changes nothing.
        """
        batch = digests.groupBy("digest").agg(F.min("id").alias("keep_id"))
        new = batch.join(self.rows().hint("merge"), "digest", "left_anti")
        (
            new.repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.name)
        )


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds ``docs`` to the index and returns one row per document, dropped ones too.

    Columns: the id, ``keep_id`` (the row that stays), ``group_size`` (equal
    texts in this batch), ``kept`` and ``text_sha256``.  Null and empty texts
    are equal to each other.  Of texts that an earlier batch brought, all are
    dropped.  An empty table gives no rows.  Other columns are not read.

    The digests of the batch and their groups are kept as checkpoints.  Copies
    meet as counts; both sides of the join back to the documents come straight
    from a shuffle, so Spark can split it where one digest has very many rows.
    """
    digests = finished(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    )
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = finished(sizes.join(index.rows().hint("merge"), "digest"))
    return digests.join(groups.hint("merge"), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
