"""Bounded, repeatable samples of labelled texts for training on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer texts are not learnt from, so that a few of them can't use up a class's share of the sample.
LONGEST_TEXT = 200_000


def held_out(id_col: str, folds: int, fold: int):
    """Whether a row's id falls into the fold that no label is learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most_rows: int, most_chars: int
) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of at most ``most_rows`` rows outside the held-out fold.

    Half the rows at most have the same label.  Rows are taken in the order of a
    hash of their id, as long as their texts have ``most_chars`` together.  Rows
    without a label or text, and texts of more than ``LONGEST_TEXT`` characters,
    are left out before rows are taken.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    known = known.filter(~held_out("doc_id", folds, fold)).withColumn("turn", F.xxhash64("doc_id"))
    texts = docs.filter(F.length("text") <= LONGEST_TEXT).select("doc_id", "text")
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    halves = [known.filter(F.col("y") == y).orderBy("turn", "doc_id").limit(most_rows // 2) for y in (0, 1)]
    chosen = texts.join(F.broadcast(halves[0].unionByName(halves[1])), "doc_id")
    so_far = Window.partitionBy("y").orderBy("turn", "doc_id")
    sized = chosen.withColumn("chars", F.sum(F.length("text")).over(so_far)).filter(F.col("chars") <= most_chars // 2)
    table = sized.select("text", "y", "turn").toArrow().sort_by("turn")
    return table.column("text").combine_chunks(), table.column("y").to_numpy()
