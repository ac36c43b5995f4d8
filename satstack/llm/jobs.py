"""Published corpus jobs: one ``(spark, data_dir)`` function per operator, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.llm import bpe, collocations, decontamination, exact_dedup, licenses, multi_index, ngram_join, quality, repeated_spans, secrets, toxicity, warc
from satstack.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, through a fresh digest index."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), exact_dedup.DigestIndex(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur twice."""
    return repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them.

    ``vocabulary`` is a tokenizer file; the default lies in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = bpe.encode(read_table(spark, data_dir, "documents"), path, back=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of WARC archives written from the web pages and read back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that belong together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return multi_index.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
