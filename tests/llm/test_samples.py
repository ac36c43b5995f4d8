"""Training samples with very long texts, and models without labels."""

from pyspark.sql import functions as F

from satstack.llm import quality, samples, toxicity


def test_long_text_does_not_end_the_sample(spark):
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    first = labels.filter(~samples.held_out("doc_id", 5, 0)).orderBy(F.xxhash64("doc_id")).first().doc_id
    text = F.when(F.col("doc_id") == first, F.repeat(F.lit("a"), samples.LONGEST_TEXT + 1)).otherwise("short")
    docs = labels.select("doc_id", text.alias("text"))
    texts, toxic = samples.labelled_sample(docs, labels, "toxic", 5, 0, 8, samples.LONGEST_TEXT)
    assert set(texts.to_pylist()) == {"short"} and sorted(toxic) == [0] * 4 + [1] * 4


def test_untrained_model_finds_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in toxicity.score_toxicity(docs, labels).collect()] == [(0, 0)] * 2


def test_quality_is_learnt_from_every_labelled_text(spark):
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    long = F.repeat(F.lit("some good words "), samples.LONGEST_TEXT // 16 + 1)
    docs = labels.select("doc_id", F.when(F.col("quality") == 1, long).otherwise("BAD!! 123").alias("text"))
    found = quality.score_quality(docs, labels).collect()
    assert {r.doc_id: r.predicted for r in found} == {i: i % 2 for i in range(60)}


def test_every_text_takes_part_in_a_pair(spark):
    texts = spark.range(2_000).select("id", (F.col("id") % 10 == 0).cast("int").alias("y"), F.encode(F.col("id").cast("string"), "UTF-8").alias("bins"))
    pairs = [(int(p.won), int(p.lost)) for p in quality.preference_pairs(texts, {0: 1_800, 1: 200}).collect()]
    assert len(pairs) == 2_000 and all(won % 10 == 0 and lost % 10 for won, lost in pairs)
    assert {i for pair in pairs for i in pair} == set(range(2_000))
