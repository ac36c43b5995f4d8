"""A description-to-label model trained on the bank's own category labels.

Rule categories cover known merchants; this model reproduces the bank's
labels for every row.  It is an MLlib pipeline (word tokens of the
case-folded description, hashed term counts, multinomial Naive Bayes):
training is one distributed aggregation and scoring is a per-row map, so it
scales with the data.  The only feature is the description, so rows with
equal case-folded descriptions get the same prediction; a null description
scores on the class priors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def _features(df: DataFrame) -> DataFrame:
    # Letters only: store numbers and ids vary between rows of one merchant.
    return df.withColumn("_text", F.coalesce(F.lower("description"), F.lit("")))


def train(labelled: DataFrame, label_col: str = "bank_category") -> PipelineModel:
    indexer = StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc")
    pipe = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}]+", gaps=True, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    return pipe.fit(_features(labelled.filter(F.col(label_col).isNotNull())))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_label`` and ``confidence`` (the winning class probability)."""
    labels = model.stages[0].labels
    scored = model.transform(_features(rows))
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    out = back.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))
    return out.drop("_text", "_tokens", "features", "rawPrediction", "probability", "prediction", "label")


def learn_bank_categories(bank: DataFrame) -> DataFrame:
    """Trains on every labelled row and labels every row."""
    model = train(bank)
    return predict(model, bank)


def holdout_accuracy(bank: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Share of a random held-out fraction of labelled rows predicted right."""
    labelled = bank.filter(F.col("bank_category").isNotNull())
    test, train_rows = labelled.randomSplit([fraction, 1 - fraction], seed)
    model = train(train_rows)
    scored = predict(model, test)
    r = scored.agg(F.avg((F.col("predicted_label") == F.col("bank_category")).cast("double")).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else 0.0
