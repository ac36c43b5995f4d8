"""Bank rows: stable ids, the learned categoriser and transfer pairing."""

from pyspark.sql import functions as F

from satstack import jobs
from satstack.plans import banking as B
from satstack.plans import categorizer as CAT
from satstack.sources.tables import Tables
from tests.test_quiet_days import shuffled_rows


def test_stable_ids_are_unique_and_repeatable(spark, sf001):
    a = jobs.stable_transaction_id(spark, sf001)
    assert a.select("transaction_id").distinct().count() == a.count()
    b = jobs.stable_transaction_id(spark, sf001).withColumnRenamed("transaction_id", "again")
    key = ["account_id", "date", "description", "amount", "n"]
    joined = a.join(b, [a[k].eqNullSafe(b[k]) for k in key]).filter(F.col("transaction_id") != F.col("again"))
    assert joined.count() == 0


def test_categoriser_holds_out_well(spark, sf001):
    t = Tables(spark, sf001)
    bank = B.normalize_bank(t.bank_txns, t.fin_accounts)
    assert CAT.holdout_accuracy(bank) >= 0.9


def test_categoriser_is_a_function_of_the_description(spark, odd_dir):
    out = jobs.learn_bank_categories(spark, odd_dir)
    per_text = out.groupBy(F.lower("description")).agg(F.count_distinct("predicted_label").alias("k"))
    assert per_text.filter("k > 1").count() == 0
    assert out.filter(F.col("predicted_label").isNull()).count() == 0
    assert out.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_transfer_pairs_are_one_to_one(spark):
    # Made-up legs: two equal debits and one credit on one day.
    accts = spark.createDataFrame(
        [("A", 1, "checking"), ("B", 1, "savings"), ("C", 1, "checking")], "account_id string, portfolio_id bigint, account_type string"
    )
    rows = spark.createDataFrame(
        [("A", "2024-01-02", "OUT", -50.0), ("C", "2024-01-02", "OUT", -50.0), ("B", "2024-01-02", "IN", 50.0),
         ("A", "2024-01-03", "ZELLE", -20.0), ("A", "2024-01-03", "ZELLE", 20.0)],
        "account_id string, d string, description string, amount double",
    ).select("account_id", F.to_date("d").alias("posted_date"), "description", "amount", F.lit(None).cast("string").alias("bank_category"))
    got = {(r["account_id"], str(r["date"]), r["amount"]): r["is_transfer"] for r in B.detect_transfers(B.normalize_bank(rows, accts)).collect()}
    assert got == {
        ("A", "2024-01-02", -50.0): True, ("C", "2024-01-02", -50.0): False, ("B", "2024-01-02", 50.0): True,
        ("A", "2024-01-03", -20.0): False, ("A", "2024-01-03", 20.0): False,
    }


def test_classifying_shuffles_each_row_once(spark):
    accts = spark.createDataFrame([("A", 1, "checking"), ("B", 1, "savings")], "account_id string, portfolio_id bigint, account_type string")
    # Made-up transfers of $1 to $9, each twice a day.
    legs = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("account_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.floor(F.col("id") / 36).cast("int")).alias("posted_date"), F.lit("X").alias("description"),
        ((F.floor(F.col("id") / 2) % 9 + 1) * F.when(F.col("id") % 2 == 0, -1.0).otherwise(1.0)).alias("amount"), F.lit(None).cast("string").alias("bank_category"),
    )
    found = B.classified(legs, accts)
    assert shuffled_rows(found) == 2000
    assert found.filter("is_transfer").count() == 2000 and found.filter("n = 2").count() == 992
