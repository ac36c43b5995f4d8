from satstack import jobs
from satstack.plans import banking as B
from satstack.sources.tables import Tables

KEY = ["portfolio_id", "account_id", "date", "description", "amount", "n"]


def test_bank_entries_leave_existing_rows_as_they_are(spark, sf001):
    before = B.classified(Tables(spark, sf001).bank_txns, Tables(spark, sf001).fin_accounts)
    out = jobs.record_bank_transactions(spark, sf001).cache()
    assert out.count() > before.count()
    assert out.select(*KEY).distinct().count() == out.count()
    assert out.filter("is_transfer").count() == before.filter("is_transfer").count()


def test_refused_bitcoin_entries_have_reasons(spark, sf001):
    out = jobs.record_manual_transactions(spark, sf001)
    assert out.filter("rejected_reason is not null").count() > 0
