"""The scheduled build publishes its tables, and a repeated run changes nothing."""

from satstack import jobs
from satstack.streaming.build import scheduled_build


def test_scheduled_build_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "build")
    first = {r["table"]: r["rows"] for r in scheduled_build(spark, sf001, out, jobs.SNAPSHOT_AS_OF).collect()}
    again = {r["table"]: r["rows"] for r in scheduled_build(spark, sf001, out, jobs.SNAPSHOT_AS_OF).collect()}
    assert first == again
    assert first["ledger"] == jobs.build_ledger(spark, sf001).count()
    assert first["rewards"] == jobs.ingest_rewards(spark, sf001).count()
    assert first["source_summary"] > 0 and first["daily_snapshots"] > 0
