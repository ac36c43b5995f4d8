"""The scheduled build: ingest rewards, rebuild the ledger, refresh reports.

Every four hours: replay newly landed transfer pages into the reward table,
rebuild the ledger from exports and rewards, then overwrite the daily
snapshots and the source summary.  Each step writes a table and the next
step reads it back, which also cuts the lineage between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satstack.plans import ledger as L
from satstack.plans import metrics as M
from satstack.plans import prices as PR
from satstack.plans import rewards as RW
from satstack.plans import snapshots as S
from satstack.sources.storage import append_batch, write_snapshot
from satstack.sources.tables import Tables
from satstack.streaming.ingest import REWARD_SCHEMA, read_batches


def run_id_of(transfer_pages: DataFrame) -> int:
    """A run's id: the latest landed fetch time in epoch seconds.

    The same landed data gives the same id, so a retried run overwrites its
    own reward batch instead of appending it twice.
    """
    row = transfer_pages.agg(F.max(F.unix_seconds("fetched_at")).alias("t")).first()
    return int(row["t"] or 0)


def scheduled_build(spark: SparkSession, data_dir: str, out_dir: str, as_of, run_id: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    run_id = run_id_of(t.transfer_pages) if run_id is None else run_id
    rewards_path = f"{out_dir}/rewards"
    stored = read_batches(spark, rewards_path, REWARD_SCHEMA, exclude_batch=run_id)
    new = RW.ingest_rewards(t.transfer_pages, t.export_rows, t.candles_1m, stored=stored)
    append_batch(new, rewards_path, run_id)
    rewards = read_batches(spark, rewards_path, REWARD_SCHEMA)

    ledger_path = f"{out_dir}/ledger"
    write_snapshot(L.build_ledger(t.export_rows, rewards, t.candles_15m), ledger_path)
    ledger = spark.read.parquet(ledger_path)

    closes = PR.daily_closes(PR.ingest_daily_prices(t.price_pages))
    snap_path, src_path = f"{out_dir}/daily_snapshots", f"{out_dir}/source_summary"
    write_snapshot(S.daily_snapshots(ledger, closes, as_of), snap_path)
    write_snapshot(M.source_summary(ledger), src_path)

    tables = [("rewards", rewards_path), ("ledger", ledger_path), ("daily_snapshots", snap_path), ("source_summary", src_path)]
    counts = [
        (read_batches(spark, path, REWARD_SCHEMA) if name == "rewards" else spark.read.parquet(path))
        .select(F.lit(name).alias("table"), F.lit(path).alias("path")).groupBy("table", "path").count()
        for name, path in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumnRenamed("count", "rows")
