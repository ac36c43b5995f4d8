"""Card-reward ingestion against a literal page-by-page replay."""

import bisect
import json
import re

import duckdb
import pandas as pd
import pytest

from satstack import jobs
from tests.conftest import data_root


def replay(data_dir):
    con = duckdb.connect()
    pages = con.execute(f"SELECT * FROM read_parquet('{data_dir}/transfer_pages.parquet') ORDER BY fetched_at, request_id").df()
    ex = con.execute(f"SELECT portfolio_id, tx_time FROM read_parquet('{data_dir}/export_rows.parquet') WHERE source = 'Gemini'").df()
    minutes = con.execute(
        f"SELECT DISTINCT timestamp, close FROM read_parquet('{data_dir}/candles_1m.parquet') WHERE pair = 'XXBTZUSD' ORDER BY 1"
    ).fetchall()
    static = {}
    for pid, text in ex.itertuples(index=False):
        if text and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text.strip()):
            ms = int(pd.Timestamp(text.strip(), tz="UTC").value // 10**6)
            static[pid] = max(static.get(pid, 0), ms)
    stored, high = {}, {}
    for r in pages.itertuples():
        if r.status_code != 200:
            continue
        try:
            items = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        pid = r.portfolio_id
        threshold = max(static.get(pid, 0), high.get(pid, 0))
        seen, new = set(), []
        for o in items:
            if not isinstance(o, dict) or o.get("type") != "Reward":
                continue
            ts = int(o["timestampms"]) if o.get("timestampms") is not None else 0
            eid = str(o["eid"]) if o.get("eid") is not None else ""
            if eid in seen:
                continue
            seen.add(eid)
            if ts >= threshold and (pid, eid) not in stored:
                new.append((eid, ts, r.request_id))
        for eid, ts, rq in new:
            stored[(pid, eid)] = (ts, rq)
            high[pid] = max(high.get(pid, 0), ts)
    times = [m[0] for m in minutes]
    out = []
    for (pid, eid), (ts, rq) in stored.items():
        i = bisect.bisect_left(times, ts // 1000)
        out.append((pid, eid, ts, rq, minutes[i][1] if i < len(times) else None))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_rewards_equals_replay(spark, folder):
    d = f"{data_root()}/{folder}"
    got = jobs.ingest_rewards(spark, d).select("portfolio_id", "eid", "timestampms", "request_id", "exchange_rate").collect()
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1]))
    assert got == replay(d)


def test_several_conflicting_eids_in_one_account(spark, tmp_path):
    """Made-up transfer pages where eids repeat with different times."""
    import datetime as dt
    import json as js

    def page(rid, pid, minute, items, status=200):
        return (rid, pid, dt.datetime(2024, 1, 2, 0, minute), status, js.dumps(items) if status == 200 else "Too Many Requests")

    base = 1704067200000  # 2024-01-01T00:00:00Z
    def r(eid, ts, kind="Reward"):
        item = {"type": kind, "eid": eid, "timestampms": ts, "amount": "0.0001"}
        return {k: v for k, v in item.items() if v is not None}
    pages = [
        page(1, 1, 0, [r(None, base + 100_000), r("A", base + 50_000), r("B", base)]),
        page(2, 1, 1, [r("A", base + 400_000), r(None, base + 500_000), r("C", base + 350_000)]),
        page(3, 1, 2, [r("B", base + 600_000), r("x", base + 10, "Deposit"), r("7", base + 700_000), r(7, base + 700_000)]),
        page(4, 1, 3, [], status=429),
        page(5, 1, 4, [r("A", base + 650_000), r(None, base + 900_000), r("B", base + 800_000)]),
        page(6, 2, 5, [r(None, None), r("D", base - 5), r(None, base + 1)]),
    ]
    spark.createDataFrame(pages, "request_id bigint, portfolio_id bigint, fetched_at timestamp, status_code int, body string") \
        .write.parquet(str(tmp_path / "transfer_pages.parquet"))
    ex = [(1, 1, "Gemini", "g.csv", 1, "2024-01-01T00:00:00", "Reward", "0.1", None, None, None, None, None, "r1")]
    spark.createDataFrame(ex, "upload_id bigint, portfolio_id bigint, source string, file_name string, row_no int, tx_time string, "
                              "raw_type string, amount_btc string, amount_usd string, rate string, fee string, fee_currency string, "
                              "notes string, ref_id string").write.parquet(str(tmp_path / "export_rows.parquet"))
    minutes = [("XXBTZUSD", base // 1000 + 60 * i, 1.0, 1.0, 1.0, 40000.0 + i, 1.0, 1.0, 1) for i in range(0, 20, 3)]
    spark.createDataFrame(minutes, "pair string, timestamp bigint, open double, high double, low double, close double, vwap double, "
                                   "volume double, trade_count bigint").write.parquet(str(tmp_path / "candles_1m.parquet"))
    d = str(tmp_path)
    got = jobs.ingest_rewards(spark, d).select("portfolio_id", "eid", "timestampms", "request_id", "exchange_rate").collect()
    got = sorted((tuple(x) for x in got), key=lambda x: (x[0], x[1]))
    assert got == replay(d)
    assert len(got) >= 5
