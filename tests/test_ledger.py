"""Export normalisers on small made-up rows, including unreadable ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from satstack.plans import ledger as L
from satstack.functions.time import round_quarter_hour

COLS = ["upload_id", "portfolio_id", "source", "file_name", "row_no", "tx_time", "raw_type", "amount_btc",
        "amount_usd", "rate", "fee", "fee_currency", "notes", "ref_id"]

# Made-up export rows in each layout; the "bad" ones must be quarantined.
ROWS = [
    (1, 7, "Strike", "s.csv", 1, "Jan 05 2024 14:03:22", "  PURCHASE ", "0.001", "$1,234.56", "$45,000.00", "$1.50", "USD", None, "s1"),
    (1, 7, "Strike", "s.csv", 2, "Jan 05 2024 14:03:22", "Interest", "0.001", "$1", None, None, None, None, "s2"),
    (1, 7, "Strike", "s.csv", 3, "", "Sell", "0.001", "$1", None, None, None, None, "s3"),
    (1, 7, "Strike", "s.csv", 4, "Jan 05 2024 14:03:22", "Withdrawal", "N/A", "$1", None, None, None, None, "s4"),
    (2, 7, "Coinbase", "c.csv", 1, "2024-01-05T14:03:22Z", "Sell", "-0.5", "-20000.5", "40001", "2", "BTC", "x", "c1"),
    (3, 7, "CashApp", "a.csv", 1, "2024-01-05 14:03:22 UTC", "bitcoin sale", "0.25", "$10,000.00", "", "$0.10", "USD", None, "a1"),
    (4, 7, "Sparrow", "p.csv", 1, "2024-01-05 14:03", "Received", "0.1", "", "", None, None, None, "p1"),
    (5, 7, "Exodus", "e.csv", 1, "2024-01-05T14:03:22.000Z", "withdrawal", "0.2 BTC", "900", "45000", "1", "USD", None, "e1"),
    (6, 7, "Gemini", "g.csv", 1, "2024-01-05T14:03:22", " reward ", "0.00001", "0.5", "50000", None, None, None, "g1"),
    (7, 7, "IBIT", "i.csv", 1, "01/05/2024", "Buy", "--", "$1", None, None, None, None, "i1"),
    (7, 7, "IBIT", "i.csv", 2, "01/05/2024", "Buy", "0.3", "$13,500", "$45,000", None, None, None, "i2"),
    (8, 7, "Kraken", "k.csv", 1, "2024-01-05", "Buy", "0.3", "1", None, None, None, None, "k1"),
]


@pytest.fixture(scope="module")
def exports(spark):
    schema = ", ".join(f"{c} {'bigint' if c in ('upload_id', 'portfolio_id') else 'int' if c == 'row_no' else 'string'}" for c in COLS)
    return spark.createDataFrame(ROWS, schema)


def test_accepted_rows(exports):
    got = {r["id"]: r for r in L.normalize_exports(exports).filter(F.col("reason").isNull()).collect()}
    assert set(got) == {"s1", "c1", "a1", "p1", "e1", "g1", "i2"}
    s1 = got["s1"]
    assert (s1["type"], s1["amount_btc"], s1["amount_usd"], s1["exchange_rate"], s1["fee_usd"]) == ("Buy", 0.001, 1234.56, 45000.0, 1.5)
    assert s1["timestamp"] == dt.datetime(2024, 1, 5, 14, 3, 22)
    c1 = got["c1"]
    assert (c1["type"], c1["amount_btc"], c1["amount_usd"], c1["fee_usd"]) == ("Sell", 0.5, 20000.5, None)
    assert got["a1"]["type"] == "Sell" and got["a1"]["exchange_rate"] is None and got["a1"]["fee_usd"] == 0.1
    assert got["p1"]["type"] == "Receive" and got["p1"]["amount_usd"] is None
    assert got["p1"]["timestamp"] == dt.datetime(2024, 1, 5, 14, 3, 0)
    assert got["e1"]["type"] == "Send" and got["e1"]["amount_btc"] == 0.2
    assert got["g1"]["type"] == "Buy"
    assert got["i2"]["timestamp"] == dt.datetime(2024, 1, 5) and got["i2"]["amount_usd"] == 13500.0


def test_quarantine_reasons(exports):
    got = {(r["upload_id"], r["row_no"]): (r["reason"], r["rows_in_reason"]) for r in L.quarantine(exports).collect()}
    assert got == {
        (1, 2): ("unknown_type", 1), (1, 3): ("bad_time", 1), (1, 4): ("bad_amount", 1),
        (7, 1): ("bad_amount", 1), (8, 1): ("unknown_source", 1),
    }


def test_rounding_to_quarter_hours(spark):
    rows = [("2024-01-01 10:07:29.999999",), ("2024-01-01 10:07:30",), ("2024-01-01 23:53:00",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(F.to_timestamp("t").alias("t"))
    got = [r[0] for r in df.select(round_quarter_hour(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 2, 0, 0), None]


def test_reading_export_csv_files(spark, tmp_path):
    # Made-up CashApp export file with a header row.
    f = tmp_path / "cashapp_2024_01.csv"
    f.write_text(
        "tx_time,raw_type,amount_btc,amount_usd,rate,fee,fee_currency,notes,ref_id\n"
        "2024-01-05 14:03:22 UTC,Bitcoin Buy,0.00744826,\"$203.54\",\"$27,315.44\",$0.85,USD,,a1\n"
        "2024-01-06 09:00:00 UTC,Bitcoin Buy,--,$1.00,,,,,a2\n"
    )
    rows = L.read_export_csv(spark, [str(f)], "CashApp", portfolio_id=9, upload_id=3)
    assert [(r["row_no"], r["ref_id"]) for r in rows.orderBy("row_no").collect()] == [(1, "a1"), (2, "a2")]
    norm = {r["row_no"]: r for r in L.normalize_exports(rows).collect()}
    assert norm[1]["reason"] is None and norm[1]["amount_usd"] == 203.54 and norm[1]["exchange_rate"] == 27315.44
    assert norm[2]["reason"] == "bad_amount"


def test_each_csv_file_is_an_upload(spark, tmp_path):
    # Made-up exports that share a file name in two folders.
    header = "tx_time,raw_type,amount_btc,amount_usd,rate,fee,fee_currency,notes,ref_id\n"
    paths = []
    for name, ids in (("may", "ab"), ("june", "cde")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(header + "".join(f",Sent,1,,,,,,{i}\n" for i in ids))
        paths.append(f"{tmp_path}/{name}/export.csv")
    rows = L.read_export_csv(spark, paths, "Sparrow", portfolio_id=9, upload_id=3).collect()
    assert {(r.upload_id, r.row_no): (r.file_name, r.ref_id) for r in rows} == {
        (3, 1): ("export.csv", "a"), (3, 2): ("export.csv", "b"), (4, 1): ("export.csv", "c"), (4, 2): ("export.csv", "d"), (4, 3): ("export.csv", "e"),
    }
