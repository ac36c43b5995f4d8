"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "ledger_txns", "export_rows", "transfer_pages", "candles_1m", "price_pages", "candles_15m",
    "fin_accounts", "bank_txns", "invest_txns", "asset_prices", "cpi_monthly", "edit_log", "manual_entries",
]


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_key)


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"columns missing in expected: {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i} col {c}: {u} != {v}\n{x}\n{y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {c}: {u} != {v}\n{x}\n{y}"
            elif u != v:
                return False, f"row {i} col {c}: {u!r} != {v!r}\n{x}\n{y}"
    return True, "ok"
