"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from satstack import jobs
from satstack.reference_sql import reference_sql
from tests.compare import duckdb_views, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    expected = duckdb_views(data_dir).execute(SQL[name]).df()
    ok, msg = same_rows(getattr(jobs, name)(spark, data_dir), expected)
    assert ok, msg
