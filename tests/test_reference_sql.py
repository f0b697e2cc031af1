"""Every query with reference SQL returns the same rows as that SQL, on the small and the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from commutegrid import jobs
from commutegrid.plans import reference_sql
from commutegrid.sources.tables import INPUT_TABLES

from .helpers import as_multiset

QUERIES = sorted(reference_sql.all_queries())


def _duckdb(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"{folder} tables are absent")
    expected = _duckdb(path).sql(reference_sql.all_queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, str(path)).collect()
    assert as_multiset(got) == as_multiset(expected)
