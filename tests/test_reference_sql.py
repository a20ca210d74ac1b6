"""Every job with reference SQL returns what DuckDB computes over the same tables.

The SQL states each result independently (window dedup, plain joins, no
blocking or bucketing), so agreement checks the Spark plans' logic. Runs on
the smallest stored scale and on the copy with NULLs, repeats and dangling
keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from crowdsift.operators import sql as reference_sql
from crowdsift.plans import jobs
from crowdsift.sources.pages import PAGE_TABLES
from crowdsift.sources.tables import SCHEMAS

from comparison import rows_close

NAMES = [n for n in reference_sql.names() if hasattr(jobs, n)]


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in list(SCHEMAS) + list(PAGE_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck_for(base)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    got = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    want = [tuple(r) for r in con.execute(reference_sql.load(name)).fetchall()]
    assert rows_close(got, want), f"{name}: {len(got)} rows vs {len(want)} expected"
