"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime
import math

import duckdb
import pytest

from churnscope.plans import jobs, oracle

TABLES = ["accounts", "account_history", "account_feed", "segment_plans", "region_plans"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(request):
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_job_matches_reference_sql(spark, data_root, duck, folder, name):
    tables_dir = f"{data_root}/{folder}"
    if folder not in duck:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        duck[folder] = con
    sdf = getattr(jobs, name + "_job")(spark, tables_dir)
    spark_rows = sdf.collect()
    res = duck[folder].execute(oracle.reference_sql()[name])
    assert sdf.columns == [c[0] for c in res.description]
    a, b = _sorted(spark_rows), _sorted(res.fetchall())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
