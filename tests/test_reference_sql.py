"""Each query with reference SQL returns the same multiset of rows as the SQL,
run by DuckDB over the same raw tables."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from pinpulse.plans import audits, cleaning, detectors, quality, reference_sql, reference_sql_names, reports

QUERIES = {
    name: getattr(module, name)
    for module in (cleaning, detectors, reports, audits, quality)
    for name in reference_sql_names()
    if hasattr(module, name)
}
TABLES = ("enrolment_rows", "demographic_rows", "biometric_rows", "chunk_files")


def value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return float(f"{float(v):.9g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date().isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(value(x) for x in v)
    return str(v)


def rows(df: pd.DataFrame):
    return sorted((tuple(value(v) for v in r) for r in df.astype(object).values.tolist()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_every_reference_has_a_query():
    assert set(QUERIES) == set(reference_sql_names())


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, tables, name):
    folder, con = tables
    got = QUERIES[name](spark, folder).toPandas()
    want = con.execute(reference_sql(name)).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    if a != b:
        # Tolerate last-digit differences in doubles only.
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert u == pytest.approx(v, rel=1e-8, abs=1e-12)
                else:
                    assert u == v
