"""Each job with reference SQL must return the same rows as DuckDB running
that SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from washrank import jobs
from washrank.jobs_sql import ORACLE_SQL

TABLES = ("poles", "washes", "inspections", "faults", "crews", "aliases", "positions")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, folder)
    columns = df.columns
    got = _rows([r.asDict() for r in df.collect()], columns)
    want = _rows(_duck(folder, ORACLE_SQL[name]), columns)
    assert len(got) == len(want)
    assert got == want
