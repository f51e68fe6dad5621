"""Rows of reference SQL run by DuckDB, and their comparison with a Spark result."""

import math
import os

import duckdb


def duck_rows(folder: str, sql: str):
    """Column names and rows of a query over all tables of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, duck_cols, duck_data, rel=1e-9):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(duck_data), (len(got), len(duck_data))

    def key(row):
        return tuple((v is None, str(_norm(v))) for v in row)

    got_s = sorted(got, key=key)
    exp_s = sorted([tuple(r) for r in duck_data], key=key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if hasattr(b, "tzinfo") and b is not None and getattr(b, "tzinfo", None) is not None:
                b = b.replace(tzinfo=None)
            if hasattr(a, "tzinfo") and a is not None and getattr(a, "tzinfo", None) is not None:
                a = a.replace(tzinfo=None)
            assert _close(a, b, rel=rel), (g, e)
