"""Run a query and its reference SQL (DuckDB over the same Parquet tables) and compare."""

import math

import duckdb

TABLES = ("pitch_log", "fetch_log", "person_register")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        only_got = sorted(set(got) - set(expected), key=_key)[:3]
        only_exp = sorted(set(expected) - set(got), key=_key)[:3]
        raise AssertionError(f"query only: {only_got}; reference only: {only_exp}")
