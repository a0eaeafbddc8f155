"""Comparison of a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from kedai.sources.tables import SITE_TABLES


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, tables=SITE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str, check_names: bool = True) -> int:
    names, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    if check_names:
        assert df.columns == names, (df.columns, names)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(expected.values())
