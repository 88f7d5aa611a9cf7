"""Where the test tables are, and how to compare a DataFrame with what DuckDB returns."""

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str):
    got, want = spark_rows(df), duck_rows(sql, tables_dir)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
