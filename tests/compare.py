"""Helpers to compare Spark results with DuckDB results as bags of rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "engine_project", "engine_label", "engine_task", "engine_data", "engine_image",
    "engine_segment", "engine_job", "engine_labeledshape", "engine_labeledtrack",
    "engine_trackedshape", "engine_jobchange",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_bag(df):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_connection(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


def duck_bag(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())
