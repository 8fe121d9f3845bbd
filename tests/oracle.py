"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

import math
import os

import duckdb

TABLES = ("readings", "sensor_messages", "sensor_logs", "track_states", "filter_profiles")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def same(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, folder, sql, key, rel=1e-9):
    cols, want = duck_rows(folder, sql)
    got = [_norm(r.asDict()) for r in df.collect()]
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    def index(rows):
        return {tuple(r[k] for k in key): r for r in rows}

    gi, wi = index(got), index(want)
    assert len(gi) == len(got) and len(wi) == len(want), "key is not unique"
    assert gi.keys() == wi.keys(), (len(gi.keys() - wi.keys()), len(wi.keys() - gi.keys()))
    bad = [k for k in gi if not all(same(gi[k][c], _norm(wi[k][c]), rel) for c in cols)]
    assert not bad, [(gi[k], wi[k]) for k in bad[:3]]
