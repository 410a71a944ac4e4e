"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, duck_cols, rel=1e-9):
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got = canonical([tuple(r) for r in spark_df.collect()])
    want = canonical(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b, name in zip(g, w, duck_cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (name, g, w)
            else:
                assert a == b, (name, g, w)
