"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as _dt
import decimal


def _norm(v):
    if isinstance(v, float):
        return None if v != v else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        w = [tuple(_norm(x) for x in r) for r in want]
        assert g == w
    else:
        g, w = normalised(got), normalised(want)
        for a, b in zip(g, w):
            assert a == b, f"{a} != {b}"
