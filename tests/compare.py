"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), 6) + 0.0
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    """Spark rows equal DuckDB rows as multisets, with equal column names."""
    res = con.sql(sql)
    duck_cols = list(res.columns)
    duck_rows = res.fetchall()
    if columns is None:
        columns = duck_cols
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = rows_of(spark_df.select(*columns).collect())
    want = rows_of(duck_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())}; only in Spark: {extra}; only in SQL: {missing}"
        )
