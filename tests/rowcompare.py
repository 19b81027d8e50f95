"""Multiset comparison of Spark rows with DuckDB rows."""

import datetime
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con, sql):
    got = as_multiset(spark_df.collect())
    want = as_multiset(con.execute(sql).fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(got.values())} vs {sum(want.values())} rows; "
        f"only in Spark: {list(extra.items())[:3]}; only in SQL: {list(missing.items())[:3]}")
