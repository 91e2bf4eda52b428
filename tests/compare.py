"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def canonical(value):
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Decimal):
        text = format(value.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canonical(v) for v in value) + "]"
    return str(value)


def canonical_rows(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canonical_rows(spark_rows), canonical_rows(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
            f"only in spark: {only_spark}; only in reference: {only_duck}")


def same_rows(spark_rows, duck_rows) -> bool:
    return canonical_rows(spark_rows) == canonical_rows(duck_rows)
