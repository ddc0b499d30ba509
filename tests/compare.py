"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} spark rows vs {sum(b.values())} expected rows;\n"
            f" only in spark: {only_a}\n only in expected: {only_b}"
        )
