"""Column helpers: numeric text, composite keys, class labels and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.schemas import CLASS_LEVELS, PCT

# Exact numeric type used to read numeric text such as '41', '41.0' or '00017'.
_NUMERIC_TEXT = T.DecimalType(38, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when a text cell reads as a finite number ('41', '41.0', '12345.0')."""
    return _col(c).try_cast(_NUMERIC_TEXT).isNotNull()


def int_part(c) -> Column:
    """Integer part of a numeric text cell, truncating toward zero ('35.0' -> 35)."""
    return _col(c).try_cast(_NUMERIC_TEXT).cast(T.IntegerType())


def composite_key(high, low, base: int = 100000) -> Column:
    """``high * base + low`` over the integer parts of two cells: 35 and 49805 give 3549805."""
    return (int_part(high) * F.lit(base) + int_part(low)).cast(T.IntegerType())


def deepest_label(levels: list[str] | None = None) -> Column:
    """The deepest non-null hierarchy level; an empty string counts as a value."""
    levels = levels or CLASS_LEVELS
    return F.coalesce(*[F.col(c) for c in reversed(levels)])


def strip_quotes(c) -> Column:
    """Remove every leading and trailing double-quote character."""
    return F.btrim(_col(c), F.lit('"'))


def pct_1dp(num, den, scale: int = 6) -> Column:
    """``100 * num / den`` rounded half away from zero to one decimal, computed exactly.

    ``num`` and ``den`` are decimals with at most ``scale`` fractional digits. Both are
    turned into exact integers (unscaled values) and the rounding is done with integer
    floor division, so no intermediate decimal rounding can move a result across a
    rounding boundary (6.2499999% stays 6.2). Null when ``den`` is 0 or an input is null.
    """
    unit = F.lit(10**scale).cast(T.DecimalType(38, 0))
    n = (_col(num) * unit).cast(T.DecimalType(38, 0))
    d = (_col(den) * unit).cast(T.DecimalType(38, 0))
    a = F.lit(2000).cast(T.DecimalType(38, 0)) * F.abs(n) + F.abs(d)
    b = F.lit(2).cast(T.DecimalType(38, 0)) * F.abs(d)
    # Exact floor(a / b): subtract the remainder so the division has no fraction.
    q = ((a - F.pmod(a, b)) / b).cast(T.DecimalType(38, 0))
    sign = F.signum(n) * F.signum(d)
    value = (q * sign.cast(T.DecimalType(38, 0))).cast(T.DecimalType(38, 0)) / F.lit(10)
    return F.when(d == 0, F.lit(None)).otherwise(value).cast(PCT)
