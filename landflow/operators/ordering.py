"""Global order statistics (positions, ranks) without a single-task window.

``row_number() OVER (ORDER BY ...)`` and ``rank() OVER (ORDER BY ...)`` without a
partition run in one task. Here the rows are cut into contiguous ranges of the order
(sampled boundaries, like a range partitioner, but as a deterministic expression),
each range is ranked in its own task, and the per-range totals, one row per range,
are turned into offsets. The number of ranges follows the row count, so the work
per task stays bounded at any scale.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.sources.shared import materialize

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 512
SAMPLES_PER_RANGE = 20


def _key_of(row, cols, desc):
    """Sort key of a sampled row in the requested order (descending by negation)."""
    key = []
    for c, d in zip(cols, desc):
        v = row[c]
        if d:
            v = -v if isinstance(v, (int, float, Decimal)) else _Reverse(v)
        key.append(v)
    return tuple(key)


@functools.total_ordering
class _Reverse:
    def __init__(self, v):
        self.v = v

    def __eq__(self, other):
        return self.v == other.v

    def __lt__(self, other):
        return self.v > other.v


def _at_or_after(cols, desc, bound) -> Column:
    """Row is at or after the boundary tuple in the lexicographic order."""
    expr = None
    for c, d, b in reversed(list(zip(cols, desc, bound))):
        lit = F.lit(b)
        after = (F.col(c) < lit) if d else (F.col(c) > lit)
        equal = F.col(c) == lit
        expr = (after | equal) if expr is None else (after | (equal & expr))
    return expr


def _range_index(cols, desc, bounds, lo, hi) -> Column:
    """Balanced comparison tree: number of boundaries at or before the row."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(
        _at_or_after(cols, desc, bounds[mid - 1]), _range_index(cols, desc, bounds, mid, hi)
    ).otherwise(_range_index(cols, desc, bounds, lo, mid - 1))


def exclusive_prefix(
    df: DataFrame,
    order: Sequence[str],
    descending: Sequence[bool] | None = None,
    weight: str | None = None,
    out: str = "before",
    rows_per_range: int | None = None,
    count: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 when None) over all rows strictly before each row.

    The order columns must be non-null and unique together (a total order). With
    weight 1 the result is the 0-based row position; with counts of distinct values
    it is the number of underlying rows ordered strictly ahead, i.e. ``rank() - 1``.
    ``count`` may pass the row count when the caller already knows it;
    ``rows_per_range`` defaults to the module setting :data:`ROWS_PER_RANGE`.
    """
    rows_per_range = rows_per_range or ROWS_PER_RANGE
    cols = list(order)
    desc = list(descending or [False] * len(cols))
    w_col = F.col(weight).cast(T.LongType()) if weight else F.lit(1).cast(T.LongType())
    base = df.withColumn("_w", w_col)
    n = base.count() if count is None else count
    ranges = max(1, min(MAX_RANGES, math.ceil(n / rows_per_range)))
    sort_cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(cols, desc)]
    w = Window.partitionBy("_range").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("_w").over(w), F.lit(0))
    if ranges == 1:
        # Small input: one range, whose offset is 0.
        ranged = base.withColumn("_range", F.lit(0))
        return ranged.withColumn(out, local.cast(T.LongType())).drop("_w", "_range")
    else:
        # Sampled, totalled and ranked below: computed once.
        base = materialize(base)
        fraction = min(1.0, SAMPLES_PER_RANGE * ranges / n)
        sample = base.select(*cols).sample(False, fraction, seed=7).collect()
        sample.sort(key=lambda r: _key_of(r, cols, desc))
        step = len(sample) / ranges
        bounds = []
        for i in range(1, ranges):
            r = sample[min(len(sample) - 1, int(i * step))]
            b = tuple(r[c] for c in cols)
            if not bounds or b != bounds[-1]:
                bounds.append(b)
        ranges = len(bounds) + 1
        range_col = _range_index(cols, desc, bounds, 0, len(bounds))

    ranged = base.withColumn("_range", range_col)
    totals = {r["_range"]: r["total"] for r in ranged.groupBy("_range").agg(F.sum("_w").alias("total")).collect()}
    offsets, acc = [], 0
    for i in range(ranges):
        offsets.append(acc)
        acc += totals.get(i, 0) or 0
    offset_col = F.element_at(F.array(*[F.lit(o).cast(T.LongType()) for o in offsets]), F.col("_range") + 1)
    return ranged.withColumn(out, (offset_col + local).cast(T.LongType())).drop("_w", "_range")


def global_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True,
                rows_per_range: int | None = None) -> DataFrame:
    """``rank() OVER (ORDER BY value DESC)`` computed over distinct values.

    Equal values share a rank and leave a gap. The values are first reduced to
    ``(value, count)`` with a map-side combine, so a value held by a large share of
    the rows costs one row, then ranked with :func:`exclusive_prefix` and joined back.
    The input is checkpointed first, since it is read for the ranks and for the join.
    """
    df = materialize(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).where(F.col(value).isNotNull())
    ranked = exclusive_prefix(counts, [value], [descending], weight="_n", out="_before",
                              rows_per_range=rows_per_range)
    ranks = ranked.select(value, (F.col("_before") + 1).cast(T.LongType()).alias(out))
    return df.join(ranks, value, "left")


def global_position(df: DataFrame, order: Sequence[str], out: str = "pos") -> DataFrame:
    """0-based position in a unique total order, distributed."""
    return exclusive_prefix(df, order, out=out)
