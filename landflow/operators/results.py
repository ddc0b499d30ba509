"""Result shaping for selection lists, dashboards, charts and headline figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.schemas import AREA_SUM

# Largest number of pivot columns; the members are collected to name the columns.
MAX_PIVOT_MEMBERS = 10_000


def list_members(dim_municipality: DataFrame) -> DataFrame:
    """Names of the comparison-group municipalities, ascending; namesakes repeat."""
    return dim_municipality.where(F.col("is_comparison_group")).select("municipality").orderBy("municipality")


def list_periods(df: DataFrame) -> DataFrame:
    """Distinct periods of a result, ascending, verbatim."""
    return df.select("period").distinct().orderBy("period")


def slice_result(df: DataFrame, column: str, values: Sequence | DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; applied after any ranking.

    An empty selection gives no rows. A DataFrame of values is applied as a semi join.
    """
    if isinstance(values, DataFrame):
        chosen = values.select(F.col(values.columns[0]).alias(column)).distinct()
        return df.join(chosen, column, "left_semi")
    values = list(values)
    if not values:
        return df.limit(0)
    return df.where(F.col(column).isin(values))


def slice_by_period(df: DataFrame, period: str) -> DataFrame:
    """Rows of one period, matched exactly."""
    return df.where(F.col("period") == F.lit(period))


def _members(df: DataFrame, columns: str, members: Sequence | None) -> list:
    if members is not None:
        return list(members)
    found = df.select(columns).distinct().orderBy(columns).limit(MAX_PIVOT_MEMBERS + 1).collect()
    if len(found) > MAX_PIVOT_MEMBERS:
        raise ValueError(f"more than {MAX_PIVOT_MEMBERS} pivot columns in {columns!r}")
    return [r[0] for r in found]


def pivot_strict(df: DataFrame, index: str, columns: str, value: str, members: Sequence | None = None) -> DataFrame:
    """Long to wide; missing cells are null and a duplicate cell is an error."""
    names = _members(df, columns, members)
    dup = F.raise_error(F.concat(F.lit("duplicate pivot cell at "), F.col(index).cast("string")))
    checked = df.groupBy(index, columns).agg(
        F.when(F.count(F.lit(1)) > 1, dup).otherwise(F.first(value)).alias(value)
    )
    return checked.groupBy(index).pivot(columns, names).agg(F.first(value)).orderBy(index)


def pivot_mean(df: DataFrame, index: str, columns: str, value: str, members: Sequence | None = None) -> DataFrame:
    """Long to wide, averaging duplicates; all-null rows and columns are dropped.

    Rows with a null value are removed first, so a column appears only if it has
    at least one value and an index row only if one of its cells has a value.
    """
    present = df.where(F.col(value).isNotNull() & F.col(columns).isNotNull())
    names = _members(present, columns, None)
    if members is not None:
        names = [m for m in members if m in set(names)]
    return present.groupBy(index).pivot(columns, names).agg(F.avg(value)).orderBy(index)


def ordered_series(df: DataFrame, x: str, y: str, by: str | None = None) -> DataFrame:
    """Ordered ``(series, x, y)`` points for a plotting tool."""
    series = F.col(by).cast("string") if by else F.lit(None).cast("string")
    return df.select(series.alias("series"), F.col(x).alias("x"), F.col(y).alias("y")).orderBy(
        F.col("series").asc_nulls_first(), "x"
    )


def ratio_of_sums(df: DataFrame, num: str, den: str, by: Sequence[str] = (), out: str = "pastagem_pct") -> DataFrame:
    """``100 * sum(num) / sum(den)`` per group, unrounded; null on a zero denominator.

    A ratio of sums, not a mean of ratios. With no grouping the result is one row,
    null when the input is empty.
    """
    ratio = F.lit(100.0) * F.try_divide(
        F.sum(F.col(num)).cast(T.DoubleType()), F.sum(F.col(den)).cast(T.DoubleType())
    )
    agg = df.groupBy(*by).agg(
        F.when(F.sum(F.col(den)) == 0, F.lit(None)).otherwise(ratio).cast(T.DoubleType()).alias(out)
    )
    return agg


def grand_total(df: DataFrame, measure: str, out: str = "total_ha") -> DataFrame:
    """Exact total of a measure; null over no rows."""
    return df.agg(F.sum(measure).cast(AREA_SUM).alias(out))


def filter_by_dimension(result: DataFrame, dim_municipality: DataFrame, state: str, link: str = "municipality") -> DataFrame:
    """Rows of a result whose name equals a name of the dimension rows of one state.

    The link is by name, as in a one-to-many relationship from the dimension.
    """
    names = dim_municipality.where(F.col("state") == F.lit(state)).select(link).distinct()
    return result.join(names, link, "left_semi")


def rank_ignoring_selection(ranked: DataFrame, column: str, selected: Sequence | DataFrame) -> DataFrame:
    """Slice an already-ranked result: ranks stay those of the whole ranking."""
    return slice_result(ranked, column, selected)
