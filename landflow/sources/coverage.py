"""The wide coverage sheet to ``staging_coverage``: unpivot, scope filter, collapse."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.config import year_columns
from landflow.schemas import AREA, CLASS_LEVELS, STAGING_COVERAGE, conform

# Identity of a staged coverage row besides its year.
COVERAGE_IDS = ["geocode", "municipality", "state", *CLASS_LEVELS]

# Cells are summed as whole micro-hectares in 64-bit integers: exact, and far from
# overflow (the Earth's land area is about 1.5e16 micro-hectares, the limit 9.2e18).
MICRO = 10**6


def _micro(c):
    """A cell taken as decimal(20,6), rounded half up, as an exact count of micro-hectares."""
    return (F.col(c).cast(AREA) * F.lit(MICRO)).cast(T.LongType())


def _from_micro(c):
    """A count of micro-hectares back to hectares as decimal(20,6)."""
    return (c.cast(T.DecimalType(26, 0)) * F.lit(Decimal("0.000001"))).cast(AREA)


def unpivot_years(sheet: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """One row per sheet row and year column, blank cells kept as null.

    ``y1985`` becomes year 1985. Nothing is summed, so repeated rows stay repeated.
    """
    years = list(years or year_columns())
    ids = ["row_id", "geocode", "municipality", "state", "biome", *CLASS_LEVELS]
    long = sheet.select(*ids, *years).unpivot(ids, years, "year_col", "area_ha")
    return long.select(
        *ids,
        F.substring("year_col", 2, 8).cast(T.IntegerType()).alias("year"),
        F.col("area_ha").cast(T.DoubleType()).alias("area_ha"),
    )


def filter_scope(sheet: DataFrame, state: str, municipalities: DataFrame | Sequence[str]) -> DataFrame:
    """Rows of one state whose municipality equals a listed name, by exact text.

    ``municipalities`` is either a short Python list or a one-column DataFrame of
    names; a DataFrame is applied as a semi join so the list can be arbitrarily long.
    """
    rows = sheet.where(F.col("state") == F.lit(state))
    if isinstance(municipalities, DataFrame):
        names = municipalities.select(F.col(municipalities.columns[0]).alias("municipality")).distinct()
        return rows.join(names, "municipality", "left_semi")
    return rows.where(F.col("municipality").isin(list(municipalities)))


def collapse_coverage(sheet: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """Sum the wide rows that share a municipality and class path, then unpivot.

    Each cell is first taken as ``decimal(20,6)``; the sum skips blanks and is 0 when
    every cell of a group is blank. Null levels group together and an empty string is
    its own value. Summing the wide rows before the unpivot shuffles one row per
    group instead of one per group and year, and the sums run on 64-bit integers
    (see :data:`MICRO`) rather than on wide decimals.
    """
    years = list(years or year_columns())
    sums = sheet.groupBy(
        F.col("geocode").cast(T.IntegerType()).alias("geocode"),
        *[F.col(c) for c in COVERAGE_IDS[1:]],
    ).agg(*[F.sum(_micro(y)).alias(y) for y in years])
    long = sums.unpivot(COVERAGE_IDS, years, "year_col", "area_sum")
    staged = long.select(
        *COVERAGE_IDS,
        F.substring("year_col", 2, 8).cast(T.IntegerType()).alias("year"),
        _from_micro(F.coalesce(F.col("area_sum"), F.lit(0))).alias("area_ha"),
    )
    return conform(staged, STAGING_COVERAGE)


def stage_coverage(
    sheet: DataFrame,
    scope_state: str | None = None,
    scope_names: DataFrame | Sequence[str] | None = None,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """``staging_coverage``: optional exact scope filter, then the collapse."""
    if scope_state is not None or scope_names is not None:
        if scope_state is None or scope_names is None:
            raise ValueError("a coverage scope needs both a state and municipality names")
        sheet = filter_scope(sheet, scope_state, scope_names)
    return collapse_coverage(sheet, years)
