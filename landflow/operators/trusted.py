"""Stocks and flows fit for analysis: faulty exports set aside, repeated rows counted once, gaps filled."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.config import year_columns
from landflow.schemas import AREA_SUM, CLASS_LEVELS
from landflow.sources.coverage import _micro


def _hectares(micro):
    return (micro.cast(T.DecimalType(30, 0)) * F.lit(Decimal("0.000001"))).cast(AREA_SUM)


def mapped_area(sheet: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """``geocode, year, mapped_ha``: all classes' area of every municipality. One row per municipality is shuffled."""
    years = list(years or year_columns())
    sums = sheet.groupBy(F.col("geocode").cast("int").alias("geocode")).agg(*[F.coalesce(F.sum(_micro(y)), F.lit(0)).alias(y) for y in years])
    return sums.unpivot("geocode", years, "year", "micro").select(
        "geocode", F.substring("year", 2, 8).cast("int").alias("year"), _hectares(F.col("micro")).alias("mapped_ha"))


def judge_exports(flows: DataFrame, files: DataFrame, mapped: DataFrame, tolerance: float) -> DataFrame:
    """Every export file with its ``verdict``: used, superseded or wrong_territory.

    ``flows`` has ``file_path`` and ``area_ha``, ``files`` also ``geocode``, ``period`` (the file's
    name) and ``modified_at``. A later download, named like ``1995-2005 (1)``, belongs to the
    period before the brackets. A file fits if its flows add up to the municipality's
    ``mapped`` area at the start of the period, give or take the tolerance. Of several that
    fit, the last one modified is used; on a tie the one with the greatest path.
    """
    totals = flows.groupBy("file_path").agg(F.sum("area_ha").cast(AREA_SUM).alias("flow_ha"))
    period = F.regexp_replace("period", r" \([0-9]+\)$", "")
    judged = (files.withColumn("period", period).withColumn("year", F.substring("period", 1, 4).try_cast("int"))
              .join(totals, "file_path", "left").join(mapped, ["geocode", "year"], "left"))
    total = F.coalesce("flow_ha", F.lit(0).cast(AREA_SUM))
    off = F.abs(total - F.col("mapped_ha"))
    fits = F.coalesce(off <= F.lit(Decimal(str(tolerance))) * F.col("mapped_ha"), F.lit(False))
    judged = judged.withColumn("fits", fits)
    latest = judged.where("fits").groupBy("geocode", "period").agg(F.max(F.struct("modified_at", "file_path"))["file_path"].alias("latest"))
    verdict = (F.when(~F.col("fits"), "wrong_territory").when(F.col("file_path") == F.col("latest"), "used").otherwise("superseded"))
    return judged.join(latest, ["geocode", "period"], "left").select(
        "file_path", "geocode", "municipality", "period", "modified_at", "flow_ha", "mapped_ha", verdict.alias("verdict"))


def trusted_stocks(sheet: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """``geocode, class_name, year, area_ha, filled_ha, complete`` from the wide coverage sheet.

    Rows that repeat but for their ``row_id`` count once. A blank year between two filled ones
    gets the value on the straight line between them; ``filled_ha`` is the part of the
    sum found so. ``complete`` is false where a row stays blank. Rows are summed wide, so the
    shuffles carry one row per class, not one per year.
    """
    years = list(years or year_columns())
    number = F.array(*[F.lit(int(y[1:])) for y in years])
    rows = sheet.dropDuplicates([c for c in sheet.columns if c != "row_id"])
    names = [F.when(F.col(c) != "", F.col(c)) for c in reversed(CLASS_LEVELS[1:])]
    cell = lambda y: F.when(~F.isnan(F.col(y).cast("double")), _micro(y))
    rows = rows.select("geocode", F.coalesce(*names, F.col(CLASS_LEVELS[0])).alias("class_name"), F.array(*[cell(y) for y in years]).alias("given"))

    def filled(value, i):
        places = F.sequence(F.lit(0), F.lit(len(years) - 1))
        known = F.filter(places, lambda k: F.get("given", k).isNotNull())
        before, after = F.array_max(F.filter(known, lambda k: k < i)), F.array_min(F.filter(known, lambda k: k > i))
        low, high = F.get("given", before).cast("decimal(20, 0)"), F.get("given", after).cast("decimal(20, 0)")
        span, part = F.get(number, after) - F.get(number, before), F.get(number, i) - F.get(number, before)
        # Rounded half up in whole numbers: floor((2 n + d) / 2 d).
        line = F.call_function("div", 2 * (low * span + (high - low) * part) + span, (2 * span).cast("decimal(10, 0)"))
        return F.when(value.isNotNull(), value).otherwise(line)

    gaps = F.exists("given", lambda v: v.isNull())
    rows = rows.withColumn("whole", F.when(gaps, F.transform("given", filled)).otherwise(F.col("given")))
    sums = [f(i).alias(f"{name}{i}") for i in range(len(years)) for name, f in (
        ("area", lambda i: F.sum(F.get("whole", F.lit(i)))),
        ("filled", lambda i: F.sum(F.when(F.get("given", F.lit(i)).isNull(), F.get("whole", F.lit(i))))),
        ("blank", lambda i: F.count_if(F.get("whole", F.lit(i)).isNull())))]
    wide = rows.groupBy("geocode", "class_name").agg(*sums)
    each = F.explode(F.array(*[F.struct(F.lit(int(y[1:])).alias("year"), F.col(f"area{i}").alias("area"), F.col(f"filled{i}").alias("filled"),
                                        F.col(f"blank{i}").alias("blank")) for i, y in enumerate(years)])).alias("y")
    return wide.select("geocode", "class_name", each).where("y.area is not null").select(
        "geocode", "class_name", "y.year", _hectares(F.col("y.area")).alias("area_ha"),
        _hectares(F.coalesce("y.filled", F.lit(0))).alias("filled_ha"), (F.col("y.blank") == 0).alias("complete"))
