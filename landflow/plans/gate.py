"""The quality gate: load and warehouse checks with their observed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landflow.config import Params
from landflow.functions import deepest_label
from landflow.plans.warehouse import Warehouse
from landflow.schemas import AREA_SUM


def _row(df: DataFrame, check: str, observed, passed) -> DataFrame:
    """One verdict row; a null observed value fails."""
    return df.select(
        F.lit(check).alias("check"),
        observed.cast("string").alias("observed"),
        F.coalesce(passed & observed.isNotNull(), F.lit(False)).alias("passed"),
    )


def quality_gate(w: Warehouse, p: Params, expected_geocodes: int | None = None) -> DataFrame:
    """``check, observed, passed`` for the six checks of a built warehouse.

    anchor_population      the anchor's staged population (distinct values, comma-joined)
    coverage_geocodes      distinct staged coverage geocodes, against the dimension's count
    anchor_urban_2025      the anchor's staged target-class area in the last year, inside bounds
    periods                distinct staged periods, comma-joined, against the standard set
    orphan_coverage_rows   staged coverage rows without a municipality, must be 0
    anchor_flow_2015_2025  the anchor's flow total in the checked period, inside bounds
    """
    anchor = F.col("geocode") == p.anchor

    pops = w.staging_population.where(anchor).select("population").distinct()
    pop = pops.agg(
        F.array_join(F.array_sort(F.collect_list("population")).cast("array<string>"), ",").alias("v"),
        F.count(F.lit(1)).alias("n"),
        F.min("population").alias("lo"),
        F.max("population").alias("hi"),
    )
    population = _row(
        pop,
        "anchor_population",
        F.when(F.col("n") > 0, F.col("v")),
        (F.col("lo") == p.anchor_population) & (F.col("hi") == p.anchor_population),
    )

    if expected_geocodes is None:
        expected_geocodes = w.dim_municipality.agg(F.count_distinct("geocode")).collect()[0][0]
    geocodes = _row(
        w.staging_coverage.agg(F.count_distinct("geocode").alias("v")),
        "coverage_geocodes",
        F.col("v"),
        F.col("v") == F.lit(expected_geocodes),
    )

    lo, hi = p.anchor_urban_2025_bounds
    urban = w.staging_coverage.where(
        anchor & (F.col("year") == p.last_year) & (deepest_label() == p.target_en)
    ).agg(F.sum("area_ha").cast(AREA_SUM).alias("v"))
    urban_row = _row(urban, f"anchor_urban_{p.last_year}", F.col("v"), (F.col("v") > lo) & (F.col("v") < hi))

    expected_periods = ",".join(sorted(p.periods))
    periods = w.staging_transition.select("period").distinct().agg(
        F.array_join(F.array_sort(F.collect_list("period")), ",").alias("v")
    )
    periods_row = _row(periods, "periods", F.col("v"), F.col("v") == F.lit(expected_periods))

    orphans = w.staging_coverage.join(w.dim_municipality.select("geocode"), "geocode", "left_anti").agg(
        F.count(F.lit(1)).alias("v")
    )
    orphans_row = _row(orphans, "orphan_coverage_rows", F.col("v"), F.col("v") == 0)

    flo, fhi = p.anchor_flow_bounds
    flow = w.fact_transition.where(anchor & (F.col("period") == p.anchor_flow_period)).agg(
        F.sum("area_ha").cast(AREA_SUM).alias("v")
    )
    name = "anchor_flow_" + p.anchor_flow_period.replace("-", "_")
    flow_row = _row(flow, name, F.col("v"), (F.col("v") > flo) & (F.col("v") < fhi))

    out = population
    for part in (geocodes, urban_row, periods_row, orphans_row, flow_row):
        out = out.unionByName(part)
    return out
