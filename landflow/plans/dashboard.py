"""The dashboard tabs and the static charts, as DataFrames ready to draw."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.config import Params
from landflow.operators import analyses as A
from landflow.operators import results as R
from landflow.plans import jobs
from landflow.schemas import PCT


def _selection(w, selected: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    """The comparison municipalities to show, and their sorted labels.

    ``selected`` names some of them; by default all are shown (at most k + 1). A label is
    the name, followed by the geocode where several of them share it. A selected name
    that none of them has stays a label, without data.
    """
    members = w.dim_municipality.where("is_comparison_group")
    if selected is not None:
        members = R.slice_result(members, "municipality", selected)
    found = [(r.geocode, r.municipality) for r in members.select("geocode", "municipality").collect()]
    uses = Counter(name for _, name in found)
    shown = [(code, name if uses[name] == 1 else f"{name} ({code})", True) for code, name in found]
    labels = {label for _, label, _ in shown} | {name for name in selected or () if name not in uses}
    schema = "geocode int, municipality string, is_comparison_group boolean"
    return w.dim_municipality.sparkSession.createDataFrame(shown, schema), sorted(labels)


def dashboard_growth_tab(spark: SparkSession, input_dir: str, selected: Sequence[str] | None = None,
                         warehouse=None, params: Params | None = None) -> DataFrame:
    """Per year: the anchor's target-class area and each selected municipality's growth.

    Columns ``year, anchor_area_ha`` then one growth column per municipality, in
    name order; a year missing for a municipality is null.
    """
    p = jobs._params(params)
    w = jobs._warehouse(spark, input_dir, p, warehouse)
    members, labels = _selection(w, selected)
    series = A.class_series(w.fact_coverage, w.dim_class, p.anchor, p.target_en).select(
        "year", F.col("area_ha").alias("anchor_area_ha")
    )
    if not labels:
        return series.orderBy("year")
    growth = A.growth_from_baseline(w.fact_coverage, w.dim_class, members, p.target_en)
    wide = R.pivot_strict(growth, "year", "municipality", "growth_pct", labels)
    return series.join(wide, "year", "full").orderBy("year")


def dashboard_city_comparison(spark: SparkSession, input_dir: str, selected: Sequence[str] | None = None,
                              warehouse=None, params: Params | None = None) -> DataFrame:
    """Per period: the origin's share of target inflow for each selected municipality.

    All-null periods and municipalities are dropped.
    """
    p = jobs._params(params)
    w = jobs._warehouse(spark, input_dir, p, warehouse)
    members, labels = _selection(w, selected)
    shares = A.origin_share_by_entity(w.fact_transition, w.dim_class, members, p.target_pt, p.origin_pt)
    return R.pivot_mean(shares, "period", "municipality", "pastagem_pct", labels)


def dashboard_composition_tab(spark: SparkSession, input_dir: str, warehouse=None, params: Params | None = None) -> DataFrame:
    """Per year: the anchor's stock of each farming class, one column per class.

    The tab's flows between these classes in one period are ``slice_by_period`` of
    ``flows_within_subset``.
    """
    p = jobs._params(params)
    stocks = jobs.composition_over_time(spark, input_dir, warehouse=warehouse, params=p)
    return R.pivot_strict(stocks, "year", "class_name", "area_ha", p.farming_pt)


def export_chart_series(spark: SparkSession, input_dir: str, warehouse=None, params: Params | None = None) -> DataFrame:
    """The points of the two static charts in drawing order: ``chart, series, x, y``.

    ``growth``: one line per comparison municipality, x the year. ``origin_share``:
    the anchor's origin share per period, one unnamed series.
    """
    p = jobs._params(params)
    w = jobs._warehouse(spark, input_dir, p, warehouse)
    growth = A.growth_from_baseline(w.fact_coverage, w.dim_class, w.dim_municipality, p.target_en).select(
        F.lit("growth").alias("chart"),
        F.col("municipality").alias("series"),
        F.col("year").cast("string").alias("x"),
        F.col("growth_pct").cast(PCT).alias("y"),
    )
    inflows = A.inflows_by_origin(w.fact_transition, w.dim_class, p.anchor, p.target_pt)
    share = A.origin_share_by_period(inflows, p.origin_pt).select(
        F.lit("origin_share").alias("chart"),
        F.lit(None).cast("string").alias("series"),
        F.col("period").alias("x"),
        F.col("pastagem_pct").cast(PCT).alias("y"),
    )
    return growth.unionByName(share).orderBy("chart", F.col("series").asc_nulls_first(), "x")
