"""Result shaping: pivots, slices, chart points and the dashboard tabs on the hand fixture."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landflow.operators import results as R
from landflow.plans import dashboard
from landflow.plans.warehouse import Warehouse, derive_warehouse
from tests.fixture import PARAMS, raw_tables

LONG = "period string, name string, v double"


def test_strict_pivot_fills_nulls_and_refuses_duplicates(spark):
    df = spark.createDataFrame([("p1", "a", 1.0), ("p1", "b", 2.0), ("p2", "a", 3.0)], LONG)
    got = [tuple(r) for r in R.pivot_strict(df, "period", "name", "v").collect()]
    assert got == [("p1", 1.0, 2.0), ("p2", 3.0, None)]
    dup = df.unionByName(spark.createDataFrame([("p1", "a", 9.0)], LONG))
    with pytest.raises(Exception, match="duplicate pivot cell"):
        R.pivot_strict(dup, "period", "name", "v").collect()


def test_mean_pivot_averages_and_drops_empty_rows_and_columns(spark):
    rows = [("p1", "a", 1.0), ("p1", "a", 3.0), ("p2", "a", None), ("p2", "b", None), ("p3", "b", 4.0)]
    df = spark.createDataFrame(rows, LONG)
    got = R.pivot_mean(df, "period", "name", "v")
    assert got.columns == ["period", "a", "b"]
    assert [tuple(r) for r in got.collect()] == [("p1", 2.0, None), ("p3", None, 4.0)]
    only_b = R.pivot_mean(df, "period", "name", "v", members=["b", "zzz"])
    assert only_b.columns == ["period", "b"]


def test_ordered_series_and_slices(spark):
    df = spark.createDataFrame([("p2", "a", 1.0), ("p1", "b", 2.0), ("p1", "a", 3.0)], LONG)
    pts = [tuple(r) for r in R.ordered_series(df, "period", "v", by="name").collect()]
    assert pts == [("a", "p1", 3.0), ("a", "p2", 1.0), ("b", "p1", 2.0)]
    assert R.slice_by_period(df, "p1").count() == 2
    assert R.slice_result(df, "name", []).count() == 0
    assert [r.period for r in R.list_periods(df).collect()] == ["p1", "p2"]


def test_dashboard_tabs_on_the_fixture(spark):
    w = derive_warehouse(raw_tables(spark), PARAMS)
    growth = dashboard.dashboard_growth_tab(spark, "", warehouse=w, params=PARAMS)
    assert growth.columns == ["year", "anchor_area_ha", "Alfa", "Béta", "Delta", "Gama"]
    first = growth.collect()[0]
    assert (first.year, first.anchor_area_ha, first.Alfa, first.Gama) == (
        1985, Decimal("10.000000"), Decimal("0.0"), Decimal("0.0"))
    comparison = dashboard.dashboard_city_comparison(spark, "", warehouse=w, params=PARAMS)
    assert comparison.columns == ["period", "Alfa", "Béta", "Gama"]
    assert [tuple(r) for r in comparison.collect()] == [("1985-1995", 80.0, 100.0, None), ("1995-2005", 50.0, None, 100.0)]
    chart = dashboard.export_chart_series(spark, "", warehouse=w, params=PARAMS).collect()
    assert [r.chart for r in chart[-2:]] == ["origin_share", "origin_share"]
    assert [(r.x, r.y) for r in chart if r.chart == "origin_share"] == [("1985-1995", Decimal("80.0")),
                                                                        ("1995-2005", Decimal("50.0"))]


def test_dashboard_tabs_tell_namesakes_apart(spark):
    w = derive_warehouse(raw_tables(spark), PARAMS)
    names = F.when(F.col("municipality") == "Gama", "Alfa").otherwise(F.col("municipality"))
    same = replace(Warehouse(**w.tables()), dim_municipality=w.dim_municipality.withColumn("municipality", names))
    growth = dashboard.dashboard_growth_tab(spark, "", ["Alfa", "Nowhere"], warehouse=same, params=PARAMS)
    assert growth.columns == ["year", "anchor_area_ha", "Alfa (3500101)", "Alfa (3500303)", "Nowhere"]
    assert tuple(growth.collect()[-1]) == (2005, Decimal(30), Decimal("200.0"), Decimal("12.5"), None)
    comparison = dashboard.dashboard_city_comparison(spark, "", ["Alfa"], warehouse=same, params=PARAMS)
    assert [tuple(r) for r in comparison.collect()] == [("1985-1995", 80.0, None), ("1995-2005", 50.0, 100.0)]


def test_composition_tab_has_a_column_per_class(spark):
    got = dashboard.dashboard_composition_tab(
        spark, "", warehouse=derive_warehouse(raw_tables(spark), PARAMS), params=PARAMS)
    assert got.columns == ["year", "Pasto", "Cana"]
    assert [tuple(map(int, r)) for r in got.collect()] == [(1985, 70, 20), (1995, 57, 23), (2005, 42, 28)]
