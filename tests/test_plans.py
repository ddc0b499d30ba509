"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landflow.operators import analyses as A
from landflow.operators import ordering
from landflow.plans import jobs
from landflow.plans.warehouse import build_warehouse, derive_warehouse, load_warehouse
from tests.fixture import PARAMS, raw_tables


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def w(spark):
    return derive_warehouse(raw_tables(spark), PARAMS)


def test_class_lookups_are_broadcast(w):
    text = plan_text(A.inflows_by_origin_all(w.fact_transition, w.dim_class, PARAMS.target_pt))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_coverage_scan_reads_only_needed_columns(spark, tmp_path):
    raw = raw_tables(spark)
    path = str(tmp_path / "coverage_sheet.parquet")
    raw.coverage_sheet.write.parquet(path)
    from landflow.sources import stage_coverage

    staged = stage_coverage(spark.read.parquet(path), years=PARAMS.year_columns).where(F.col("geocode") == 3500101)
    text = plan_text(staged.select("year", "area_ha"))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("color", "unit", "class_code", "class_depth", "biome", "row_id"):
        assert unused not in schema


def test_many_range_rank_has_no_single_partition_window(spark, monkeypatch):
    df = spark.range(200).select((F.col("id") % 17).cast("decimal(20,6)").alias("v"), F.col("id"))
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 5)
    ranked = ordering.global_rank(df, "v")
    assert "SinglePartition" not in plan_text(ranked)
    got = {r.id: r.rank for r in ranked.collect()}
    assert got[16] == 1 and got[0] == 1 + sum(1 for i in range(200) if i % 17 > 0)


def test_jobs_read_only_the_tables_they_need(spark, tmp_path):
    raw = raw_tables(spark)
    raw.population_sheet.write.parquet(str(tmp_path / "population_sheet.parquet"))
    names = [r.municipality for r in jobs.list_members(spark, str(tmp_path), params=PARAMS).collect()]
    assert names == ["Alfa", "Béta", "Delta", "Gama"]

    raw.coverage_sheet.write.parquet(str(tmp_path / "coverage_sheet.parquet"))
    raw.class_labels.write.parquet(str(tmp_path / "class_labels.parquet"))
    series = jobs.class_series(spark, str(tmp_path), params=PARAMS)
    assert [(r.year, int(r.area_ha)) for r in series.collect()] == [(1985, 10), (1995, 20), (2005, 30)]
    assert f"EqualTo(geocode,{PARAMS.anchor})" in series._jdf.queryExecution().executedPlan().toString()
