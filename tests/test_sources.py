"""Readers and the table store: parsing rules, failures, round trips and atomic commits."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landflow.schemas import STAGING_POPULATION
from landflow.sources import (
    TableStore,
    collapse_coverage,
    parse_flow_lines,
    read_export_tree,
    stage_population,
    unpivot_years,
)
from tests.fixture import raw_tables

LINE_SCHEMA = "file_path string, line_no int, line string"


def lines(spark, texts, path="transition/a/1985-1995.csv"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_flow_records_parse_quotes_commas_and_exponents(spark):
    df = lines(spark, [
        '﻿"1985","1995","Hectares"',
        '"Pasto","Cana",1705.01',
        '"""Pasto""","Rios, Lagos e Mar",4.2e-04',
        "",
        'Cana,"Área Construída", 12 ',
    ])
    got = [(r.class_from, r.class_to, r.area_ha) for r in parse_flow_lines(df).collect()]
    assert got == [
        ("Pasto", "Cana", Decimal("1705.010000")),
        ("Pasto", "Rios, Lagos e Mar", Decimal("0.000420")),
        ("Cana", "Área Construída", Decimal("12.000000")),
    ]


@pytest.mark.parametrize("bad", ['"a","b"', '"a","b",1,2', '"a","b",x', '"a,"b",1', '"a","b",1,'])
def test_malformed_flow_records_fail_the_job(spark, bad):
    df = lines(spark, ["header", '"ok","ok",1', bad])
    with pytest.raises(Exception, match="malformed flow record"):
        parse_flow_lines(df).collect()
    with pytest.raises(Exception, match="malformed flow record"):
        parse_flow_lines(df).count()


def test_export_tree_round_trip(spark, scratch):
    raw = raw_tables(spark)
    original = raw.transition_lines.select("file_path", "line_no", "line")
    files = {}
    for r in original.collect():
        files.setdefault(r.file_path, []).append((r.line_no, r.line))
    # A later re-download of one file, stored under its own period name.
    files["transition/alfa/1995-2005 (1).csv"] = files["transition/alfa/1995-2005.csv"]
    root = os.path.join(scratch, "exports")
    for path, rows in files.items():
        target = os.path.join(root, *path.split("/")[1:])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)) + "\n")
    got = read_export_tree(spark, root).where(F.col("line") != "")
    want = {(p, no, text) for p, rows in files.items() for no, text in rows}
    assert {(r.file_path, r.line_no, r.line) for r in got.collect()} == want
    assert got.where(F.col("modified_at").isNull()).count() == 0


def test_population_rows_keep_text_exactly(spark):
    raw = raw_tables(spark)
    staged = stage_population(raw.population_sheet)
    assert staged.schema == STAGING_POPULATION
    rows = {(r.geocode, r.municipality, r.population) for r in staged.collect()}
    assert (3500202, "Béta", 900) in rows and (3100101, "Alfa", 1001) in rows
    assert len(rows) == 6
    assert stage_population(raw.population_sheet, ["MG"]).count() == 1


def test_unpivot_keeps_blanks_and_collapse_keeps_totals(spark):
    raw = raw_tables(spark)
    years = ["y1985", "y1995", "y2005"]
    long = unpivot_years(raw.coverage_sheet, years)
    assert long.count() == 3 * raw.coverage_sheet.count()
    assert long.where(F.col("area_ha").isNull()).count() == 1
    staged = collapse_coverage(raw.coverage_sheet, years)
    total = staged.agg(F.sum("area_ha")).collect()[0][0]
    cells = long.agg(F.sum(F.col("area_ha").cast("decimal(20,6)"))).collect()[0][0]
    assert total == cells
    blank = staged.where((F.col("geocode") == 3500202) & (F.col("year") == 1985) & (F.col("class_level_1") == "Urban"))
    assert [r.area_ha for r in blank.collect()] == [Decimal("0E-6")]


def test_store_replaces_atomically_and_keeps_old_versions(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    one = spark.createDataFrame([(1,)], "x int")
    store.overwrite("t", one)
    pending = store.stage("t", spark.createDataFrame([(2,), (3,)], "x int"))
    # Not committed yet: readers still see the first version.
    assert [r.x for r in store.read("t").collect()] == [1]
    store.commit([pending])
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    store.append("t", spark.createDataFrame([(4,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3, 4]
    with pytest.raises(KeyError):
        store.read("missing")
    assert store.read("missing", one.schema).count() == 0


def test_failed_check_keeps_the_previous_warehouse(spark, scratch):
    from landflow.operators.quality import CheckFailed
    from landflow.plans.warehouse import build_warehouse
    from tests.fixture import PARAMS

    raw = raw_tables(spark)
    store = TableStore(spark, os.path.join(scratch, "warehouse"))
    first = {r.table_name: r.row_count for r in build_warehouse(raw, store, PARAMS).collect()}
    assert first["fact_transition"] == 22 and first["dim_municipality"] == 5
    again = {r.table_name: r.row_count for r in build_warehouse(raw, store, PARAMS).collect()}
    assert again == first
    # A population row with a blank name is made up here to break the not-null check.
    broken_sheet = raw.population_sheet.unionByName(
        spark.createDataFrame([(99, "population.xlsx", 11, "SP", "35", "00606", None, "5", None)],
                              raw.population_sheet.schema)
    )
    broken = raw.__class__(broken_sheet, raw.coverage_sheet, raw.transition_lines, raw.export_scope, raw.class_labels)
    with pytest.raises(CheckFailed):
        build_warehouse(broken, store, PARAMS)
    # The refused build left the previous version (the five SP rows) current.
    assert store.read("staging_population").count() == 5
