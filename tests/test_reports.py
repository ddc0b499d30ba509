"""Trusted stocks and flows, and the reports on them, worked out by hand over the small invented warehouse."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from landflow.operators import model, reports, trusted
from landflow.plans.reports import TrustedTables
from landflow.plans.warehouse import derive_warehouse
from landflow.sources import RawTables
from tests.fixture import PARAMS, raw_tables

ALFA, BETA, GAMA = 3500101, 3500202, 3500303


@pytest.fixture(scope="module")
def raw(spark):
    """The small inputs, with a second download that fits, one that is older, and one of a larger territory."""
    tables = raw_tables(spark)
    # Invented exports.
    more = [("transition/alfa/1985-1995 (1).csv", "2025-03-01", ["Pasto,Urbano,9", "Pasto,Pasto,91"]),
            ("transition/alfa/1985-1995 (2).csv", "2024-01-01", ["Pasto,Pasto,100"]),
            ("transition/gama/1995-2005 (1).csv", "2025-03-01", ["Pasto,Pasto,500"]),
            ("transition/beta/unknown.csv", "2025-03-01", ["Pasto,Pasto,50"])]
    lines = [(100 * i + no, path, no, text, at) for i, (path, at, records) in enumerate(more, 1) for no, text in enumerate(["header", *records], 1)]
    added = spark.createDataFrame(lines, "line_id bigint, file_path string, line_no int, line string, at string").selectExpr(
        "line_id", "file_path", "line_no", "line", "cast(at as timestamp) as modified_at")
    return RawTables(tables.population_sheet, tables.coverage_sheet, tables.transition_lines.unionByName(added), tables.export_scope, tables.class_labels)


@pytest.fixture(scope="module")
def found(raw):
    return TrustedTables(raw, PARAMS)


def test_one_export_per_period_is_used_and_the_others_are_reported(found):
    verdicts = {r.file_path.removeprefix("transition/"): r.verdict for r in found.exports.collect()}
    assert verdicts == {
        "alfa/1985-1995.csv": "superseded", "alfa/1985-1995 (1).csv": "used", "alfa/1985-1995 (2).csv": "superseded",
        "alfa/1995-2005.csv": "used", "beta/1985-1995.csv": "used", "beta/unknown.csv": "wrong_territory",
        "gama/1985-1995.csv": "used", "gama/1995-2005.csv": "used", "gama/1995-2005 (1).csv": "wrong_territory"}
    alfa = found.flows.where((F.col("geocode") == ALFA) & (F.col("period") == "1985-1995"))
    assert sorted((r.class_from, r.class_to, r.area_ha) for r in alfa.collect()) == [("Pasto", "Pasto", D(91)), ("Pasto", "Urbano", D(9))]


def test_the_tolerance_is_exact(spark):
    flows = spark.createDataFrame([("a", D("99")), ("b", D("98.999999"))], "file_path string, area_ha decimal(20,6)")
    files = spark.createDataFrame([(f, 1, "M", p) for f, p in (("a", "1985-1995"), ("b", "1985-1996"))],
                                  "file_path string, geocode int, municipality string, period string").withColumn("modified_at", F.current_timestamp())
    mapped = spark.createDataFrame([(1, 1985, D(100))], "geocode int, year int, mapped_ha decimal(30,6)")
    judged = trusted.judge_exports(flows, files, mapped, 0.01)
    assert {r.file_path: r.verdict for r in judged.collect()} == {"a": "used", "b": "wrong_territory"}


def sheet(spark, rows):
    columns = ("row_id bigint, geocode bigint, municipality string, state string, biome string, class_level_0 string, class_level_1 string, "
               "class_level_2 string, class_level_3 string, class_level_4 string, y1985 double, y1986 double, y1988 double")
    return spark.createDataFrame([(i, 1, m, "S", b, "Land", one, two, None, None, *y) for i, (m, b, one, two, *y) in enumerate(rows)], columns)


def test_repeated_rows_count_once_and_gaps_are_filled(spark):
    rows = [("M", "X", "A", "", 10.0, None, 13.0), ("M", "X", "A", "", 10.0, None, 13.0),
            ("M*", "Y", "A", None, 1.0, float("nan"), None), ("M", "X", "B", "C", None, 0.000001, None), ("M", "X", "D", None, 0.000001, None, 0.000003)]
    got = {(r.class_name, r.year): (r.area_ha, r.filled_ha, r.complete) for r in
           trusted.trusted_stocks(sheet(spark, rows), ["y1985", "y1986", "y1988"]).collect()}
    assert got == {
        ("A", 1985): (D(11), 0, True), ("A", 1986): (D(11), D(11), False), ("A", 1988): (D(13), 0, False),
        ("C", 1986): (D("0.000001"), 0, True),
        # A third of the way from 1 to 3 millionths is 1.67, which rounds to 2.
        ("D", 1985): (D("0.000001"), 0, True), ("D", 1986): (D("0.000002"), D("0.000002"), True), ("D", 1988): (D("0.000003"), 0, True)}


def test_stocks_add_up_at_every_level(spark):
    rows = [("M", "X", "A", "B", 10.0, 0.0, 5.0), ("M*", "Y", "A", None, 20.0, 0.0, None), ("M", "X", "", None, 10.0, None, 10.0)]
    got = {(r.year, r.level, r.class_name): (r.area_ha, r.share_pct) for r in
           reports.stocks_by_level(sheet(spark, rows), ["y1985", "y1986", "y1988"]).collect()}
    assert got == {
        (1985, 0, "Land"): (D(40), D(100)), (1985, 1, "A"): (D(30), D(75)), (1985, 1, ""): (D(10), D(25)), (1985, 2, "B"): (D(10), D(25)),
        (1986, 0, "Land"): (0, None), (1986, 1, "A"): (0, None), (1986, 1, ""): (0, None), (1986, 2, "B"): (0, None),
        (1988, 0, "Land"): (D(15), D(100)), (1988, 1, "A"): (D(5), D("33.3")), (1988, 1, ""): (D(10), D("66.7")), (1988, 2, "B"): (D(5), D("33.3"))}


def test_expansion_with_a_tie_and_a_zero_baseline(spark):
    w = derive_warehouse(raw_tables(spark), PARAMS)
    peers = model.nearest_peers_all(w.dim_municipality, PARAMS.k)
    report = reports.expansion_report(w.fact_coverage, w.fact_transition, w.dim_class, w.dim_municipality, peers, PARAMS.target_en, PARAMS.target_pt, PARAMS.periods)
    assert {tuple(r) for r in report.collect()} == {
        (ALFA, "Alfa", D(10), D(30), D(200), "Pasto", D(65), 1),
        (BETA, "Béta", D(0), D(13), None, "Pasto", D(100), None),
        (GAMA, "Gama", D(16), D(18), D("12.5"), "Cana", D(50), 2)}


def test_farming_gains_booms_and_sources(spark):
    found = TrustedTables(raw_tables(spark), PARAMS)
    report = reports.farming_report(found.stocks, found.flows, found.raw.class_labels, PARAMS.farming_en, 1985, 2005, PARAMS.periods)
    assert {tuple(r) for r in report.collect()} == {
        (ALFA, "Cana", D(8), 1995, D(5), "Pasto", D(15)),
        (BETA, "Pasto", D(-13), 1995, D(0), None, None),
        (GAMA, "Pasto", D(-1), 1985, D(0), None, None)}


def test_land_accounts_balance(spark):
    found = TrustedTables(raw_tables(spark), PARAMS)
    dim = found.warehouse.dim_municipality
    scoped = model.resolve_scope_geocodes(found.raw.export_scope, dim)
    rows = {(r.period, r.class_name): r for r in reports.land_accounts(found.flows, found.stocks, found.raw.class_labels, dim, scoped).collect()}
    assert tuple(rows["1985-1995", "Urbano"]) == ("SP", "1985-1995", "Urbano", D(26), D(24), D(0), D(50), D(50), 3, 1)
    assert rows["1995-2005", "Rio, Lago"].mapped_ha is None and rows["1995-2005", "Rio, Lago"].missing == 2
    for r in rows.values():
        assert r.closing_ha == r.opening_ha + r.gained_ha - r.lost_ha
    for period in PARAMS.periods:
        assert sum(r.gained_ha - r.lost_ha for (p, _), r in rows.items() if p == period) == 0
