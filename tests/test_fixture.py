"""The hand-worked fixture: every analysis gives the figures computed by hand."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from landflow.operators import analyses as A
from landflow.operators import model as M
from landflow.operators import quality as Q
from landflow.operators import results as R
from landflow.plans.warehouse import derive_warehouse
from landflow.sources import missing_sources
from tests.fixture import PARAMS, raw_tables

P = PARAMS


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def w(raw):
    return derive_warehouse(raw, P)


def d(x):
    return None if x is None else Decimal(str(x))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_peers_break_ties_by_geocode_and_ignore_other_states(w):
    peers = M.nearest_peers(w.dim_municipality, P.anchor, P.k)
    assert rows(peers, "municipality") == [("Béta",), ("Gama",), ("Delta",)]
    flagged = w.dim_municipality.where("is_comparison_group").select("municipality").collect()
    assert sorted(r[0] for r in flagged) == ["Alfa", "Béta", "Delta", "Gama"]


def test_flow_fact_keeps_22_rows_and_rejects_the_comma_label(w):
    assert w.staging_transition.count() == 23
    rejected = M.rejected_flows(w.staging_transition, w.dim_class).collect()
    assert [(r.class_to, r.reason) for r in rejected] == [("Rio, Lago", "destination")]
    assert w.fact_transition.count() == 22


def test_class_series_sums_biomes(w):
    got = A.class_series(w.fact_coverage, w.dim_class, P.anchor, P.target_en)
    assert rows(got, "year", "area_ha") == [(1985, d(10)), (1995, d(20)), (2005, d(30))]


def test_growth_rounds_exactly_and_nulls_a_zero_baseline(w):
    got = A.growth_from_baseline(w.fact_coverage, w.dim_class, w.dim_municipality, P.target_en)
    by_name = {}
    for r in got.collect():
        by_name.setdefault(r.municipality, []).append(r.growth_pct)
    assert by_name["Alfa"] == [d("0.0"), d("100.0"), d("200.0")]
    assert by_name["Béta"] == [None, None, None]
    assert by_name["Gama"] == [d("0.0"), d("6.3"), d("12.5")]
    assert "Delta" not in by_name


def test_inflows_exclude_self_flows(w):
    got = A.inflows_by_origin(w.fact_transition, w.dim_class, P.anchor, P.target_pt)
    assert sorted(rows(got, "period", "origin_class", "area_ha")) == [
        ("1985-1995", "Cana", d(2)), ("1985-1995", "Pasto", d(8)),
        ("1995-2005", "Cana", d(5)), ("1995-2005", "Pasto", d(5)),
    ]


def test_origin_share_for_the_anchor_and_the_group(w):
    inflows = A.inflows_by_origin(w.fact_transition, w.dim_class, P.anchor, P.target_pt)
    share = A.origin_share_by_period(inflows, P.origin_pt)
    assert sorted(rows(share, "period", "pastagem_pct")) == [("1985-1995", d("80.0")), ("1995-2005", d("50.0"))]
    by_entity = A.origin_share_by_entity(w.fact_transition, w.dim_class, w.dim_municipality, P.target_pt, P.origin_pt)
    assert sorted(rows(by_entity, "municipality", "period", "pastagem_pct")) == [
        ("Alfa", "1985-1995", d("80.0")), ("Alfa", "1995-2005", d("50.0")),
        ("Béta", "1985-1995", d("100.0")),
        ("Gama", "1985-1995", None), ("Gama", "1995-2005", d("100.0")),
    ]
    ratio = R.ratio_of_sums(share, "pastagem_ha", "total_ha").collect()[0][0]
    assert ratio == pytest.approx(65.0)


def test_rank_leaves_a_gap_and_slicing_keeps_ranks(w):
    ranked = A.rank_by_flow(w.fact_transition, w.dim_class, w.dim_municipality, P.origin_pt, P.target_pt)
    assert sorted(rows(ranked, "municipality", "pastagem_to_urban_ha", "rank_absoluto")) == [
        ("Alfa", d(13), 1), ("Béta", d(13), 1), ("Gama", d(1), 3),
    ]
    assert rows(R.slice_result(ranked, "municipality", ["Gama"]), "rank_absoluto") == [(3,)]
    assert R.slice_result(ranked, "municipality", []).count() == 0
    assert R.grand_total(ranked, "pastagem_to_urban_ha").collect()[0][0] == d(27)
    every = A.rank_by_flow_all(w.fact_transition, w.dim_class, w.dim_municipality, P.origin_pt, P.target_pt)
    assert sorted(rows(every, "municipality", "rank_absoluto")) == [("Alfa", 1), ("Béta", 1), ("Gama", 3)]


def test_composition_is_translated_and_not_aggregated(w):
    got = A.composition_over_time(w.fact_coverage, w.dim_class, P.anchor, P.farming_en)
    assert rows(got, "class_name", "year", "area_ha") == [
        ("Cana", 1985, d(20)), ("Cana", 1995, d(23)), ("Cana", 2005, d(28)),
        ("Pasto", 1985, d(70)), ("Pasto", 1995, d(57)), ("Pasto", 2005, d(42)),
    ]


def test_flows_within_subset_are_directed(w):
    got = A.flows_within_subset(w.fact_transition, w.dim_class, P.anchor, P.farming_pt)
    assert rows(got, "period", "origin_class", "destination_class", "area_ha") == [
        ("1985-1995", "Pasto", "Cana", d(5)), ("1995-2005", "Pasto", "Cana", d(10)),
    ]


def test_missing_folder_is_reported(raw):
    got = missing_sources(raw.transition_lines, raw.export_scope)
    assert rows(got, "slug", "reason") == [("delta", "no_folder")]


def test_reconcile_totals_flags_only_the_rejected_row(w):
    got = Q.reconcile_totals(w.fact_transition, w.fact_coverage, 0.01)
    off = [(r.geocode, r.period, r.diff_ha) for r in got.collect() if not r.within]
    assert off == [(3500303, "1995-2005", d(-1))]


def test_availability_grid_marks_missing_not_zero(raw, w):
    geocodes = M.resolve_scope_geocodes(raw.export_scope, w.dim_municipality)
    got = Q.availability_grid(geocodes, w.staging_transition, P.periods)
    missing = sorted((r.geocode, r.period) for r in got.collect() if not r.available)
    assert missing == [(3500202, "1995-2005"), (3500404, "1985-1995"), (3500404, "1995-2005")]


def test_net_flows_balance_per_municipality_and_period(w):
    got = A.net_flow_by_class(w.fact_transition, w.dim_class)
    sums = {}
    for r in got.collect():
        sums[(r.geocode, r.period)] = sums.get((r.geocode, r.period), 0) + r.net_ha
    assert set(sums.values()) == {0}


def test_rejected_flow_summary_sizes_the_lost_area(w):
    got = M.rejected_flow_summary(w.staging_transition, w.dim_class)
    assert rows(got, "geocode", "period", "label", "side", "rows", "area_ha") == [
        (3500303, "1995-2005", "Rio, Lago", "destination", 1, d("1.000000")),
    ]


def test_stock_change_between_first_and_last_year(w):
    got = A.stock_change_by_class(w.fact_coverage, w.dim_class, P.first_year, P.last_year)
    by_key = {(r.geocode, r.class_name_en): (r.change_ha, r.change_pct) for r in got.collect()}
    assert by_key[(3500101, "Urban")] == (d(20), d("200.0"))
    assert by_key[(3500202, "Urban")] == (d(13), None)
    assert by_key[(3500303, "Pasture")] == (d(-1), d("-10.0"))


def test_damaged_and_unknown_texts_are_reported_once(spark):
    """The damaged names are made up for the test."""
    def table(*values):
        return spark.createDataFrame([(v,) for v in values], "t string")

    got = Q.check_texts(
        {"scope": table("Alfa", "Béta", "Béta", None), "people": table("Alfa", "Be\u0301ta", "Be\u0301ta"),
         "flows": table("Pasto", "P\ufffdsto")},
        expected=[("scope", "people")],
        legend=("flows", table("Pasto", None)),
    )
    assert sorted(rows(got, "source", "value", "problem")) == [
        ("flows", "P\ufffdsto", "not_in_legend"), ("flows", "P\ufffdsto", "replacement_char"),
        ("people", "Be\u0301ta", "not_nfc"), ("people", "Béta", "missing"),
    ]
    clean = Q.check_texts({"scope": table("Alfa")}, [("scope", "scope")], ("scope", table("Alfa")))
    assert clean.count() == 0


def test_malformed_lines_outside_the_scope_are_ignored(raw):
    stray = raw.transition_lines.limit(1).selectExpr(
        "line_id", "'transition/elsewhere/1985-1995.csv' AS file_path", "2 AS line_no", "'broken' AS line", "modified_at")
    lines = raw.transition_lines.unionByName(stray)
    staged = derive_warehouse(replace(raw, transition_lines=lines), P).staging_transition
    assert staged.count() == 23
    assert len(staged.collect()) == 23
