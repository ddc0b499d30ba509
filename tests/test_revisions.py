"""Revised inputs, audits and source rows, over the small invented warehouse."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from landflow.operators.quality import CheckFailed
from landflow.plans import audit, revisions
from landflow.plans.reports import trace_to_source
from landflow.plans.warehouse import build_warehouse, derive_warehouse
from landflow.sources import RawTables, TableStore
from tests.fixture import PARAMS, raw_tables

ALFA, BETA, GAMA, DELTA, EPSILON, ALFA_MG = 3500101, 3500202, 3500303, 3500404, 3500505, 3100101


def rows(df):
    return sorted(map(str, df.collect()))


def test_late_labels_give_what_early_ones_would(spark, tmp_path):
    raw = raw_tables(spark)
    late = RawTables(raw.population_sheet, raw.coverage_sheet, raw.transition_lines, raw.export_scope, raw.class_labels.where("class_name_pt <> 'Cana'"))
    store, early = TableStore(spark, str(tmp_path / "late")), TableStore(spark, str(tmp_path / "early"))
    build_warehouse(late, store, PARAMS)
    build_warehouse(raw, early, PARAMS)
    assert store.read("fact_transition").count() < early.read("fact_transition").count()
    version = store.version()
    for refused in ([("Cane", "Pasto")], [("Urban", "Cidade")], [("Cane", "Cana"), ("Cane", "Açúcar")]):
        with pytest.raises(CheckFailed):
            revisions.apply_labels(store, refused)
    assert revisions.apply_labels(store, [("Unknown", "Pasto"), ("Urban", "Urbano")]) == 0 and store.version() == version
    assert revisions.apply_labels(store, [("Cane", "Cana"), ("Urban", "Urbano")]) == 1
    assert revisions.apply_labels(store, [("Cane", "Cana")]) == 0
    for name in ("dim_class", "fact_transition"):
        assert rows(store.read(name)) == rows(early.read(name))


def test_revised_populations_change_comparison_groups(spark, scratch):
    sheet, store = raw_tables(spark).population_sheet, TableStore(spark, scratch)
    params = PARAMS.__class__(anchor=ALFA, k=1)
    same = revisions.revise_population(spark, "", params, store, sheet)
    assert same.where("group_changed or population_before <> population_after").isEmpty()
    # Invented revisions: the last one of Delta counts, and Nova is new.
    added = spark.createDataFrame(
        [(90, "f", 90, "SP", "35", "00404", "Delta", "5", "revised"), (91, "f", 91, "SP", "35.0", "404", "Delta", "1000", "revised"),
         (92, "f", 92, "SP", "35", "00606", "Nova", "701", "revised"), (93, "f", 93, "SP", "35", "00505", "Épsilon", "700", "Revised")], sheet.schema)
    got = {r.geocode: tuple(r)[1:] for r in revisions.revise_population(spark, "", params, store, sheet.unionByName(added)).collect()}
    assert got == {
        ALFA: (1000, 1000, [ALFA_MG], [DELTA], True), ALFA_MG: (1001, 1001, [ALFA], [ALFA], False),
        BETA: (900, 900, [ALFA], [ALFA], False), GAMA: (1100, 1100, [ALFA_MG], [ALFA_MG], False),
        DELTA: (1300, 1000, [GAMA], [ALFA], True), EPSILON: (700, 700, [BETA], [3500606], True), 3500606: (None, 701, None, [EPSILON], True)}
    dim = {r.geocode: r for r in store.read("dim_municipality").collect()}
    assert dim[DELTA].population == 1000 and dim[3500606].municipality == "Nova"
    assert {g for g, r in dim.items() if r.is_comparison_group} == {ALFA, DELTA}


def test_every_fact_adds_up_from_its_source_rows(spark):
    raw = raw_tables(spark)
    # A repeated source row counts twice, and is listed twice.
    again = raw.coverage_sheet.where("row_id = 1").withColumn("row_id", F.lit(50).cast("bigint"))
    raw = RawTables(raw.population_sheet, raw.coverage_sheet.unionByName(again), raw.transition_lines, raw.export_scope, raw.class_labels)
    w, traced = derive_warehouse(raw, PARAMS), trace_to_source(spark, "", PARAMS, raw).collect()
    sums, cells = {}, [r for r in traced if r.source == "coverage_sheet"]
    for r in traced:
        key = r.geocode, r.class_id, r.class_id_to, r.period
        sums[key] = sums.get(key, 0) + (r.area_ha or 0)
    facts = {(r.geocode, r.class_id, None, str(r.year)): r.area_ha for r in w.fact_coverage.collect()}
    facts |= {(r.geocode, r.class_id_from, r.class_id_to, r.period): r.area_ha for r in w.fact_transition.collect()}
    assert sums == facts and len(cells) == 30 and [r.source_id for r in cells if r.area_ha is None] == [5]
    assert len({(r.source, r.source_id, r.period) for r in traced}) == len(traced)


def test_audits_read_only_what_changed(spark, scratch, monkeypatch):
    raw, store, read = raw_tables(spark), TableStore(spark, scratch), []
    early = F.col("file_path").contains("1985-1995")
    lines = raw.transition_lines.withColumn("modified_at", F.when(early, F.lit("2025-01-05")).otherwise(F.lit("2025-02-05")).cast("timestamp"))
    raw = RawTables(raw.population_sheet, raw.coverage_sheet, lines, raw.export_scope, raw.class_labels)
    through = audit._read_through
    monkeypatch.setattr(audit, "_read_through", lambda df, name: read.append(name) or through(df, name))
    got = {(r.month, r.table_name): tuple(r)[2:] for r in audit.audit_refreshes(spark, "", store, PARAMS, raw).collect()}
    assert len(got) == 14 and sorted(read[7:]) == ["fact_transition", "staging_transition"]
    assert got["2025-01", "fact_transition"] == (12, True, 0, 0, 0) and got["2025-02", "dim_class"] == (3, False, 0, 0, None)
    assert got["2025-02", "staging_transition"] == (23, True, 0, None, None)

    audit.audit(store, "2025-02")
    # The same rows in new files are no change; a lost class leaves the facts' references missing, also in the unchanged fact.
    store.overwrite("fact_coverage", store.read("fact_coverage").repartition(3))
    store.overwrite("dim_class", store.read("dim_class").where("class_name_en <> 'Cane'"))
    audit.audit(store, "2025-03")
    march = {r.table_name: r for r in store.read("refresh_audit").where("month = '2025-03'").collect()}
    assert store.read("refresh_audit").count() == 21 and {n for n, r in march.items() if r.changed} == {"dim_class"}
    assert march["fact_coverage"].missing_references == 6 and march["fact_transition"].missing_references > 0
