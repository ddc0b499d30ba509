"""Jobs over one input folder: each takes ``(spark, input_dir)`` plus keyword parameters.

``input_dir`` holds the raw tables (see :mod:`landflow.sources.raw`). Analysis jobs
run over the warehouse derived lazily from the raw tables, so each is one Spark
plan from the raw scans to its answer; pass ``warehouse=`` to run them over a
warehouse already built with :func:`build_warehouse` instead.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.config import DEFAULT, Params
from landflow.operators import analyses as A
from landflow.operators import model as M
from landflow.operators import quality as Q
from landflow.operators import results as R
from landflow.plans import warehouse as W
from landflow.sources import (
    TableStore,
    filter_scope as _filter_scope,
    missing_sources as _missing_sources,
    parse_flow_lines,
    path_columns as _path_columns,
    read_raw,
    read_table,
    stage_coverage,
    stage_population,
    unpivot_years as _unpivot_years,
)

log = logging.getLogger(__name__)


def _params(params: Params | None, **overrides) -> Params:
    p = params or DEFAULT
    changes = {k: v for k, v in overrides.items() if v is not None}
    if changes:
        from dataclasses import replace

        p = replace(p, **changes)
    return p


def _warehouse(spark: SparkSession, input_dir: str, params: Params, warehouse: W.Warehouse | None = None,
               stocks_of: int | None = None) -> W.Warehouse | W.DerivedWarehouse:
    return warehouse or W.derive_warehouse(read_raw(spark, input_dir), params, stocks_of)


# --- loads --------------------------------------------------------------------------


def load_population(
    spark: SparkSession,
    input_dir: str,
    states: Sequence[str] | None = None,
    expected_rows: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Stage the population workbook rows; refuse a load of the wrong size.

    The count is taken after the state filter. The table is replaced atomically
    in ``store`` (by default the input folder's store in the shared work folder).
    """
    staged = stage_population(read_table(spark, input_dir, "population_sheet"), states)
    store = store or W.default_store(spark, input_dir)
    pending = store.stage("staging_population", staged)
    written = store.read_pending(pending)
    if expected_rows is not None:
        Q.raise_on_failures(Q.check_row_count(written, expected_rows, "population_rows"), "population load refused")
    store.commit([pending])
    return store.read("staging_population")


def load_coverage(
    spark: SparkSession,
    input_dir: str,
    scope_state: str | None = None,
    scope_names: Sequence[str] | DataFrame | None = None,
    expected_rows: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Stage the wide coverage sheet: one row per municipality, class path and year.

    The optional row count is checked on the whole sheet, before the scope filter.
    """
    sheet = read_table(spark, input_dir, "coverage_sheet")
    if expected_rows is not None:
        Q.raise_on_failures(Q.check_row_count(sheet, expected_rows, "coverage_rows"), "coverage load refused")
    store = store or W.default_store(spark, input_dir)
    store.overwrite("staging_coverage", stage_coverage(sheet, scope_state, scope_names))
    return store.read("staging_coverage")


def load_transitions(spark: SparkSession, input_dir: str, store: TableStore | None = None, params: Params | None = None) -> DataFrame:
    """Parse the exports of scoped folders into ``staging_transition``.

    Scoped folders without data are skipped and listed in the table ``missing_sources``; a malformed record or a
    folder that resolves to no municipality fails the job before anything is replaced.
    """
    p = _params(params)
    raw = read_raw(spark, input_dir)
    dim = M.build_dim_municipality(stage_population(raw.population_sheet), p.anchor, p.k)
    staged = W.stage_transitions_for_scope(raw.transition_lines, raw.export_scope, dim)
    store = store or W.default_store(spark, input_dir)
    report = store.stage("missing_sources", _missing_sources(raw.transition_lines, raw.export_scope))
    missing = store.read_pending(report).count()
    if missing:
        log.warning("%d scoped export folders have no data; see table missing_sources", missing)
    store.commit([report, store.stage("staging_transition", staged)])
    return store.read("staging_transition")


# --- dimensions and facts -----------------------------------------------------------


def build_dim_municipality(spark: SparkSession, input_dir: str, anchor: int | None = None, k: int | None = None,
                           store: TableStore | None = None) -> DataFrame:
    """One row per geocode with the anchor and its ``k`` nearest peers flagged; checked, then replaced."""
    p = _params(None, anchor=anchor, k=k)
    dim = M.build_dim_municipality(stage_population(read_table(spark, input_dir, "population_sheet")), p.anchor, p.k)
    store = store or W.default_store(spark, input_dir)
    return W._write_checked(store, "dim_municipality", dim)


def build_dim_class(spark: SparkSession, input_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per deepest class name with its path, flow label and id; checked, then replaced."""
    raw = read_raw(spark, input_dir)
    dim = M.build_dim_class(stage_coverage(raw.coverage_sheet), raw.class_labels)
    store = store or W.default_store(spark, input_dir)

    def names_unique(staged: DataFrame) -> list[DataFrame]:
        en = Q.check_unique(staged, ["class_name_en"]).agg(F.count(F.lit(1)).alias("n"))
        pt = Q.check_unique(staged.where(F.col("class_name_pt").isNotNull()), ["class_name_pt"]).agg(
            F.count(F.lit(1)).alias("n"))
        return [en.select((F.col("n") == 0).alias("passed")), pt.select((F.col("n") == 0).alias("passed"))]

    return W._write_checked(store, "dim_class", dim, names_unique)


def build_fact_coverage(spark: SparkSession, input_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stocks by class id, orphans reported and left out; checked, then replaced."""
    w = _warehouse(spark, input_dir, DEFAULT)
    orphans = M.coverage_orphans(w.staging_coverage, w.dim_municipality).agg(F.count(F.lit(1))).collect()[0][0]
    if orphans:
        log.warning("%d staged coverage rows have no municipality and are left out", orphans)
    store = store or W.default_store(spark, input_dir)

    def refs(staged):
        return [Q.check_foreign_keys([
            ("fact_coverage.geocode", staged, "geocode", w.dim_municipality, "geocode"),
            ("fact_coverage.class_id", staged, "class_id", w.dim_class, "class_id"),
        ]).select("passed")]

    return W._write_checked(store, "fact_coverage", w.fact_coverage, refs)


def build_fact_transition(spark: SparkSession, input_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flows by class ids, unmapped labels reported and left out; checked, then replaced."""
    w = _warehouse(spark, input_dir, DEFAULT)
    rejected = M.rejected_flows(w.staging_transition, w.dim_class).agg(F.count(F.lit(1))).collect()[0][0]
    if rejected:
        log.warning("%d staged flow rows have an unmapped label and are left out", rejected)
    store = store or W.default_store(spark, input_dir)

    return W._write_checked(store, "fact_transition", w.fact_transition,
                            lambda staged: W.flow_references(staged, w.dim_municipality, w.dim_class))


def rejected_flows(spark: SparkSession, input_dir: str, warehouse: W.Warehouse | None = None) -> DataFrame:
    """Staged flows dropped from the flow fact, with the side whose label has no class."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return M.rejected_flows(w.staging_transition, w.dim_class)


def build_warehouse(spark: SparkSession, input_dir: str, store: TableStore | None = None, params: Params | None = None) -> DataFrame:
    """All seven tables, checked and written in dependency order: ``table_name, row_count``."""
    store = store or W.default_store(spark, input_dir)
    return W.build_warehouse(read_raw(spark, input_dir), store, _params(params))


def publish_analyses(spark: SparkSession, input_dir: str, store: TableStore | None = None, params: Params | None = None) -> DataFrame:
    """Build the warehouse, then publish its tables and the eight analyses by name.

    Names are catalog views that any session reads, replaced on republish. Returns ``name, kind, row_count`` with the rows read through each name.
    """
    from landflow.plans.publish import publish

    p = _params(params)
    store = store or W.default_store(spark, input_dir)
    W.build_warehouse(read_raw(spark, input_dir), store, p)
    return publish(store, W.load_warehouse(store), p)


# --- analyses -----------------------------------------------------------------------


def class_series(spark, input_dir, anchor=None, target_en=None, warehouse=None, params=None) -> DataFrame:
    """One municipality's yearly stock of the target class, by year."""
    p = _params(params, anchor=anchor, target_en=target_en)
    w = _warehouse(spark, input_dir, p, warehouse, stocks_of=p.anchor)
    return A.class_series(w.fact_coverage, w.dim_class, p.anchor, p.target_en)


def class_series_all(spark, input_dir, target_en=None, warehouse=None, params=None) -> DataFrame:
    """Every municipality's yearly stock of the target class."""
    p = _params(params, target_en=target_en)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.class_series_all(w.fact_coverage, w.dim_class, p.target_en)


def growth_from_baseline(spark, input_dir, target_en=None, warehouse=None, params=None) -> DataFrame:
    """Target-class growth of the comparison group against each one's earliest year."""
    p = _params(params, target_en=target_en)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.growth_from_baseline(w.fact_coverage, w.dim_class, w.dim_municipality, p.target_en)


def growth_from_baseline_all(spark, input_dir, target_en=None, warehouse=None, params=None) -> DataFrame:
    """Target-class growth of every municipality against its earliest year."""
    p = _params(params, target_en=target_en)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.growth_from_baseline_all(w.fact_coverage, w.dim_class, w.dim_municipality, p.target_en)


def nearest_peers(spark, input_dir, anchor=None, k=None, warehouse=None, params=None) -> DataFrame:
    """The ``k`` municipalities closest in population to the anchor."""
    p = _params(params, anchor=anchor, k=k)
    w = _warehouse(spark, input_dir, p, warehouse)
    return M.nearest_peers(w.dim_municipality, p.anchor, p.k)


def nearest_peers_all(spark, input_dir, k=None, warehouse=None, params=None) -> DataFrame:
    """Every municipality's ``k`` nearest municipalities by population."""
    p = _params(params, k=k)
    w = _warehouse(spark, input_dir, p, warehouse)
    return M.nearest_peers_all(w.dim_municipality, p.k)


def growth_comparison_all_anchors(spark, input_dir, k=None, warehouse=None, params=None) -> DataFrame:
    """Growth of every municipality's comparison group, each municipality as anchor in turn."""
    p = _params(params, k=k)
    w = _warehouse(spark, input_dir, p, warehouse)
    groups = A.peer_groups(M.nearest_peers_all(w.dim_municipality, p.k), w.dim_municipality)
    growth = A.growth_from_baseline_all(w.fact_coverage, w.dim_class, w.dim_municipality, p.target_en)
    return A.growth_comparison_all_anchors(groups, growth)


def inflows_by_origin(spark, input_dir, anchor=None, target_pt=None, warehouse=None, params=None) -> DataFrame:
    """Gross flow into the target class from each other class, per period, for the anchor."""
    p = _params(params, anchor=anchor, target_pt=target_pt)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.inflows_by_origin(w.fact_transition, w.dim_class, p.anchor, p.target_pt)


def inflows_by_origin_all(spark, input_dir, target_pt=None, warehouse=None, params=None) -> DataFrame:
    """Gross flow into the target class from each other class, per period, for every municipality."""
    p = _params(params, target_pt=target_pt)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.inflows_by_origin_all(w.fact_transition, w.dim_class, p.target_pt)


def origin_share_by_period(spark, input_dir, origin_pt=None, warehouse=None, params=None) -> DataFrame:
    """The origin's share of the anchor's inflow into the target, per period."""
    p = _params(params, origin_pt=origin_pt)
    return A.origin_share_by_period(inflows_by_origin(spark, input_dir, warehouse=warehouse, params=p), p.origin_pt)


def origin_share_by_entity(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """The origin's share of target inflow per period for each comparison municipality."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.origin_share_by_entity(w.fact_transition, w.dim_class, w.dim_municipality, p.target_pt, p.origin_pt)


def origin_share_all(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """The origin's share of target inflow per period for every municipality."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.origin_share_all(w.fact_transition, w.dim_class, p.target_pt, p.origin_pt)


def rank_by_flow(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """The comparison group ranked by total flow from the origin into the target."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.rank_by_flow(w.fact_transition, w.dim_class, w.dim_municipality, p.origin_pt, p.target_pt)


def rank_by_flow_all(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Every municipality ranked by total flow from the origin into the target."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.rank_by_flow_all(w.fact_transition, w.dim_class, w.dim_municipality, p.origin_pt, p.target_pt)


def rank_by_flow_all_anchors(spark, input_dir, k=None, warehouse=None, params=None) -> DataFrame:
    """Members of every municipality's comparison group ranked by flow, group by group."""
    p = _params(params, k=k)
    w = _warehouse(spark, input_dir, p, warehouse)
    groups = A.peer_groups(M.nearest_peers_all(w.dim_municipality, p.k), w.dim_municipality)
    totals = A.flow_totals_all(w.fact_transition, w.dim_class, p.origin_pt, p.target_pt)
    return A.rank_by_flow_all_anchors(groups, totals)


def composition_over_time(spark, input_dir, anchor=None, classes_en=None, warehouse=None, params=None) -> DataFrame:
    """Yearly stocks of the farming classes in the anchor, named by flow label."""
    p = _params(params, anchor=anchor, farming_en=None if classes_en is None else tuple(classes_en))
    w = _warehouse(spark, input_dir, p, warehouse, stocks_of=p.anchor)
    return A.composition_over_time(w.fact_coverage, w.dim_class, p.anchor, p.farming_en)


def composition_over_time_all(spark, input_dir, classes_en=None, warehouse=None, params=None) -> DataFrame:
    """Yearly stocks of the farming classes for every municipality."""
    p = _params(params, farming_en=None if classes_en is None else tuple(classes_en))
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.composition_over_time_all(w.fact_coverage, w.dim_class, p.farming_en)


def flows_within_subset(spark, input_dir, anchor=None, classes_pt=None, warehouse=None, params=None) -> DataFrame:
    """Directed flows between farming classes in the anchor, per period."""
    p = _params(params, anchor=anchor, farming_pt=None if classes_pt is None else tuple(classes_pt))
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.flows_within_subset(w.fact_transition, w.dim_class, p.anchor, p.farming_pt)


def flows_within_subset_all(spark, input_dir, classes_pt=None, warehouse=None, params=None) -> DataFrame:
    """Directed flows between farming classes per period for every municipality."""
    p = _params(params, farming_pt=None if classes_pt is None else tuple(classes_pt))
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.flows_within_subset_all(w.fact_transition, w.dim_class, p.farming_pt)


def net_flow_by_class(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Inflow, outflow and net change of every class per municipality and period."""
    w = _warehouse(spark, input_dir, _params(params), warehouse)
    return A.net_flow_by_class(w.fact_transition, w.dim_class)


def flows_named(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """The labelled flow matrix per municipality and period."""
    w = _warehouse(spark, input_dir, _params(params), warehouse)
    return A.flows_named(w.fact_transition, w.dim_class, w.dim_municipality)


# --- result shaping -----------------------------------------------------------------


def list_members(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Sorted names of the comparison group."""
    w = _warehouse(spark, input_dir, _params(params), warehouse)
    return R.list_members(w.dim_municipality)


def list_periods(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Sorted distinct periods of the anchor's inflow result."""
    return R.list_periods(inflows_by_origin(spark, input_dir, warehouse=warehouse, params=params))


def slice_result(spark, input_dir, municipalities: Sequence[str] | None = None, warehouse=None, params=None) -> DataFrame:
    """The comparison-group ranking filtered to selected names after ranking.

    By default the selection is every comparison municipality but those of the anchor's name.
    """
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    ranked = A.rank_by_flow(w.fact_transition, w.dim_class, w.dim_municipality, p.origin_pt, p.target_pt)
    if municipalities is None:
        # Names repeat across states, and the selection is by name.
        anchor = w.dim_municipality.where(F.col("geocode") == p.anchor).select("municipality")
        selection = w.dim_municipality.where("is_comparison_group").select("municipality").join(
            anchor, "municipality", "left_anti"
        )
        return R.slice_result(ranked, "municipality", selection)
    return R.slice_result(ranked, "municipality", municipalities)


def slice_by_period(spark, input_dir, period: str | None = None, warehouse=None, params=None) -> DataFrame:
    """One period of the anchor's inflow result."""
    p = _params(params)
    return R.slice_by_period(inflows_by_origin(spark, input_dir, warehouse=warehouse, params=p), p.anchor_flow_period if period is None else period)


def pivot_mean(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """The comparison group's origin share, periods as rows and municipalities as columns."""
    shares = origin_share_by_entity(spark, input_dir, warehouse=warehouse, params=params)
    return R.pivot_mean(shares, "period", "municipality", "pastagem_pct")


def ratio_of_sums(spark, input_dir, by: Sequence[str] = (), warehouse=None, params=None) -> DataFrame:
    """The origin's share of the anchor's target inflow over all periods, as a ratio of sums."""
    shares = origin_share_by_period(spark, input_dir, warehouse=warehouse, params=params)
    return R.ratio_of_sums(shares, "pastagem_ha", "total_ha", by)


def grand_total(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Total flow from the origin into the target over the ranked comparison group."""
    return R.grand_total(rank_by_flow(spark, input_dir, warehouse=warehouse, params=params), "pastagem_to_urban_ha")


def filter_by_dimension(spark, input_dir, state: str | None = None, warehouse=None, params=None) -> DataFrame:
    """The comparison-group ranking limited to names found in one state, ranks kept."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    ranked = A.rank_by_flow(w.fact_transition, w.dim_class, w.dim_municipality, p.origin_pt, p.target_pt)
    return R.filter_by_dimension(ranked, w.dim_municipality, p.scope_uf if state is None else state)


# --- checks -------------------------------------------------------------------------


def check_row_count(spark, input_dir, expected_coverage: int | None = None, expected_population: int | None = None,
                    states: Sequence[str] | None = None) -> DataFrame:
    """Row counts of the coverage sheet (before any scope) and of the staged population."""
    p = DEFAULT
    raw = read_raw(spark, input_dir)
    coverage = Q.check_row_count(raw.coverage_sheet, p.expected_coverage_rows if expected_coverage is None else expected_coverage, "coverage_rows")
    population = Q.check_row_count(
        stage_population(raw.population_sheet, states), p.expected_population_rows if expected_population is None else expected_population,
        "population_rows",
    )
    return coverage.unionByName(population)


def find_orphans(spark, input_dir, warehouse=None) -> DataFrame:
    """Staged coverage rows whose geocode is not in the municipality dimension."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return Q.find_orphans(w.staging_coverage, w.dim_municipality, "geocode", "municipality")


def check_total_between(spark, input_dir, geocode=None, period=None, low=None, high=None, warehouse=None) -> DataFrame:
    """One municipality-period flow total strictly inside bounds."""
    p = DEFAULT
    w = _warehouse(spark, input_dir, p, warehouse)
    lo, hi = p.anchor_flow_bounds
    cond = (F.col("geocode") == (p.anchor if geocode is None else geocode)) & (
        F.col("period") == (p.anchor_flow_period if period is None else period))
    return Q.check_total_between(w.fact_transition, cond, "area_ha", low if low is not None else lo,
                                 high if high is not None else hi)


def check_distinct_count(spark, input_dir, expected: int | None = None, warehouse=None) -> DataFrame:
    """Distinct staged coverage geocodes against an expected count.

    Without ``expected``, the count of distinct geocodes of the municipality dimension.
    """
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    if expected is None:
        expected = w.dim_municipality.agg(F.count_distinct("geocode")).collect()[0][0]
    return Q.check_distinct_count(w.staging_coverage, "geocode", expected)


def check_value_set(spark, input_dir, expected: Sequence[str] | None = None, warehouse=None) -> DataFrame:
    """Staged flow periods against the expected set: unexpected and missing values."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return Q.check_value_set(w.staging_transition, "period", DEFAULT.periods if expected is None else expected)


def check_point_value(spark, input_dir, geocode=None, expected=None, bounds=None) -> DataFrame:
    """The anchor's staged population against a number or an open range."""
    staged = stage_population(read_table(spark, input_dir, "population_sheet"))
    if expected is None and bounds is None:
        expected = DEFAULT.anchor_population
    cond = F.col("geocode") == (DEFAULT.anchor if geocode is None else geocode)
    return Q.check_point_value(staged, cond, "population", expected=expected, bounds=bounds)


def check_not_null(spark, input_dir, warehouse=None) -> DataFrame:
    """Nulls per required column of the seven tables, one pass per table."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    parts = [Q.check_not_null(df, name, Q.required_columns(name)) for name, df in w.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_unique(spark, input_dir, keys: Sequence[str] = ("geocode",)) -> DataFrame:
    """Key values of the staged population held by more than one row."""
    staged = stage_population(read_table(spark, input_dir, "population_sheet"))
    return Q.check_unique(staged, keys)


def check_foreign_keys(spark, input_dir, warehouse=None) -> DataFrame:
    """The five fact-to-dimension references and their missing rows."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return Q.check_foreign_keys([
        ("fact_coverage.geocode", w.fact_coverage, "geocode", w.dim_municipality, "geocode"),
        ("fact_transition.geocode", w.fact_transition, "geocode", w.dim_municipality, "geocode"),
        ("fact_coverage.class_id", w.fact_coverage, "class_id", w.dim_class, "class_id"),
        ("fact_transition.class_id_from", w.fact_transition, "class_id_from", w.dim_class, "class_id"),
        ("fact_transition.class_id_to", w.fact_transition, "class_id_to", w.dim_class, "class_id"),
    ])


def check_encoding(spark, input_dir) -> DataFrame:
    """Accented names that did not survive, names not in NFC, names with U+FFFD."""
    raw = read_raw(spark, input_dir)
    return Q.check_encoding(raw.export_scope, [
        ("staging_population", stage_population(raw.population_sheet)),
        ("staging_coverage", raw.coverage_sheet),
    ])


def check_encoding_all_sources(spark, input_dir, warehouse=None) -> DataFrame:
    """Damaged names and labels in every source, and flow labels that the class legend lacks."""
    raw = read_raw(spark, input_dir)
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return Q.check_texts(
        {
            "export_scope": raw.export_scope.select("municipality"),
            "staging_population": w.staging_population.select("municipality"),
            "staging_coverage": raw.coverage_sheet.select("municipality"),
            "staging_transition": w.staging_transition.select("class_from", "class_to"),
        },
        expected=[("export_scope", "staging_population"), ("export_scope", "staging_coverage")],
        legend=("staging_transition", raw.class_labels.select("class_name_pt")),
    )


def reconcile_totals(spark, input_dir, tolerance: float | None = None, warehouse=None) -> DataFrame:
    """Each municipality-period flow total against its mapped area at the period start."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    tol = DEFAULT.reconcile_relative_tolerance if tolerance is None else tolerance
    return Q.reconcile_totals(w.fact_transition, w.fact_coverage, tol)


def availability_grid(spark, input_dir, warehouse=None) -> DataFrame:
    """Scoped municipality by standard period: was flow data collected?"""
    raw = read_raw(spark, input_dir)
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    geocodes = M.resolve_scope_geocodes(raw.export_scope, w.dim_municipality)
    return Q.availability_grid(geocodes, w.staging_transition, DEFAULT.periods)


def reconcile_chain(spark, input_dir, tolerance: float | None = None, warehouse=None, params=None) -> DataFrame:
    """The target's net flow over the four decades against its first-to-last stock change."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    target = w.dim_class.where(F.col("class_name_en") == p.target_en)
    tol = p.chain_absolute_tolerance if tolerance is None else tolerance
    return Q.reconcile_chain(w.fact_transition, w.fact_coverage, target, p.periods, p.first_year, p.last_year, tol)


def quality_gate(spark, input_dir, warehouse=None, params=None, expected_geocodes: int | None = None) -> DataFrame:
    """The load and warehouse checks over the default build: ``check, observed, passed``."""
    from landflow.plans.gate import quality_gate as gate

    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return gate(w, p, expected_geocodes)


# --- sources ------------------------------------------------------------------------


def scan_flow_csv(spark, input_dir) -> DataFrame:
    """Every exported flow record, whatever its folder; malformed records fail the job."""
    return parse_flow_lines(read_table(spark, input_dir, "transition_lines"))


def path_columns(spark, input_dir) -> DataFrame:
    """Folder, period and scope names of every export file of a scoped folder."""
    raw = read_raw(spark, input_dir)
    return _path_columns(raw.transition_lines, raw.export_scope)


def missing_sources(spark, input_dir) -> DataFrame:
    """Scoped folders that are absent or hold no data lines."""
    raw = read_raw(spark, input_dir)
    return _missing_sources(raw.transition_lines, raw.export_scope)


def unpivot_years(spark, input_dir) -> DataFrame:
    """The coverage sheet with one row per sheet row and year, blanks kept."""
    return _unpivot_years(read_table(spark, input_dir, "coverage_sheet"))


def filter_scope(spark, input_dir, state: str | None = None, municipalities: Sequence[str] | None = None) -> DataFrame:
    """Coverage sheet rows of one state and listed names, matched exactly.

    By default the names are those of the export scope rows of the scope state.
    """
    raw = read_raw(spark, input_dir)
    names = municipalities
    if names is None:
        names = raw.export_scope.where(F.col("uf") == DEFAULT.scope_uf).select("municipality")
    rows = _filter_scope(raw.coverage_sheet, DEFAULT.scope_state if state is None else state, names)
    return rows.select("row_id", "municipality")


def resolve_scope_geocodes(spark, input_dir, warehouse=None) -> DataFrame:
    """Each export folder's geocode; unresolved or ambiguous folders fail the job."""
    raw = read_raw(spark, input_dir)
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return M.resolve_scope_geocodes(raw.export_scope, w.dim_municipality)



# --- further analyses -------------------------------------------------------------


def stock_change_by_class(spark, input_dir, warehouse=None, params=None) -> DataFrame:
    """Every class's stock in the first and last year per municipality, with its change."""
    p = _params(params)
    w = _warehouse(spark, input_dir, p, warehouse)
    return A.stock_change_by_class(w.fact_coverage, w.dim_class, p.first_year, p.last_year)


def rejected_flow_summary(spark, input_dir, warehouse=None) -> DataFrame:
    """Rows and area of staged flows lost to each unmatched label, per municipality and period."""
    w = _warehouse(spark, input_dir, DEFAULT, warehouse)
    return M.rejected_flow_summary(w.staging_transition, w.dim_class)
