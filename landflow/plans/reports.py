"""Jobs on trusted stocks and flows, and reports on all municipalities, from the raw tables of one folder."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.config import DEFAULT, Params
from landflow.operators import lineage, model, movement, reports, trusted
from landflow.plans import warehouse as W
from landflow.sources import RawTables, TableStore, parse_flow_lines, read_raw, stage_transitions
from landflow.sources.shared import materialize

log = logging.getLogger(__name__)


class TrustedTables:
    """Trusted stocks and flows over the raw tables, each derived when it is first used."""

    def __init__(self, raw: RawTables, params: Params = DEFAULT, tolerance: float | None = None):
        self.raw, self.params = raw, params
        self.tolerance = params.reconcile_relative_tolerance if tolerance is None else tolerance
        self.warehouse = W.derive_warehouse(raw, params)

    @cached_property
    def exports(self) -> DataFrame:
        """Every export file of a scoped folder with its verdict; one row per file is written."""
        lines = self.raw.transition_lines
        files = W.scoped_files(lines, self.raw.export_scope, self.warehouse.dim_municipality).join(
            lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at")), "file_path")
        files = materialize(files)
        flows = parse_flow_lines(lines.join(files.select("file_path"), "file_path", "left_semi"))
        mapped = trusted.mapped_area(self.raw.coverage_sheet, self.params.year_columns)
        return materialize(trusted.judge_exports(flows, files, mapped, self.tolerance))

    @cached_property
    def flows(self) -> DataFrame:
        """One row per data line of the used files, under the period they belong to."""
        return stage_transitions(self.raw.transition_lines, self.exports.where("verdict = 'used'"))

    @cached_property
    def stocks(self) -> DataFrame:
        return trusted.trusted_stocks(self.raw.coverage_sheet, self.params.year_columns)


def trusted_flows(spark: SparkSession, input_dir: str, tolerance: float | None = None, store: TableStore | None = None) -> DataFrame:
    """Flows of one export per municipality and period; the files set aside become the table ``exports_set_aside``."""
    found = TrustedTables(read_raw(spark, input_dir), tolerance=tolerance)
    aside = found.exports.where("verdict <> 'used'")
    (store or W.default_store(spark, input_dir)).overwrite("exports_set_aside", aside)
    for row in aside.groupBy("verdict").count().collect():
        log.warning("%d export files are set aside as %s; see table exports_set_aside", row["count"], row["verdict"])
    return found.flows


def exports_set_aside(spark: SparkSession, input_dir: str, tolerance: float | None = None) -> DataFrame:
    """Export files that trusted flows leave out, with the reason and the areas that were compared."""
    return TrustedTables(read_raw(spark, input_dir), tolerance=tolerance).exports.where("verdict <> 'used'")


def trusted_stocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Yearly stocks with repeated rows counted once and gaps between known years filled."""
    return TrustedTables(read_raw(spark, input_dir)).stocks


def stocks_by_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Yearly stocks of every municipality at all levels of the class hierarchy."""
    return reports.stocks_by_level(read_raw(spark, input_dir).coverage_sheet)


def expansion_report(spark: SparkSession, input_dir: str, k: int | None = None, params: Params = DEFAULT,
                     warehouse: W.Warehouse | None = None) -> DataFrame:
    """Every municipality's urban growth, the land it mainly replaced, and its rank among its peers."""
    w = warehouse or W.derive_warehouse(read_raw(spark, input_dir), params)
    peers = model.nearest_peers_all(w.dim_municipality, params.k if k is None else k)
    return reports.expansion_report(w.fact_coverage, w.fact_transition, w.dim_class, w.dim_municipality, peers,
                                    params.target_en, params.target_pt, params.periods)


def farming_report(spark: SparkSession, input_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Every municipality's most successful farm use, its strongest decade, and the farm use it mainly replaced."""
    found = TrustedTables(read_raw(spark, input_dir), params)
    return reports.farming_report(found.stocks, found.flows, found.raw.class_labels, params.farming_en,
                                  params.first_year, params.last_year, params.periods)


def land_accounts(spark: SparkSession, input_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Every state's land by decade and class: what it started with, gained, lost and ended with."""
    found = TrustedTables(read_raw(spark, input_dir), params)
    dim = found.warehouse.dim_municipality
    scoped = model.resolve_scope_geocodes(found.raw.export_scope, dim)
    return reports.land_accounts(found.flows, found.stocks, found.raw.class_labels, dim, scoped)


def project_land_cover(spark: SparkSession, input_dir: str, decades: int = 3, params: Params = DEFAULT) -> DataFrame:
    """Every municipality's land classes in the coming decades, if land keeps changing as in the last one."""
    return movement.project_land_cover(TrustedTables(read_raw(spark, input_dir), params).flows, params.periods[-1], decades)


def trace_urban_origins(spark: SparkSession, input_dir: str, params: Params = DEFAULT) -> DataFrame:
    """What today's urban land was decades ago, followed through every decade between."""
    return movement.trace_origins(TrustedTables(read_raw(spark, input_dir), params).flows, params.periods, params.target_pt)


def trace_to_source(spark: SparkSession, input_dir: str, params: Params = DEFAULT, raw: RawTables | None = None) -> DataFrame:
    """The source rows behind every stock and flow of the warehouse."""
    raw = raw or read_raw(spark, input_dir)
    w = W.derive_warehouse(raw, params)
    files = materialize(W.scoped_files(raw.transition_lines, raw.export_scope, w.dim_municipality))
    return lineage.trace_stocks(raw.coverage_sheet, w.dim_class, w.dim_municipality, params.year_columns).unionByName(
        lineage.trace_flows(raw.transition_lines, files, w.dim_class))
