"""From the raw inputs to the star schema, lazily or as checked, versioned tables.

Dependency order: staged population, municipality dimension, staged coverage,
class dimension, stock fact, staged flows (their folders resolve through the
municipality dimension), flow fact.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.config import DEFAULT, Params
from landflow.operators import model, quality
from landflow.sources.shared import materialize
from landflow.sources.store import PendingWrite
from landflow.schemas import PRIMARY_KEYS, WAREHOUSE_TABLES
from landflow.sources import (
    RawTables,
    TableStore,
    missing_sources,
    path_columns,
    stage_coverage,
    stage_population,
    stage_transitions,
    work_dir,
)

log = logging.getLogger(__name__)

TABLE_ORDER = (
    "staging_population",
    "dim_municipality",
    "staging_coverage",
    "dim_class",
    "fact_coverage",
    "staging_transition",
    "fact_transition",
)


@dataclass(frozen=True)
class Warehouse:
    staging_population: DataFrame
    staging_coverage: DataFrame
    staging_transition: DataFrame
    dim_municipality: DataFrame
    dim_class: DataFrame
    fact_coverage: DataFrame
    fact_transition: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def scoped_files(lines: DataFrame, export_scope: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """One row per export file of a scoped folder: ``file_path, geocode, municipality, period``.

    The folder resolves to a geocode by exact name within its state; a scoped
    folder with files but no (or an ambiguous) municipality fails the job.
    """
    files = path_columns(lines, export_scope)
    resolved = model.resolve_scope_geocodes(export_scope, dim_municipality, slugs=files.select("slug"))
    return files.join(resolved, "slug").select("file_path", "geocode", "municipality", "period")


def stage_transitions_for_scope(lines: DataFrame, export_scope: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """``staging_transition`` for the scoped folders, geocodes resolved by exact name."""
    return stage_transitions(lines, scoped_files(lines, export_scope, dim_municipality))


class DerivedWarehouse:
    """The seven tables over the raw inputs, each derived when it is first used.

    An analysis thus reads only the raw tables that its own tables come from. The
    small tables that analyses reference several times (deduplicated municipalities,
    class legend, resolved export files) are written to the shared folder, so each
    reference is one scan. Their sizes follow the number of municipalities, classes
    and files, not the number of stock or flow rows.
    """

    def __init__(self, raw: RawTables, params: Params, stocks_of: int | None):
        self._raw, self._params, self._stocks_of = raw, params, stocks_of

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(Warehouse)}

    @cached_property
    def staging_population(self) -> DataFrame:
        return stage_population(self._raw.population_sheet, self._params.population_states)

    @cached_property
    def _municipalities(self) -> DataFrame:
        return materialize(model.dedupe_municipalities(self.staging_population))

    @cached_property
    def dim_municipality(self) -> DataFrame:
        peers = model.nearest_peers(self._municipalities, self._params.anchor, self._params.k)
        return model.flag_members(self._municipalities, self._params.anchor, peers)

    @cached_property
    def staging_coverage(self) -> DataFrame:
        sheet = self._raw.coverage_sheet
        if self._stocks_of is not None:
            sheet = sheet.where(F.col("geocode") == self._stocks_of)
        return stage_coverage(sheet, years=self._params.year_columns)

    @cached_property
    def dim_class(self) -> DataFrame:
        # Same level paths as the staged coverage, read from five sheet columns.
        paths = model.class_paths(self._raw.coverage_sheet)
        return model.check_class_bound(materialize(model.build_dim_class_from_paths(paths, self._raw.class_labels)))

    @cached_property
    def fact_coverage(self) -> DataFrame:
        return model.build_fact_coverage(self.staging_coverage, self.dim_class, self._municipalities)

    @cached_property
    def staging_transition(self) -> DataFrame:
        lines = self._raw.transition_lines
        return stage_transitions(lines, materialize(scoped_files(lines, self._raw.export_scope, self._municipalities)))

    @cached_property
    def fact_transition(self) -> DataFrame:
        return model.build_fact_transition(self.staging_transition, self.dim_class)


def derive_warehouse(raw: RawTables, params: Params = DEFAULT, stocks_of: int | None = None) -> DerivedWarehouse:
    """The seven tables as lazy DataFrames over the raw inputs, with no table writes.

    ``stocks_of`` limits the stocks to one geocode. The filter is on the sheet's own
    column, so the scan skips the other municipalities.
    """
    return DerivedWarehouse(raw, params, stocks_of)


def load_warehouse(store: TableStore) -> Warehouse:
    """The current versions of the seven tables in a store."""
    return Warehouse(**store.read_all(WAREHOUSE_TABLES))


def default_store(spark: SparkSession, input_dir: str, root: str | None = None) -> TableStore:
    """The store of one input folder, under the shared work folder."""
    if root:
        return TableStore(spark, root)
    digest = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_dir(spark)}/landflow-warehouse/{digest}")


def _check_table(store: TableStore, name: str, pending, extra: list[DataFrame] = ()) -> None:
    """Not-null, primary-key and ``extra`` checks on a staged version, in one job."""
    staged = store.read_pending(pending)
    verdicts = [
        quality.check_not_null(staged, name, quality.required_columns(name)).select(
            "passed", F.concat_ws(":", "table_name", "column_name").alias("what")
        )
    ]
    keys = PRIMARY_KEYS.get(name)
    if keys:
        duplicates = quality.check_unique(staged, keys).agg(F.count(F.lit(1)).alias("n"))
        verdicts.append(duplicates.select((F.col("n") == 0).alias("passed"), F.lit(f"{name}: key {keys}").alias("what")))
    verdicts.extend(v.select("passed", F.lit(name).alias("what")) for v in extra)
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    quality.raise_on_failures(out, f"check of {name} failed")


def flow_references(flows: DataFrame, dim_municipality: DataFrame, dim_class: DataFrame) -> list[DataFrame]:
    """Verdicts on the municipality and both classes of every flow."""
    return [quality.check_foreign_keys([
        ("fact_transition.geocode", flows, "geocode", dim_municipality, "geocode"),
        ("fact_transition.class_id_from", flows, "class_id_from", dim_class, "class_id"),
        ("fact_transition.class_id_to", flows, "class_id_to", dim_class, "class_id"),
    ]).select("passed")]


def _stage_checked(store: TableStore, name: str, df: DataFrame, extra=None) -> PendingWrite:
    """Write a version of one table and check it; nothing is current until it is committed."""
    pending = store.stage(name, df)
    _check_table(store, name, pending, extra(store.read_pending(pending)) if extra else [])
    return pending


def _write_checked(store: TableStore, name: str, df: DataFrame, extra=None) -> DataFrame:
    """Stage, check, then commit one table; returns the committed version."""
    pending = _stage_checked(store, name, df, extra)
    store.commit([pending])
    return store.read_pending(pending)


def build_warehouse(raw: RawTables, store: TableStore, params: Params = DEFAULT) -> DataFrame:
    """Write the seven tables in dependency order and make them current in one commit.

    Each table is written to a fresh version and read back for its key, not-null,
    foreign-key and class-name checks; later steps read that version. A failed check
    raises and leaves all previous versions current, so ids always agree between
    tables. Scoped folders without data become the table ``missing_sources``.
    Returns ``table_name, row_count``.
    """
    pending = []

    def write(name: str, df: DataFrame, extra=None) -> DataFrame:
        pending.append(_stage_checked(store, name, df, extra))
        return store.read_pending(pending[-1])

    staging_population = write(
        "staging_population", stage_population(raw.population_sheet, params.population_states)
    )

    dim_municipality = write(
        "dim_municipality", model.build_dim_municipality(staging_population, params.anchor, params.k)
    )

    staging_coverage = write(
        "staging_coverage", stage_coverage(raw.coverage_sheet, years=params.year_columns)
    )

    def class_names_unique(staged: DataFrame) -> list[DataFrame]:
        en = quality.check_unique(staged, ["class_name_en"]).agg(F.count(F.lit(1)).alias("n"))
        pt = quality.check_unique(staged.where(F.col("class_name_pt").isNotNull()), ["class_name_pt"]).agg(
            F.count(F.lit(1)).alias("n")
        )
        return [en.select((F.col("n") == 0).alias("passed")), pt.select((F.col("n") == 0).alias("passed"))]

    dim_class = write(
        "dim_class",
        model.build_dim_class_from_paths(model.class_paths(staging_coverage), raw.class_labels),
        class_names_unique,
    )

    orphans = model.coverage_orphans(staging_coverage, dim_municipality).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("geocode").alias("geocodes")
    ).collect()[0]
    if orphans["rows"]:
        log.warning("%d staged coverage rows (%d geocodes) have no municipality and are left out",
                    orphans["rows"], orphans["geocodes"])

    def coverage_refs(staged: DataFrame) -> list[DataFrame]:
        return [quality.check_foreign_keys([
            ("fact_coverage.geocode", staged, "geocode", dim_municipality, "geocode"),
            ("fact_coverage.class_id", staged, "class_id", dim_class, "class_id"),
        ]).select("passed")]

    fact_coverage = write(
        "fact_coverage", model.build_fact_coverage(staging_coverage, dim_class, dim_municipality), coverage_refs
    )

    pending.append(store.stage("missing_sources", missing_sources(raw.transition_lines, raw.export_scope)))
    missing = store.read_pending(pending[-1]).count()
    if missing:
        log.warning("%d scoped export folders have no data; see table missing_sources", missing)

    staging_transition = write(
        "staging_transition",
        stage_transitions_for_scope(raw.transition_lines, raw.export_scope, dim_municipality),
    )

    rejected = model.rejected_flows(staging_transition, dim_class).agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    if rejected:
        log.warning("%d staged flow rows have an unmapped label and are left out", rejected)

    write(
        "fact_transition", model.build_fact_transition(staging_transition, dim_class),
        lambda staged: flow_references(staged, dim_municipality, dim_class),
    )

    store.commit(pending)
    return row_counts(store)


def row_counts(store: TableStore, names=TABLE_ORDER) -> DataFrame:
    """``table_name, row_count`` of the current versions."""
    spark = store.spark
    counts = [(n, store.read(n).count()) for n in names]
    return spark.createDataFrame(counts, T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]))
