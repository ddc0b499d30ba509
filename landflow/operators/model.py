"""Dimensional modelling: municipality and class dimensions, peer groups, facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.functions import deepest_label
from landflow.operators.ordering import exclusive_prefix
from landflow.sources.shared import materialize
from landflow.schemas import (
    AREA,
    CLASS_LEVELS,
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
    conform,
)
from landflow.sources.raw import scope_rows

# Largest class dimension accepted. A class dimension is a legend (tens of classes);
# the bound is checked when the dimension is built, so class lookups are broadcast.
MAX_CLASSES = 100_000


class ModelError(ValueError):
    """A modelling rule is violated (missing anchor, unresolved folder, ...)."""


def distinct_on(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the row with the smallest ``order`` tuple.

    Nulls sort first and strings in binary order. Runs as a hash aggregate of
    ``min(struct(...))``, with a map-side partial aggregate, so a key held by many
    rows is reduced before the shuffle.
    """
    rest = [c for c in order if c not in key]
    picked = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick.{c}").alias(c) for c in rest])


def dedupe_municipalities(staging_population: DataFrame) -> DataFrame:
    """One row per geocode; among different rows the smallest (municipality, state, population)."""
    return distinct_on(
        staging_population.where(F.col("geocode").isNotNull()),
        ["geocode"],
        ["municipality", "state", "population"],
    )


def anchor_population(dim: DataFrame, anchor: int) -> int:
    """The anchor's population; a missing anchor is an error."""
    rows = dim.where(F.col("geocode") == anchor).select("population").limit(2).collect()
    if not rows:
        raise ModelError(f"anchor geocode {anchor} is not in the municipality dimension")
    return rows[0]["population"]


def nearest_peers(dim: DataFrame, anchor: int, k: int) -> DataFrame:
    """The ``k`` other municipalities with the closest population to the anchor's.

    Equal gaps go to the smaller geocode. Planned as a top-k (each task keeps its
    own best ``k`` rows), so no task sees more than ``k`` rows per input partition.
    Returns ``peer_rank, geocode, municipality, population, population_gap``.
    """
    pop = anchor_population(dim, anchor)
    gap = F.abs(F.col("population").cast(T.LongType()) - F.lit(pop).cast(T.LongType()))
    top = (
        dim.where(F.col("geocode") != anchor)
        .select("geocode", "municipality", "population", gap.alias("population_gap"))
        .orderBy(F.col("population_gap").asc(), F.col("geocode").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("population_gap").asc(), F.col("geocode").asc())
    return top.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("peer_rank"),
        "geocode",
        "municipality",
        "population",
        "population_gap",
    )


def nearest_peers_all(dim: DataFrame, k: int) -> DataFrame:
    """For every geocode, its ``k`` nearest other geocodes by population.

    In one dimension, the ``k`` nearest rows of ``g`` take their populations from
    the ``k`` distinct population values just below and just above ``g``'s own
    value (and that value itself), and from each such value only its ``k + 1``
    smallest geocodes can be chosen. So each geocode is compared with at most
    ``(2k + 1)(k + 1)`` candidates, found by position in the sorted distinct values,
    instead of with every other geocode. Returns
    ``geocode, peer_rank, peer_geocode, population_gap``.
    """
    base = dim.select("geocode", "population").where(
        F.col("geocode").isNotNull() & F.col("population").isNotNull()
    )
    # The k + 1 smallest geocodes of each population value; the group limit runs
    # before the shuffle, so a value shared by many rows is cut early.
    per_value = Window.partitionBy("population").orderBy("geocode")
    smallest = base.withColumn("_r", F.row_number().over(per_value)).where(F.col("_r") <= k + 1).drop("_r")
    values = base.select("population").distinct()
    # Read by both position joins below: computed once.
    positioned = materialize(exclusive_prefix(values, ["population"], out="vpos"))

    own = base.join(positioned, "population").select(
        F.col("geocode").alias("g"),
        F.col("population").alias("g_pop"),
        F.explode(F.sequence(F.col("vpos") - k, F.col("vpos") + k)).alias("vpos"),
    )
    candidate_values = own.join(positioned, "vpos").select("g", "g_pop", F.col("population").alias("c_pop"))
    candidates = candidate_values.join(
        smallest.select(F.col("population").alias("c_pop"), F.col("geocode").alias("peer_geocode")),
        "c_pop",
    ).where(F.col("peer_geocode") != F.col("g"))
    gap = F.abs(F.col("g_pop").cast(T.LongType()) - F.col("c_pop").cast(T.LongType()))
    w = Window.partitionBy("g").orderBy(F.col("population_gap").asc(), F.col("peer_geocode").asc())
    ranked = candidates.select("g", "peer_geocode", gap.alias("population_gap")).withColumn(
        "peer_rank", F.row_number().over(w)
    )
    return ranked.where(F.col("peer_rank") <= k).select(
        F.col("g").cast(T.IntegerType()).alias("geocode"),
        F.col("peer_rank").cast(T.IntegerType()).alias("peer_rank"),
        F.col("peer_geocode").cast(T.IntegerType()).alias("peer_geocode"),
        F.col("population_gap").cast(T.LongType()).alias("population_gap"),
    )


def flag_members(dim: DataFrame, anchor: int, peers: DataFrame) -> DataFrame:
    """``is_comparison_group`` true for the anchor and its peers, false elsewhere.

    ``peers`` holds at most ``k`` rows (a top-k), so it is broadcast.
    """
    members = peers.select("geocode").union(dim.sparkSession.createDataFrame([(anchor,)], "geocode int"))
    members = F.broadcast(members.distinct().withColumn("_member", F.lit(True)))
    flagged = dim.join(members, "geocode", "left").withColumn(
        "is_comparison_group", F.coalesce(F.col("_member"), F.lit(False))
    )
    return conform(flagged, DIM_MUNICIPALITY)


def build_dim_municipality(staging_population: DataFrame, anchor: int, k: int) -> DataFrame:
    """The municipality dimension with the comparison group flagged."""
    dim = dedupe_municipalities(staging_population)
    peers = nearest_peers(dim, anchor, k)
    return flag_members(dim, anchor, peers)


def class_paths(rows: DataFrame) -> DataFrame:
    """One row per class name (deepest level) with its smallest level path.

    ``rows`` is any table with the five level columns: the staged coverage, or the
    coverage sheet itself, which has the same paths and is cheaper to scan.
    """
    paths = rows.select(*CLASS_LEVELS).distinct().withColumn("class_name_en", deepest_label())
    return distinct_on(paths, ["class_name_en"], CLASS_LEVELS)


def translate_labels(classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``class_name_pt`` from an exact English-name lookup; unmapped names get null."""
    lookup = labels.select("class_name_en", "class_name_pt").dropDuplicates(["class_name_en"])
    return classes.join(lookup, "class_name_en", "left")


def surrogate_keys(classes: DataFrame, start: int = 1, order: str = "class_name_en", out: str = "class_id",
                   count: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending binary order of ``order``.

    ``count`` may pass a known row count (or an upper bound of it), which saves the
    counting pass of the distributed numbering.
    """
    numbered = exclusive_prefix(classes, [order], out="_pos", count=count)
    return numbered.withColumn(out, (F.col("_pos") + F.lit(start)).cast(T.IntegerType())).drop("_pos")


def build_dim_class_from_paths(paths: DataFrame, labels: DataFrame) -> DataFrame:
    """The class dimension from one-path-per-name rows (see :func:`class_paths`).

    A class legend is bounded (:data:`MAX_CLASSES`), so it is numbered in one range;
    :func:`check_class_bound` verifies the bound on the built dimension, which is
    what lets every class lookup be broadcast.
    """
    return conform(surrogate_keys(translate_labels(paths, labels), count=MAX_CLASSES), DIM_CLASS)


def check_class_bound(dim_class: DataFrame) -> DataFrame:
    """Fail when the class dimension has more than :data:`MAX_CLASSES` rows."""
    n = dim_class.limit(MAX_CLASSES + 1).count()
    if n > MAX_CLASSES:
        raise ModelError(f"more than {MAX_CLASSES} class names: not a class legend")
    return dim_class


def build_dim_class(staging_coverage: DataFrame, labels: DataFrame) -> DataFrame:
    """The class dimension: deepest names, their paths, flow labels and integer ids."""
    return check_class_bound(materialize(build_dim_class_from_paths(class_paths(staging_coverage), labels)))


def assign_class_ids_incremental(existing: DataFrame, derived: DataFrame) -> DataFrame:
    """Keep ``existing`` rows as they are; number new class names after its largest id."""
    top = existing.agg(F.max("class_id").alias("m")).collect()[0]["m"] or 0
    new = derived.join(existing.select("class_name_en"), "class_name_en", "left_anti")
    numbered = surrogate_keys(new.drop("class_id") if "class_id" in new.columns else new, start=top + 1)
    return conform(existing, DIM_CLASS).unionByName(conform(numbered, DIM_CLASS))


def insert_if_absent(existing: DataFrame, staging_population: DataFrame) -> DataFrame:
    """Add the geocodes of a new batch that the dimension lacks; never update a row.

    New rows are chosen as the dimension build chooses them and are not flagged.
    """
    incoming = dedupe_municipalities(staging_population)
    new = incoming.join(existing.select("geocode"), "geocode", "left_anti").withColumn(
        "is_comparison_group", F.lit(False)
    )
    return conform(existing, DIM_MUNICIPALITY).unionByName(conform(new, DIM_MUNICIPALITY))


def class_lookup(dim_class: DataFrame, name_col: str) -> DataFrame:
    """``(name, class_id)`` pairs for joining facts by name, broadcast (bounded legend)."""
    return F.broadcast(dim_class.where(F.col(name_col).isNotNull()).select(name_col, "class_id"))


def coverage_orphans(staging_coverage: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """Staged coverage rows whose geocode is not in the municipality dimension."""
    return staging_coverage.join(dim_municipality.select("geocode"), "geocode", "left_anti")


def build_fact_coverage(staging_coverage: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """Stocks by class id; orphan geocodes are left out and rows on one key are summed."""
    lookup = class_lookup(dim_class, "class_name_en")
    kept = staging_coverage.join(dim_municipality.select("geocode"), "geocode", "left_semi")
    joined = kept.withColumn("class_name_en", deepest_label()).join(lookup, "class_name_en")
    fact = joined.groupBy("geocode", "class_id", "year").agg(F.sum("area_ha").cast(AREA).alias("area_ha"))
    return conform(fact, FACT_COVERAGE)


def _resolve_flow_labels(staging_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    lookup = class_lookup(dim_class, "class_name_pt")
    src = lookup.select(F.col("class_name_pt").alias("class_from"), F.col("class_id").alias("class_id_from"))
    dst = lookup.select(F.col("class_name_pt").alias("class_to"), F.col("class_id").alias("class_id_to"))
    return staging_transition.join(src, "class_from", "left").join(dst, "class_to", "left")


def build_fact_transition(staging_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Flows by class ids: both labels resolved exactly, self-flows kept, summed per key."""
    resolved = _resolve_flow_labels(staging_transition, dim_class).where(
        F.col("class_id_from").isNotNull() & F.col("class_id_to").isNotNull()
    )
    fact = resolved.groupBy("geocode", "class_id_from", "class_id_to", "period").agg(
        F.sum("area_ha").cast(AREA).alias("area_ha")
    )
    return conform(fact, FACT_TRANSITION)


def rejected_flows(staging_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Staged flows the fact drops, with the side that failed: origin, destination or both."""
    resolved = _resolve_flow_labels(staging_transition, dim_class)
    miss_from = F.col("class_id_from").isNull()
    miss_to = F.col("class_id_to").isNull()
    reason = (
        F.when(miss_from & miss_to, F.lit("both"))
        .when(miss_from, F.lit("origin"))
        .otherwise(F.lit("destination"))
    )
    return resolved.where(miss_from | miss_to).select(
        "geocode", "period", "class_from", "class_to", F.col("area_ha").cast(AREA).alias("area_ha"), reason.alias("reason")
    )


def resolve_scope_geocodes(export_scope: DataFrame, dim_municipality: DataFrame, slugs: DataFrame | None = None) -> DataFrame:
    """Each export folder's geocode, by exact name within its state.

    A slug with no match, or with two different matches, fails the job and names
    the slug (raised inside the tasks, so no separate pass is needed). ``slugs``
    optionally limits the check to the folders that have files.
    """
    scope = scope_rows(export_scope).select("slug", "municipality", "uf")
    if slugs is not None:
        scope = scope.join(slugs.select("slug").distinct(), "slug", "left_semi")
    names = dim_municipality.select(
        F.col("municipality"), F.col("state").alias("uf"), F.col("geocode")
    )
    matched = scope.join(names, ["municipality", "uf"], "left").groupBy("slug").agg(
        F.count_distinct("geocode").alias("_n"), F.min("geocode").alias("_g")
    )
    geocode = (
        F.when(F.col("_n") == 1, F.col("_g"))
        .when(F.col("_n") == 0, F.raise_error(F.concat(F.lit("export folder has no municipality: "), F.col("slug"))))
        .otherwise(F.raise_error(F.concat(F.lit("export folder matches several municipalities: "), F.col("slug"))))
    )
    return matched.select("slug", geocode.cast(T.IntegerType()).alias("geocode"))


def rejected_flow_summary(staging_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Rejected flows per geocode, period and unmatched label: rows and area lost.

    A row rejected on both sides counts once for each unmatched label, under side
    ``origin`` or ``destination``; the area shows how much each label removes from
    the analyses.
    """
    rejected = rejected_flows(staging_transition, dim_class)
    sides = rejected.select(
        "geocode",
        "period",
        "area_ha",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("side"), F.col("class_from").alias("label"),
                         F.col("reason").isin("origin", "both").alias("hit")),
                F.struct(F.lit("destination").alias("side"), F.col("class_to").alias("label"),
                         F.col("reason").isin("destination", "both").alias("hit")),
            )
        ).alias("s"),
    ).where(F.col("s.hit"))
    return sides.groupBy("geocode", "period", F.col("s.label").alias("label"), F.col("s.side").alias("side")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.sum("area_ha").cast(T.DecimalType(30, 6)).alias("area_ha"),
    )
