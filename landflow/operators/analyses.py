"""The analyses of stocks and flows over the warehouse.

Every function takes the warehouse tables as DataFrames and returns a lazy
DataFrame; most have a single-anchor form and an ``*_all`` form that answers for
every municipality in the same job. Class joins use the broadcast class lookups;
municipality joins are left to the planner, since that dimension grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.functions import pct_1dp
from landflow.operators.ordering import global_rank
from landflow.schemas import AREA, AREA_SUM


# The class dimension is a legend whose size is checked when it is built (see
# landflow.operators.model.MAX_CLASSES), so class lookups are always broadcast.


def _classes(dim_class: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(dim_class.select("class_id", *cols))


def _class_ids(dim_class: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    return F.broadcast(dim_class.where(F.col(col).isin(list(names))).select("class_id", col))


def _named_flows(fact_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Flows with both ends labelled: adds ``origin_class`` and ``destination_class``."""
    names = _classes(dim_class, "class_name_pt")
    src = names.select(F.col("class_id").alias("class_id_from"), F.col("class_name_pt").alias("origin_class"))
    dst = names.select(F.col("class_id").alias("class_id_to"), F.col("class_name_pt").alias("destination_class"))
    return fact_transition.join(src, "class_id_from").join(dst, "class_id_to")


# --- stocks -----------------------------------------------------------------------


def class_series_all(fact_coverage: DataFrame, dim_class: DataFrame, target_en: str) -> DataFrame:
    """Every municipality's yearly stock of one class: ``geocode, year, area_ha``."""
    target = _class_ids(dim_class, "class_name_en", [target_en])
    return fact_coverage.join(target.select("class_id"), "class_id", "left_semi").select(
        "geocode", "year", "area_ha"
    )


def class_series(fact_coverage: DataFrame, dim_class: DataFrame, anchor: int, target_en: str) -> DataFrame:
    """One municipality's yearly stock of one class, by year."""
    rows = class_series_all(fact_coverage.where(F.col("geocode") == anchor), dim_class, target_en)
    return rows.select("year", "area_ha").orderBy("year")


def growth_from_baseline_all(
    fact_coverage: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, target_en: str
) -> DataFrame:
    """Growth in percent against each geocode's earliest year in the fact.

    ``100 * (x - x0) / x0``, exact and rounded half away from zero to one decimal;
    null when ``x0`` is 0. One window per geocode (at most one row per year).
    """
    series = class_series_all(fact_coverage, dim_class, target_en)
    w = Window.partitionBy("geocode").orderBy("year")
    x0 = F.first("area_ha").over(w)
    growth = series.withColumn("growth_pct", pct_1dp(F.col("area_ha") - x0, x0))
    names = dim_municipality.select("geocode", "municipality")
    return growth.join(names, "geocode", "left").select(
        "geocode", "municipality", "year", "area_ha", "growth_pct"
    )


def growth_from_baseline(
    fact_coverage: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, target_en: str
) -> DataFrame:
    """Growth of the comparison-group municipalities, ordered by name and year."""
    members = dim_municipality.where(F.col("is_comparison_group")).select("geocode")
    rows = growth_from_baseline_all(
        fact_coverage.join(F.broadcast(members), "geocode", "left_semi"),
        dim_class,
        dim_municipality,
        target_en,
    )
    return rows.select("municipality", "year", "area_ha", "growth_pct").orderBy("municipality", "year")


def composition_over_time_all(fact_coverage: DataFrame, dim_class: DataFrame, classes_en: Sequence[str]) -> DataFrame:
    """Stocks of a class subset, not aggregated, named by the flow label."""
    subset = _class_ids(dim_class, "class_name_en", classes_en).join(
        dim_class.select("class_id", "class_name_pt"), "class_id"
    )
    return fact_coverage.join(F.broadcast(subset), "class_id").select(
        "geocode", F.col("class_name_pt").alias("class_name"), "year", "area_ha"
    )


def composition_over_time(fact_coverage: DataFrame, dim_class: DataFrame, anchor: int, classes_en: Sequence[str]) -> DataFrame:
    rows = composition_over_time_all(fact_coverage.where(F.col("geocode") == anchor), dim_class, classes_en)
    return rows.select("class_name", "year", "area_ha").orderBy("class_name", "year")


# --- flows ------------------------------------------------------------------------


def inflows_by_origin_all(fact_transition: DataFrame, dim_class: DataFrame, target_pt: str) -> DataFrame:
    """Gross flow into the target from every other class: ``geocode, period, origin_class, area_ha``."""
    target = _class_ids(dim_class, "class_name_pt", [target_pt]).select(F.col("class_id").alias("class_id_to"))
    names = _classes(dim_class, "class_name_pt").select(
        F.col("class_id").alias("class_id_from"), F.col("class_name_pt").alias("origin_class")
    )
    flows = (
        fact_transition.join(target, "class_id_to", "left_semi")
        .join(names, "class_id_from")
        .where(F.col("origin_class") != F.lit(target_pt))
    )
    return flows.groupBy("geocode", "period", "origin_class").agg(
        F.sum("area_ha").cast(AREA_SUM).alias("area_ha")
    )


def inflows_by_origin(fact_transition: DataFrame, dim_class: DataFrame, anchor: int, target_pt: str) -> DataFrame:
    rows = inflows_by_origin_all(fact_transition.where(F.col("geocode") == anchor), dim_class, target_pt)
    return rows.select("period", "origin_class", "area_ha").orderBy(
        F.col("period").asc(), F.col("area_ha").desc(), F.col("origin_class").asc()
    )


def _share_columns(origin_pt: str):
    from_origin = F.sum(F.when(F.col("origin_class") == F.lit(origin_pt), F.col("area_ha")))
    return [
        from_origin.cast(AREA_SUM).alias("pastagem_ha"),
        F.sum("area_ha").cast(AREA_SUM).alias("total_ha"),
    ]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("pastagem_pct", pct_1dp(F.col("pastagem_ha"), F.col("total_ha")))


def origin_share_by_period(inflows: DataFrame, origin_pt: str) -> DataFrame:
    """Per period of an inflow result: the origin's amount, the total and the share."""
    shares = inflows.groupBy("period").agg(*_share_columns(origin_pt))
    return _with_pct(shares).select("period", "pastagem_ha", "total_ha", "pastagem_pct")


def origin_share_all(fact_transition: DataFrame, dim_class: DataFrame, target_pt: str, origin_pt: str) -> DataFrame:
    """The origin's share of target inflow per geocode and period with any inflow."""
    inflows = inflows_by_origin_all(fact_transition, dim_class, target_pt)
    shares = inflows.groupBy("geocode", "period").agg(*_share_columns(origin_pt))
    return _with_pct(shares).select("geocode", "period", "pastagem_ha", "total_ha", "pastagem_pct")


def origin_share_by_entity(
    fact_transition: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, target_pt: str, origin_pt: str
) -> DataFrame:
    """:func:`origin_share_all` for the comparison group, named by municipality."""
    members = dim_municipality.where(F.col("is_comparison_group")).select("geocode", "municipality")
    flows = fact_transition.join(F.broadcast(members.select("geocode")), "geocode", "left_semi")
    shares = origin_share_all(flows, dim_class, target_pt, origin_pt)
    return shares.join(F.broadcast(members), "geocode").select(
        "municipality", "period", "pastagem_ha", "total_ha", "pastagem_pct"
    )


def flow_totals_all(fact_transition: DataFrame, dim_class: DataFrame, origin_pt: str, target_pt: str) -> DataFrame:
    """Total flow from the origin into the target over all periods, per geocode."""
    src = _class_ids(dim_class, "class_name_pt", [origin_pt]).select(F.col("class_id").alias("class_id_from"))
    dst = _class_ids(dim_class, "class_name_pt", [target_pt]).select(F.col("class_id").alias("class_id_to"))
    flows = fact_transition.join(src, "class_id_from", "left_semi").join(dst, "class_id_to", "left_semi")
    return flows.groupBy("geocode").agg(F.sum("area_ha").cast(AREA_SUM).alias("pastagem_to_urban_ha"))


def rank_by_flow_all(
    fact_transition: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, origin_pt: str, target_pt: str
) -> DataFrame:
    """Every geocode with the flow, ranked by its total (ties share a rank, with a gap).

    The rank is computed over distinct totals in contiguous ranges, not in one task.
    """
    totals = flow_totals_all(fact_transition, dim_class, origin_pt, target_pt)
    ranked = global_rank(totals, "pastagem_to_urban_ha", out="rank_absoluto")
    names = dim_municipality.select("geocode", "municipality")
    return ranked.join(names, "geocode", "left").select(
        "geocode", "municipality", "pastagem_to_urban_ha", "rank_absoluto"
    )


def rank_by_flow(
    fact_transition: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, origin_pt: str, target_pt: str
) -> DataFrame:
    """The comparison group ranked by total flow; a ``k + 1``-row window."""
    members = dim_municipality.where(F.col("is_comparison_group")).select("geocode", "municipality")
    flows = fact_transition.join(F.broadcast(members.select("geocode")), "geocode", "left_semi")
    totals = flow_totals_all(flows, dim_class, origin_pt, target_pt).join(F.broadcast(members), "geocode")
    w = Window.orderBy(F.col("pastagem_to_urban_ha").desc())
    return totals.select(
        "municipality",
        "pastagem_to_urban_ha",
        F.rank().over(w).cast(T.LongType()).alias("rank_absoluto"),
    )


def flows_within_subset_all(fact_transition: DataFrame, dim_class: DataFrame, classes_pt: Sequence[str]) -> DataFrame:
    """Directed flows with both ends in a class subset and different ends, summed."""
    subset = _class_ids(dim_class, "class_name_pt", classes_pt)
    src = subset.select(F.col("class_id").alias("class_id_from"), F.col("class_name_pt").alias("origin_class"))
    dst = subset.select(F.col("class_id").alias("class_id_to"), F.col("class_name_pt").alias("destination_class"))
    flows = fact_transition.join(src, "class_id_from").join(dst, "class_id_to").where(
        F.col("origin_class") != F.col("destination_class")
    )
    return flows.groupBy("geocode", "period", "origin_class", "destination_class").agg(
        F.sum("area_ha").cast(AREA_SUM).alias("area_ha")
    )


def flows_within_subset(fact_transition: DataFrame, dim_class: DataFrame, anchor: int, classes_pt: Sequence[str]) -> DataFrame:
    rows = flows_within_subset_all(fact_transition.where(F.col("geocode") == anchor), dim_class, classes_pt)
    return rows.select("period", "origin_class", "destination_class", "area_ha").orderBy(
        F.col("period").asc(), F.col("area_ha").desc(), "origin_class", "destination_class"
    )


def net_flow_by_class(fact_transition: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Inflow, outflow and net change of every class per geocode and period.

    Each flow row is emitted once for its destination (inflow) and once for its
    origin (outflow), so one aggregation gives both; self-flows count as presence only.
    """
    zero = F.lit(0).cast(AREA)
    moved = F.when(F.col("class_id_from") != F.col("class_id_to"), F.col("area_ha")).otherwise(zero)
    sides = fact_transition.select(
        "geocode",
        "period",
        F.explode(
            F.array(
                F.struct(F.col("class_id_to").alias("class_id"), moved.alias("inflow"), zero.alias("outflow")),
                F.struct(F.col("class_id_from").alias("class_id"), zero.alias("inflow"), moved.alias("outflow")),
            )
        ).alias("s"),
    ).select("geocode", "period", "s.class_id", "s.inflow", "s.outflow")
    sums = sides.groupBy("geocode", "period", "class_id").agg(
        F.sum("inflow").cast(AREA_SUM).alias("inflow_ha"), F.sum("outflow").cast(AREA_SUM).alias("outflow_ha")
    )
    names = _classes(dim_class, "class_name_pt")
    return sums.join(names, "class_id").select(
        "geocode",
        "period",
        F.col("class_name_pt").alias("class_name"),
        "inflow_ha",
        "outflow_ha",
        (F.col("inflow_ha") - F.col("outflow_ha")).alias("net_ha"),
    )


def flows_named(fact_transition: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """The labelled flow matrix per geocode and period, self-flows included."""
    named = _named_flows(fact_transition, dim_class)
    names = dim_municipality.select("geocode", "municipality")
    return named.join(names, "geocode", "left").select(
        "geocode", "municipality", "period", "origin_class", "destination_class", "area_ha"
    )


# --- peer groups around every anchor ------------------------------------------------


def peer_groups(peers_all: DataFrame, dim_municipality: DataFrame) -> DataFrame:
    """Every anchor's group: itself with rank 0 plus its peers with ranks 1..k."""
    own = dim_municipality.select(
        F.col("geocode").alias("anchor_geocode"),
        F.col("geocode").alias("member_geocode"),
        F.lit(0).cast(T.IntegerType()).alias("peer_rank"),
    )
    others = peers_all.select(
        F.col("geocode").alias("anchor_geocode"),
        F.col("peer_geocode").alias("member_geocode"),
        "peer_rank",
    )
    return own.unionByName(others)


def growth_comparison_all_anchors(groups: DataFrame, growth_all: DataFrame) -> DataFrame:
    """Each anchor's group members' growth rows; a member is in at most ~2k groups."""
    growth = growth_all.select(F.col("geocode").alias("member_geocode"), "year", "area_ha", "growth_pct")
    return groups.join(growth, "member_geocode").select(
        "anchor_geocode", "member_geocode", "peer_rank", "year", "area_ha", "growth_pct"
    )


def rank_by_flow_all_anchors(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Rank each anchor's group members by total flow, within the group only."""
    sums = totals.select(F.col("geocode").alias("member_geocode"), "pastagem_to_urban_ha")
    joined = groups.join(sums, "member_geocode")
    w = Window.partitionBy("anchor_geocode").orderBy(F.col("pastagem_to_urban_ha").desc())
    return joined.select(
        "anchor_geocode",
        "member_geocode",
        "pastagem_to_urban_ha",
        F.rank().over(w).cast(T.LongType()).alias("rank_absoluto"),
    )


# --- change over the whole series -----------------------------------------------------


def stock_change_by_class(fact_coverage: DataFrame, dim_class: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Stock of every class in the first and last year, its change and percent change.

    One row per geocode and class with a stock row in either year; a missing year
    gives a null area and a null change. The percentage is exact and rounded half
    away from zero to one decimal; null when the first-year stock is 0 or missing.
    """
    ends = fact_coverage.where(F.col("year").isin(first_year, last_year)).groupBy("geocode", "class_id").agg(
        F.sum(F.when(F.col("year") == first_year, F.col("area_ha"))).cast(AREA).alias("area_first_ha"),
        F.sum(F.when(F.col("year") == last_year, F.col("area_ha"))).cast(AREA).alias("area_last_ha"),
    )
    change = (F.col("area_last_ha") - F.col("area_first_ha")).alias("change_ha")
    names = _classes(dim_class, "class_name_en")
    return ends.join(names, "class_id").select(
        "geocode",
        "class_name_en",
        "area_first_ha",
        "area_last_ha",
        change,
        pct_1dp(F.col("area_last_ha") - F.col("area_first_ha"), F.col("area_first_ha")).alias("change_pct"),
    )
