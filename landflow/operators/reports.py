"""Reports that put stocks and flows of whole municipalities, states and class groups side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.config import STANDARD_PERIODS, year_columns
from landflow.functions import pct_1dp
from landflow.operators import analyses as A
from landflow.operators.trusted import _hectares
from landflow.schemas import AREA, AREA_SUM, CLASS_LEVELS
from landflow.sources.coverage import _micro

DIFFERENCE = T.DecimalType(31, 6)


def largest(value: str, label: str) -> Column:
    """Aggregate: ``value`` and ``label`` of the row with the largest value; on a tie, that of the smallest label."""
    return F.min_by(F.struct(value, label), F.struct(-F.col(value), F.col(label)))


def stocks_by_level(sheet: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """``geocode, year, level, class_name, area_ha, share_pct``: yearly stocks of every class at every level.

    Each row of the sheet counts at all its levels at once, and for its municipality's total. A
    null level gives no row; an empty name is a name. The share is null where the total is 0.
    """
    years = list(years or year_columns())
    whole = F.struct(F.lit(-1).alias("level"), F.lit("").alias("class_name"))
    levels = F.array(whole, *[F.struct(F.lit(i).alias("level"), F.col(c).alias("class_name")) for i, c in enumerate(CLASS_LEVELS)])
    rows = sheet.select(F.col("geocode").cast("int").alias("geocode"), F.explode(levels).alias("l"), *[_micro(y).alias(y) for y in years])
    sums = rows.where("l.class_name is not null").groupBy("geocode", "l.level", "l.class_name").agg(
        *[F.coalesce(F.sum(y), F.lit(0)).alias(y) for y in years])
    # After the sum a municipality has one row for each of its classes, so it fits a window.
    wide = sums.select("geocode", "level", "class_name", F.array(*years).alias("areas")).withColumn(
        "totals", F.max(F.when(F.col("level") == -1, F.col("areas"))).over(Window.partitionBy("geocode")))
    each = F.explode(F.arrays_zip(F.array(*[F.lit(int(y[1:])) for y in years]).alias("year"), "areas", "totals")).alias("y")
    area, total = _hectares(F.col("y.areas")), _hectares(F.col("y.totals"))
    return wide.where("level >= 0").select("geocode", each, "level", "class_name").select(
        "geocode", "y.year", "level", "class_name", area.alias("area_ha"), pct_1dp(area, total).alias("share_pct"))


def expansion_report(
    fact_coverage: DataFrame, fact_transition: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, peers: DataFrame,
    target_en: str, target_pt: str, periods: Sequence[str] = STANDARD_PERIODS,
) -> DataFrame:
    """For every municipality with the target class: its growth, the land it mainly replaced, and its rank among peers.

    Growth runs from the first to the last year of the stock. ``group_rank`` is one more than the
    number of ``peers`` (``geocode``, ``peer_geocode``) that grew by a larger percentage.
    """
    ends = A.class_series_all(fact_coverage, dim_class, target_en).groupBy("geocode").agg(
        F.min_by("area_ha", "year").alias("first_ha"), F.max_by("area_ha", "year").alias("last_ha"))
    growth = ends.withColumn("growth_pct", pct_1dp(F.col("last_ha") - F.col("first_ha"), "first_ha"))
    inflows = A.inflows_by_origin_all(fact_transition.where(F.col("period").isin(list(periods))), dim_class, target_pt)
    origins = (inflows.groupBy("geocode", "origin_class").agg(F.sum("area_ha").cast(AREA_SUM).alias("area"))
               .groupBy("geocode").agg(largest("area", "origin_class").alias("main"), F.sum("area").cast(AREA_SUM).alias("total")))
    own, other = growth.select("geocode", "growth_pct"), growth.select(F.col("geocode").alias("peer_geocode"), F.col("growth_pct").alias("peer_pct"))
    ahead = (peers.select("geocode", "peer_geocode").join(own, "geocode").join(other, "peer_geocode")
             .groupBy("geocode").agg(F.count_if(F.col("peer_pct") > F.col("growth_pct")).alias("ahead")))
    return (growth.join(dim_municipality.select("geocode", "municipality"), "geocode", "left").join(origins, "geocode", "left")
            .join(ahead, "geocode", "left").select(
                "geocode", "municipality", F.col("first_ha").cast(AREA), F.col("last_ha").cast(AREA), "growth_pct",
                F.col("main.origin_class").alias("main_origin"), pct_1dp("main.area", "total").alias("main_origin_pct"),
                F.when(F.col("growth_pct").isNotNull(), 1 + F.coalesce("ahead", F.lit(0))).cast("long").alias("group_rank")))


def farming_report(
    stocks: DataFrame, flows: DataFrame, labels: DataFrame, farming_en: Sequence[str], first_year: int, last_year: int,
    periods: Sequence[str] = STANDARD_PERIODS, decade: int = 10,
) -> DataFrame:
    """For every municipality: the farm use that gained most land, its strongest decade, and the farm use it mainly replaced.

    ``stocks`` are trusted stocks, of which only complete ones count, and ``flows`` trusted
    flows. Classes without a stock in both end years are left out. Ties go to the smallest
    label, or the earliest decade.
    """
    farming = labels.where(F.col("class_name_en").isin(list(farming_en))).select(F.col("class_name_en").alias("class_name"), F.col("class_name_pt").alias("label"))
    # One row per year: the series of a class has at most as many entries as there are years.
    series = (stocks.where("complete").join(farming, "class_name").groupBy("geocode", "label")
              .agg(F.map_from_entries(F.collect_list(F.struct("year", "area_ha"))).alias("series")))
    gains = series.withColumn("gain", (F.col("series")[last_year] - F.col("series")[first_year]).cast(DIFFERENCE)).where("gain is not null")
    first = F.struct(-F.col("gain"), F.col("label"))
    winners = gains.groupBy("geocode").agg(F.min_by(F.struct("label", "gain", "series"), first).alias("w"))
    grown = F.transform(F.map_keys("w.series"), lambda y: F.struct(
        (F.col("w.series")[y] - F.col("w.series")[y + decade]).alias("less"), y.alias("year")))
    boom = F.array_min(F.filter(grown, lambda b: b["less"].isNotNull()))
    winners = winners.select(F.col("geocode").cast("int").alias("geocode"), F.col("w.label").alias("winner"), F.col("w.gain").alias("gain_ha"), boom.alias("boom"))
    names = farming.select(F.col("label").alias("class_from"))
    sources = (flows.where(F.col("period").isin(list(periods)) & (F.col("class_from") != F.col("class_to")))
               .join(names, "class_from", "left_semi").groupBy("geocode", F.col("class_to").alias("winner"), "class_from")
               .agg(F.sum("area_ha").cast(AREA_SUM).alias("area"))
               .groupBy("geocode", "winner").agg(largest("area", "class_from").alias("source")))
    return winners.join(sources, ["geocode", "winner"], "left").select(
        "geocode", "winner", "gain_ha", F.col("boom.year").alias("boom_start"), (-F.col("boom.less")).cast(DIFFERENCE).alias("boom_ha"),
        F.col("source.class_from").alias("main_source"), F.col("source.area").alias("source_ha"))


def land_accounts(flows: DataFrame, stocks: DataFrame, labels: DataFrame, municipalities: DataFrame, scoped: DataFrame) -> DataFrame:
    """Every state's land by period and class: opening, gained, lost and closing area, beside the mapped stock.

    ``flows`` and ``stocks`` are trusted ones; ``scoped`` holds the geocodes whose flows should
    be there, of which ``missing`` have none. ``mapped_ha`` is the stock at the end of the period,
    in the municipalities whose flows are counted.
    """
    states = municipalities.select("geocode", "state")
    pairs = (flows.groupBy("geocode", "period", "class_from", "class_to").agg(F.sum("area_ha").cast(AREA_SUM).alias("area"))
             .join(states, "geocode"))
    zero = F.lit(0).cast(AREA_SUM)
    moved = F.when(F.col("class_from") != F.col("class_to"), F.col("area")).otherwise(zero)
    side = lambda label, opening, lost, gained, closing: F.struct(
        F.col(label).alias("class_name"), opening.alias("opening"), gained.alias("gained"), lost.alias("lost"), closing.alias("closing"))
    sides = pairs.select("state", "period", F.explode(F.array(
        side("class_from", F.col("area"), moved, zero, zero), side("class_to", zero, zero, moved, F.col("area")))).alias("s"))
    accounts = sides.groupBy("state", "period", "s.class_name").agg(
        *[F.sum(f"s.{c}").cast(AREA_SUM).alias(f"{c}_ha") for c in ("opening", "gained", "lost", "closing")])
    present = pairs.select("state", "period", "geocode").distinct()
    counted = present.join(scoped.select("geocode").distinct().withColumn("scoped", F.lit(1)), "geocode", "left").groupBy("state", "period").agg(
        F.count("*").alias("municipalities"), F.count("scoped").alias("found"))
    wanted = scoped.select("geocode").distinct().join(states, "geocode").groupBy("state").agg(F.count("*").alias("wanted"))
    mapped = (present.withColumn("year", F.substring("period", -4, 4).try_cast("int"))
              .join(stocks.select(F.col("geocode").cast("int").alias("geocode"), "year", F.col("class_name").alias("class_name_en"), "area_ha"), ["geocode", "year"])
              .join(labels.select("class_name_en", F.col("class_name_pt").alias("class_name")), "class_name_en")
              .groupBy("state", "period", "class_name").agg(F.sum("area_ha").cast(AREA_SUM).alias("mapped_ha")))
    return (accounts.join(mapped, ["state", "period", "class_name"], "left").join(counted, ["state", "period"]).join(wanted, "state", "left")
            .select("state", "period", "class_name", "opening_ha", "gained_ha", "lost_ha", "closing_ha", "mapped_ha", "municipalities",
                    (F.coalesce("wanted", F.lit(0)) - F.col("found")).cast("long").alias("missing")))
