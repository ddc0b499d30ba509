"""Following land from class to class through the flow periods, backwards in time or into the future.

All classes of a municipality's flows count, also those without an entry in the class table.
Areas are doubles, since land is split in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landflow.sources.shared import materialize


def sum_flows(flows: DataFrame, periods: Sequence[str]) -> DataFrame:
    """``geocode, period, class_from, class_to, flow``: the flows of the given periods, repeated rows added up.

    It is read several times, so it is written once; its size follows the municipalities
    and pairs of classes, not the flow rows.
    """
    return materialize(flows.where(F.col("period").isin(list(periods))).groupBy("geocode", "period", "class_from", "class_to")
                       .agg(F.sum("area_ha").cast("double").alias("flow")))


def move_land(land: DataFrame, flows: DataFrame) -> DataFrame:
    """Move ``land`` through one period: each class passes on its area in proportion to its outgoing ``flows``.

    ``land`` has ``geocode, class_name, area_ha`` and any columns that tell its parts apart,
    which stay with them. A class without outgoing flows, or with a sum of 0, keeps its land.
    """
    sums = flows.groupBy("geocode", "class_from").agg(F.sum("flow").alias("outgoing")).where("outgoing <> 0")
    ways = flows.join(sums, ["geocode", "class_from"]).withColumnRenamed("class_from", "class_name")
    passed = F.when(F.col("outgoing").isNull(), F.col("area_ha")).otherwise(F.col("area_ha") * F.col("flow") / F.col("outgoing"))
    parts = [c for c in land.columns if c not in ("class_name", "area_ha")]
    return (land.join(ways.select("geocode", "class_name", "class_to", "flow", "outgoing"), ["geocode", "class_name"], "left")
            .groupBy(*parts, F.coalesce("class_to", "class_name").alias("class_name")).agg(F.sum(passed).alias("area_ha")))


def project_land_cover(flows: DataFrame, period: str, decades: int = 3) -> DataFrame:
    """``geocode, year, class_name, area_ha``: every class's land at the end of ``period`` and in the decades after.

    Land keeps changing as it did in that period. Every class found on either side of a
    municipality's flows has a row in each year, with 0 where it has no land. Each decade is
    written before the next one reads it, so the plan does not grow with their number.
    """
    pairs = sum_flows(flows, [period])
    sides = F.explode(F.array(F.struct(F.col("class_from").alias("class_name"), F.lit(0.0).alias("area_ha")),
                              F.struct(F.col("class_to").alias("class_name"), F.col("flow").alias("area_ha")))).alias("s")
    add_up = lambda rows: rows.groupBy("geocode", "class_name").agg(F.sum("area_ha").alias("area_ha"))
    land = [materialize(add_up(pairs.select("geocode", sides).select("geocode", "s.*")))]
    nothing = land[0].withColumn("area_ha", F.lit(0.0))
    for _ in range(decades):
        land.append(materialize(add_up(move_land(land[-1], pairs).select(*nothing.columns).unionByName(nothing))))
    end = int(period[-4:])
    years = [step.select("geocode", F.lit(end + 10 * i).alias("year"), "class_name", "area_ha") for i, step in enumerate(land)]
    return reduce(DataFrame.unionByName, years)


def trace_origins(flows: DataFrame, periods: Sequence[str], target: str) -> DataFrame:
    """``geocode, from_year, origin_class, area_ha, share_pct``: what the target class's land was at the start.

    A municipality starts at the earliest of the ``periods`` (in order of time) from which none is
    missing up to the last; one without the last period is left out. Land that was in the target
    from the start is an origin too.
    """
    pairs = sum_flows(flows, periods)
    here, named = F.collect_set("period"), F.array(*[F.lit(p) for p in periods])
    last_gap = F.greatest(F.lit(-1), *[F.when(~F.array_contains(here, p), i).otherwise(-1) for i, p in enumerate(periods)])
    starts = pairs.groupBy("geocode").agg(F.get(named, last_gap + 1).alias("period"))
    origin = F.col("class_from")
    opening = materialize(
        pairs.join(starts, ["geocode", "period"]).groupBy("geocode", F.substring("period", 1, 4).cast("int").alias("from_year"),
                                                          origin.alias("origin_class"), origin.alias("class_name")).agg(F.sum("flow").alias("area_ha")))
    land = opening.limit(0)
    for period in periods:
        begun = opening.where(F.col("from_year") == int(period[:4]))
        land = move_land(land.unionByName(begun), pairs.where(F.col("period") == period)).select(*opening.columns)
    whole = F.sum("area_ha").over(Window.partitionBy("geocode"))
    return land.where((F.col("class_name") == target) & (F.col("area_ha") > 0)).select(
        "geocode", "from_year", "origin_class", "area_ha", (100 * F.col("area_ha") / whole).alias("share_pct"))
