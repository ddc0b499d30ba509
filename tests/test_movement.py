"""Land followed through the periods, worked out by hand on invented flows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landflow.operators import movement

# Municipality 1 has all three periods, 2 lacks the second, 3 lacks the last. The flows are made up.
FLOWS = [
    (1, "1985-1995", "Forest", "Pasture", 40), (1, "1985-1995", "Forest", "Forest", 40), (1, "1985-1995", "Pasture", "Pasture", 20),
    (1, "1995-2005", "Pasture", "Urban", 15), (1, "1995-2005", "Pasture", "Pasture", 45), (1, "1995-2005", "Forest", "Forest", 40),
    (1, "2005-2015", "Urban", "Urban", 15), (1, "2005-2015", "Pasture", "Urban", 9), (1, "2005-2015", "Pasture", "Pasture", 36),
    (2, "1985-1995", "Forest", "Urban", 5),
    (2, "2005-2015", "Pasture", "Urban", 2), (2, "2005-2015", "Pasture", "Urban", 1), (2, "2005-2015", "Pasture", "Pasture", 7),
    (2, "2005-2015", "Urban", "Urban", 1), (2, "2005-2015", "Lake", "Urban", 0),
    (3, "1985-1995", "Forest", "Urban", 5),
]
PERIODS = ("1985-1995", "1995-2005", "2005-2015")


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame(FLOWS, "geocode int, period string, class_from string, class_to string, area_ha int").withColumn(
        "area_ha", F.col("area_ha").cast("decimal(20, 6)"))


def test_origins_pass_through_every_period(flows):
    rows = movement.trace_origins(flows, PERIODS, "Urban").collect()
    got = {(r.geocode, r.from_year, r.origin_class): (round(r.area_ha, 9), round(r.share_pct, 9)) for r in rows}
    # Of 1's pasture in 1995, 40 of 60 was forest. A quarter becomes urban, then a fifth of the rest: 15 + 9.
    assert got == {(1, 1985, "Forest"): (16, round(200 / 3, 9)), (1, 1985, "Pasture"): (8, round(100 / 3, 9)),
                   (2, 2005, "Pasture"): (3, 75), (2, 2005, "Urban"): (1, 25)}


def test_land_without_outgoing_flows_stays(flows):
    got = {(r.year, r.class_name): round(r.area_ha, 9) for r in movement.project_land_cover(flows.where("geocode = 2"), PERIODS[-1], 2).collect()}
    assert got == {(2015, "Urban"): 4, (2015, "Pasture"): 7, (2015, "Lake"): 0, (2025, "Urban"): 6.1, (2025, "Pasture"): 4.9,
                   (2025, "Lake"): 0, (2035, "Urban"): 7.57, (2035, "Pasture"): 3.43, (2035, "Lake"): 0}


def test_more_decades_leave_the_earlier_ones_and_the_total(flows):
    one, three = ({(r.geocode, r.year, r.class_name): r.area_ha for r in movement.project_land_cover(flows, PERIODS[0], n).collect()} for n in (1, 3))
    assert one == {k: v for k, v in three.items() if k[1] <= 2005}
    assert {round(sum(v for k, v in three.items() if k[:2] == (1, year)), 9) for year in (1995, 2005, 2015, 2025)} == {100}


def test_without_flows_there_is_nothing(flows):
    assert movement.trace_origins(flows.limit(0), PERIODS, "Urban").isEmpty()
    assert movement.project_land_cover(flows.limit(0), PERIODS[-1]).isEmpty()
