"""Changes to a published warehouse: seen by other sessions, refused as a whole, and never applied twice."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from landflow.operators.quality import CheckFailed
from landflow.plans import audit, jobs
from landflow.plans.warehouse import TABLE_ORDER, derive_warehouse
from landflow.sources import TableStore
from tests.fixture import PARAMS, raw_tables

PARENTS = {"geocode": ("dim_municipality", "geocode"), "class_id": ("dim_class", "class_id")}


def test_commits_are_read_once_and_those_of_others_are_seen(spark, scratch):
    store, other = TableStore(spark, scratch), TableStore(spark, scratch)
    assert store.version() == 0 and not store.has("t")
    other.overwrite("t", spark.range(3), tag="first")
    assert store.read("t").count() == 3 and store.has_tag("first")
    other.append("t", spark.range(2))
    assert store.read("t").count() == 5
    spark.sparkContext.setJobGroup("again", "")
    assert store.version() == other.version() and store.has("t") and not store.has_tag("second")
    other_jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("again")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(other_jobs) <= 1  # The other store reads its own last commit.


def test_a_month_is_audited_while_the_next_is_loaded(spark, scratch, monkeypatch):
    loading, audited = threading.Event(), []

    def months(*_):
        yield "2025-01", 1
        loading.set()
        yield "2025-02", 1

    monkeypatch.setattr(audit, "monthly_refreshes", months)
    monkeypatch.setattr(audit, "_audit", lambda store, month, *_: audited.append((month, loading.wait(20))), raising=False)
    assert audit.audit_refreshes(spark, "", TableStore(spark, scratch), PARAMS, raw_tables(spark)).isEmpty()
    assert audited == [("2025-01", True), ("2025-02", True)]


@pytest.fixture(scope="module")
def stocks(spark, tmp_path_factory):
    """A store with the stocks of two years, and the batch of the third."""
    w, store = derive_warehouse(raw_tables(spark), PARAMS), TableStore(spark, str(tmp_path_factory.mktemp("stocks")))
    store.commit([store.stage("dim_municipality", w.dim_municipality), store.stage("dim_class", w.dim_class),
                  store.stage("fact_coverage", w.fact_coverage.where("year < 2005"))])
    return store, w.fact_coverage.where("year = 2005")


# Each changes one thing in a batch that would otherwise be accepted.
FAULTS = {
    "a year that is there": lambda b: b.withColumn("year", F.lit(1995)),
    "a repeated key": lambda b: b.unionByName(b.limit(1)),
    "a missing area": lambda b: b.withColumn("area_ha", F.when(F.col("class_id") > 1, F.col("area_ha"))),
    "no area column": lambda b: b.drop("area_ha"),
    "an unknown class": lambda b: b.withColumn("class_id", F.col("class_id") + 50),
    "an unknown municipality": lambda b: b.withColumn("geocode", F.lit(1)),
    "an area that is no number": lambda b: b.withColumn("area_ha", F.lit("wide")),
    "an area that is too large": lambda b: b.withColumn("area_ha", F.lit("1e15")),
    "half a year": lambda b: b.withColumn("year", F.lit(2005.5)),
    "an unknown column": lambda b: b.withColumn("colour", F.lit("red")),
}


def test_given_values_count_even_if_they_are_empty(spark):
    w = derive_warehouse(raw_tables(spark), PARAMS)
    for job, name in ((jobs.composition_over_time, "classes_en"), (jobs.composition_over_time_all, "classes_en"),
                      (jobs.flows_within_subset, "classes_pt"), (jobs.flows_within_subset_all, "classes_pt")):
        assert job(spark, "", warehouse=w, params=PARAMS, **{name: []}).isEmpty()
    assert jobs.filter_by_dimension(spark, "", state="", warehouse=w, params=PARAMS).isEmpty()
    assert jobs.check_total_between(spark, "", geocode=0, warehouse=w).first().observed is None
