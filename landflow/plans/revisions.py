"""Taking revised inputs into a finished warehouse: new class labels, and revised populations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.config import DEFAULT, Params
from landflow.functions import composite_key, int_part
from landflow.operators import model, quality
from landflow.plans import warehouse as W
from landflow.schemas import DIM_CLASS, conform
from landflow.sources import RawTables, TableStore, read_raw, read_table, stage_population
from landflow.sources.population import population_data_rows
from landflow.sources.shared import fresh_root, materialize, materialize

#: Classes whose flow labels the publisher's legend lacks.
LATE_LABELS = (("5.2. Fish Ponds", "Tanques de Peixe"), ("6. Unobserved", "Não Observado"))
#: The note of a population row that replaces earlier figures.
REVISED = "revised"


def apply_labels(store: TableStore, pairs: Iterable[tuple[str, str]]) -> int:
    """Give classes their flow labels, and add the flows that were left out for want of them.

    ``pairs`` are names of classes with their labels. Those of unknown classes, and those
    already given, change nothing. A class has one label and a label one class: otherwise
    the whole update is refused. Class ids stay. Returns the number of classes that got a label.
    """
    now = W.load_warehouse(store)
    given = store.spark.createDataFrame(list(pairs), "class_name_en string, class_name_pt string").where("class_name_pt is not null")
    present = now.dim_class.where("class_name_pt is not null").select("class_id", "class_name_pt")
    wanted = now.dim_class.select("class_id", "class_name_en").join(given, "class_name_en").select("class_id", "class_name_pt").distinct()
    new = materialize(wanted.join(present, ["class_id", "class_name_pt"], "left_anti"))
    added = new.count()
    if not added:
        return 0
    labels = present.unionByName(new)
    for column in labels.columns:
        repeated = [r[column] for r in quality.check_unique(labels, [column]).limit(10).collect()]
        if repeated:
            raise quality.CheckFailed(f"labels and classes must match one to one; {column} repeats: {repeated}")
    classes = store.stage("dim_class", conform(now.dim_class.drop("class_name_pt").join(labels, "class_id", "left"), DIM_CLASS))
    dim_class = store.read_pending(classes)
    # Each recovered flow has a class that had no label, so its key is new to the fact.
    recovered = model.build_fact_transition(model.rejected_flows(now.staging_transition, now.dim_class), dim_class)
    flows = store.stage("fact_transition", recovered, mode="append")
    W._check_table(store, "dim_class", classes)
    W._check_table(store, "fact_transition", flows, W.flow_references(store.read_pending(flows), now.dim_municipality, dim_class))
    store.commit([classes, flows])
    return added


def apply_legend_update(
    spark: SparkSession, input_dir: str, pairs: Iterable[tuple[str, str]] = LATE_LABELS, store: TableStore | None = None,
    params: Params = DEFAULT, raw: RawTables | None = None,
) -> DataFrame:
    """Build a warehouse, take new class labels into it, and return its flows, those recovered included."""
    store = store or TableStore(spark, fresh_root(spark, "relabelled"))
    W.build_warehouse(raw or read_raw(spark, input_dir), store, params)
    apply_labels(store, pairs)
    return store.read("fact_transition")


def compare_populations(sheet: DataFrame, k: int) -> DataFrame:
    """Every municipality before and after the revised rows of the population sheet.

    Before, a municipality has the name, state and population that the dimension picks from its
    other rows; after, the population of its last revised row. ``peers_before`` and ``peers_after``
    are the geocodes of its ``k`` nearest municipalities by population, null where it has none.
    """
    rows, is_revised = population_data_rows(sheet), F.coalesce(F.col("note") == REVISED, F.lit(False))
    before = model.dedupe_municipalities(stage_population(rows.where(~is_revised))).withColumnRenamed("population", "population_before")
    row = F.struct(F.col("name"), F.col("uf"), int_part("population").alias("population"))
    revised = rows.where(is_revised).groupBy(composite_key("uf_code", "mun_code").alias("geocode")).agg(F.max_by(row, "row_id").alias("r"))
    both = materialize(before.join(revised.where("geocode is not null"), "geocode", "full").select(
        "geocode", F.coalesce("municipality", "r.name").alias("municipality"), F.coalesce("state", "r.uf").alias("state"),
        "population_before", F.coalesce("r.population", "population_before").alias("population_after")))
    out = both
    for when in ("before", "after"):
        population = F.col(f"population_{when}")
        peers = model.nearest_peers_all(both.select("geocode", population.alias("population")), k)
        lists = peers.groupBy("geocode").agg(F.sort_array(F.collect_list("peer_geocode")).alias("peers"))
        known = F.when(population.isNotNull(), F.coalesce("peers", F.array().cast("array<int>")))
        out = out.join(lists, "geocode", "left").withColumn(f"peers_{when}", known).drop("peers")
    return out


def revise_population(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT, store: TableStore | None = None, sheet: DataFrame | None = None
) -> DataFrame:
    """Write the municipality dimension with revised populations, and show whose comparison group changes."""
    changes = materialize(compare_populations(read_table(spark, input_dir, "population_sheet") if sheet is None else sheet, params.k))
    revised = changes.withColumnRenamed("population_after", "population")
    dim = model.flag_members(revised, params.anchor, model.nearest_peers(revised, params.anchor, params.k))
    (store or W.default_store(spark, input_dir)).overwrite("dim_municipality", dim)
    return changes.select("geocode", "population_before", "population_after", "peers_before", "peers_after",
                          (~F.col("peers_before").eqNullSafe(F.col("peers_after"))).alias("group_changed"))
