"""Mixing sources to target weights: how often each document enters a training corpus.

Every document has a fixed place in its source, the first 36 bits of a hash. Word
totals by source and hash bucket show where a source's budget ends; only the bucket at
that point is looked at more closely. Nothing is sorted, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landflow.sources.shared import materialize

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Bits of the hash that each histogram resolves, and the number of histograms.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _place() -> Column:
    """A document's place in its source; only repeated rows share one."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share the
    total. None gets more than ``most`` times its size; the others share the excess.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("limit", F.col("source_size") * float(most)))
    # Sources reach their limits in the order of limit / weight. The first that stays below sets the rate for the rest.
    ratio = F.col("limit") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    rated = weighed.withColumn(
        "rate", (F.sum("source_size").over(all_rows) - sum_before("limit"))
        / (F.sum("weight").over(all_rows) - sum_before("weight")))
    free = F.col("rate") * F.col("weight") <= F.col("limit")
    first = F.min(F.when(free, F.struct(ratio.alias("ratio"), (-F.col("rate")).alias("minus")))).over(all_rows)
    shared = rated.withColumn("rate", -first["minus"])
    return shared.select("source", "source_size",
                         F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), "limit")).alias("target"))


def plan_mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, and per source how often its documents are taken.

    Every document of a source is taken ``times`` times, and those placed before
    ``threshold`` once more. The second table has one row per source.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place().alias("place")))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(source_targets(sizes, weights, most).withColumn("times", times.cast("int"))
                       .withColumn("rest", F.col("target") - F.col("times") * F.col("source_size"))
                       .withColumn("threshold", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("place", shift)
        # In the first histogram every document counts, later those of the source's boundary bucket.
        inside = F.shiftright(F.col("place"), shift + BITS) == F.shiftright(F.col("threshold"), shift + BITS)
        edge = plan.select(F.col("source").alias("of"), "threshold")
        rows = sizes if level == 1 else sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & inside)
        histogram = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        # A source has at most 2^BITS rows here.
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = histogram.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
        of = before.select(F.col("source").alias("of"), "bucket", "n", "before")
        last = (plan.join(of, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("rest")))
                .groupBy("source").agg(F.max(F.struct("bucket", "before", "n")).alias("edge")))
        last = last.select(F.col("source").alias("of"), "edge")
        joined = plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        rest = F.col("rest") - F.col("edge.before")
        taken = F.lit(0)
        if level == LEVELS:  # one document, or repeated rows: in, if that comes nearer to the target
            taken = F.when(2 * rest > F.col("edge.n"), 1).otherwise(0)
        plan = materialize(joined.select(
            "source", "source_size", "target", "times", rest.alias("rest"),
            F.coalesce(F.shiftleft(F.col("edge.bucket") + taken, shift), F.lit(0)).cast("long").alias("threshold")))
    return sizes, plan.drop("rest")


def _times(place: Column) -> Column:
    return F.col("times") + F.when(place < F.col("threshold"), 1).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: the same columns, each document as often as the mixture takes it."""
    columns = docs.columns
    plan = plan_mixture(docs, weights, most)[1].select(F.col("source").alias("_source"), "times", "threshold")
    plan = plan.withColumnsRenamed({"times": "_times", "threshold": "_threshold"})
    times = F.col("_times") + F.when(_place() < F.col("_threshold"), 1).otherwise(0)
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*[F.col(c) for c in columns], F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")).select(*columns)


def mixture_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and the words that the mixture takes.

    Null texts have no words; a null source is a source of its own; repeated rows share their fate.
    """
    sizes, plan = plan_mixture(spark.read.parquet(f"{input_dir}/documents.parquet"))
    plan = plan.withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("place"))).alias("taken"))
