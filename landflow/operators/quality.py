"""Data-quality checks. Each returns a small DataFrame of violations or verdicts.

Checks are built from aggregates, anti joins and semi joins, so they run as one
distributed pass per table; only their small results are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.functions import nfc_differs
from landflow.schemas import AREA_SUM, NULLABLE, WAREHOUSE_TABLES
from landflow.sources.shared import materialize


class CheckFailed(RuntimeError):
    """A check before a write did not pass; nothing was committed."""


def check_row_count(df: DataFrame, expected: int, check: str) -> DataFrame:
    """``check, observed, expected, passed`` for the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(check).alias("check"),
        F.col("observed").cast(T.LongType()),
        F.lit(expected).cast(T.LongType()).alias("expected"),
        (F.col("observed") == F.lit(expected)).alias("passed"),
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str, label: str) -> DataFrame:
    """Child rows without a parent, counted per key and label (repeats counted)."""
    orphans = child.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.groupBy(key, label).agg(F.count(F.lit(1)).cast(T.LongType()).alias("orphan_rows"))


def check_total_between(df: DataFrame, condition, measure: str, low, high) -> DataFrame:
    """A filtered exact sum strictly between two bounds; null (no rows) fails."""
    total = df.where(condition).agg(F.sum(measure).cast(AREA_SUM).alias("observed"))
    ok = (F.col("observed") > F.lit(low)) & (F.col("observed") < F.lit(high))
    return total.select("observed", F.coalesce(ok, F.lit(False)).alias("passed"))


def check_distinct_count(df: DataFrame, col: str, expected: int) -> DataFrame:
    """Exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).cast(T.LongType()).alias("observed")).select(
        "observed",
        F.lit(expected).cast(T.LongType()).alias("expected"),
        (F.col("observed") == F.lit(expected)).alias("passed"),
    )


def check_value_set(df: DataFrame, col: str, expected: Sequence[str]) -> DataFrame:
    """Values in exactly one of the two sets: ``value, problem`` (unexpected / missing)."""
    spark = df.sparkSession
    staged = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    wanted = spark.createDataFrame([(v,) for v in expected], "value string").distinct()
    unexpected = staged.join(F.broadcast(wanted), "value", "left_anti").withColumn("problem", F.lit("unexpected"))
    missing = wanted.join(staged, "value", "left_anti").withColumn("problem", F.lit("missing"))
    return unexpected.unionByName(missing)


def check_point_value(df: DataFrame, condition, col: str, expected=None, bounds=None) -> DataFrame:
    """A looked-up value equals ``expected`` or lies strictly inside ``bounds``; no row fails."""
    if (expected is None) == (bounds is None):
        raise ValueError("give either an expected value or bounds")
    if expected is not None:
        good = F.col(col) == F.lit(expected)
    else:
        good = (F.col(col) > F.lit(bounds[0])) & (F.col(col) < F.lit(bounds[1]))
    agg = df.where(condition).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("matched_rows"),
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
        F.min(F.coalesce(good, F.lit(False)).cast("int")).alias("_all_good"),
    )
    return agg.select(
        "matched_rows",
        "min_value",
        "max_value",
        ((F.col("matched_rows") >= 1) & (F.col("_all_good") == 1)).alias("passed"),
    )


def check_not_null(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Null count of each required column, in one pass: ``table_name, column_name, null_count, passed``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast(T.LongType()).alias(c) for c in cols])
    long = counts.unpivot([], list(cols), "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast(T.LongType()),
        (F.col("null_count") == 0).alias("passed"),
    )


def required_columns(table_name: str) -> list[str]:
    schema = WAREHOUSE_TABLES[table_name]
    return [f.name for f in schema.fields if f.name not in NULLABLE.get(table_name, set())]


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null key values held by two or more rows, with their ``row_count``."""
    keys = list(keys)
    non_null = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return (
        non_null.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_foreign_keys(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """``reference, missing_rows, passed`` for each (name, fact, column, dimension, key)."""
    parts = []
    for name, fact, col, dim, key in references:
        keys = dim.select(F.col(key).alias(col)).distinct()
        missing = fact.select(col).join(keys, col, "left_anti")
        parts.append(
            missing.agg(F.count(F.lit(1)).cast(T.LongType()).alias("missing_rows")).select(
                F.lit(name).alias("reference"), "missing_rows", (F.col("missing_rows") == 0).alias("passed")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_encoding(export_scope: DataFrame, names: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Encoding problems: ``source, geocode, name, problem``.

    ``missing``: a scope name absent from the first named table (exact match).
    ``not_nfc``: a distinct (geocode, name) whose name is not in Unicode NFC form.
    ``replacement_char``: a name holding U+FFFD. Repeats are reported once.
    """
    first_source, first_df = names[0]
    known = first_df.select(F.col("municipality").alias("name")).distinct()
    missing = (
        export_scope.select(F.col("municipality").alias("name"))
        .distinct()
        .join(known, "name", "left_anti")
        .select(
            F.lit("export_scope").alias("source"),
            F.lit(None).cast(T.IntegerType()).alias("geocode"),
            "name",
            F.lit("missing").alias("problem"),
        )
    )
    parts = [missing]
    for source, df in names:
        pairs = df.select(F.col("geocode").cast(T.IntegerType()).alias("geocode"), F.col("municipality").alias("name")).distinct()
        # Written first: Spark would move the Python check below ``distinct``, to every row.
        pairs = materialize(pairs)
        parts.append(
            pairs.where(nfc_differs(F.col("name"))).select(
                F.lit(source).alias("source"), "geocode", "name", F.lit("not_nfc").alias("problem")
            )
        )
        parts.append(
            pairs.where(F.col("name").contains("�")).select(
                F.lit(source).alias("source"), "geocode", "name", F.lit("replacement_char").alias("problem")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_texts(
    sources: dict[str, DataFrame], expected: Sequence[tuple[str, str]], legend: tuple[str, DataFrame]
) -> DataFrame:
    """Damaged or unknown texts: ``source, value, problem``, each once; nulls are skipped.

    ``sources`` maps a name to a table of text columns. ``not_nfc``: not in Unicode NFC
    form. ``replacement_char``: holds U+FFFD. ``missing``: for a pair of ``expected``, a
    value of the first source that the second lacks, reported for the second.
    ``not_in_legend``: a value of the named source that the legend's only column lacks.
    """
    parts = [
        df.select(F.explode(F.array(*df.columns)).alias("value")).where("value IS NOT NULL").distinct().select(
            F.lit(source).alias("source"), "value"
        )
        for source, df in sources.items()
    ]
    values = materialize(reduce(DataFrame.unionByName, parts))

    def of(source: str) -> DataFrame:
        return values.where(F.col("source") == source).select("value")

    def found(df: DataFrame, problem: str, source: str | None = None) -> DataFrame:
        name = F.col("source") if source is None else F.lit(source)
        return df.select(name.alias("source"), "value", F.lit(problem).alias("problem"))

    labelled, known = legend
    problems = [
        found(values.where(nfc_differs("value")), "not_nfc"),
        found(values.where(F.col("value").contains("\N{REPLACEMENT CHARACTER}")), "replacement_char"),
        found(of(labelled).join(known.toDF("value"), "value", "left_anti"), "not_in_legend", labelled),
        *[found(of(a).join(of(b), "value", "left_anti"), "missing", b) for a, b in expected],
    ]
    return reduce(DataFrame.unionByName, problems)


def reconcile_totals(fact_transition: DataFrame, fact_coverage: DataFrame, tolerance: float) -> DataFrame:
    """Each geocode-period flow total against the geocode's total area at the period start."""
    flows = fact_transition.groupBy("geocode", "period").agg(F.sum("area_ha").cast(AREA_SUM).alias("flow_total_ha"))
    flows = flows.withColumn("year", F.substring("period", 1, 4).try_cast(T.IntegerType()))
    areas = fact_coverage.groupBy("geocode", "year").agg(F.sum("area_ha").cast(AREA_SUM).alias("expected_ha"))
    joined = flows.join(areas, ["geocode", "year"], "left")
    diff = F.col("flow_total_ha") - F.col("expected_ha")
    within = F.abs(diff) <= F.lit(tolerance) * F.col("expected_ha")
    return joined.select(
        "geocode",
        "period",
        "flow_total_ha",
        "expected_ha",
        diff.alias("diff_ha"),
        F.coalesce(within, F.lit(False)).alias("within"),
    )


def availability_grid(geocodes: DataFrame, staging_transition: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Every geocode with every standard period, flagged when flow rows exist."""
    grid = geocodes.select("geocode").distinct().select(
        "geocode", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period")
    )
    present = staging_transition.select("geocode", "period").distinct().withColumn("_has", F.lit(True))
    return grid.join(present, ["geocode", "period"], "left").select(
        "geocode", "period", F.coalesce(F.col("_has"), F.lit(False)).alias("available")
    )


def reconcile_chain(
    fact_transition: DataFrame,
    fact_coverage: DataFrame,
    target_ids: DataFrame,
    periods: Sequence[str],
    first_year: int,
    last_year: int,
    tolerance: float,
) -> DataFrame:
    """Net flow of the target over the standard periods against its direct stock change.

    ``target_ids`` holds the target's class ids. Only geocodes with rows in every
    standard period are reported.
    """
    ids = target_ids.select("class_id").distinct()

    def marked(df: DataFrame, column: str, mark: str) -> DataFrame:
        return df.join(ids.select(F.col("class_id").alias(column), F.lit(True).alias(mark)), column, "left")

    periods = list(periods)
    flows = fact_transition.where(F.col("period").isin(periods))
    flows = marked(marked(flows, "class_id_to", "_to"), "class_id_from", "_from")
    into = F.col("_to").isNotNull() & F.col("_from").isNull()
    out_of = F.col("_from").isNotNull() & F.col("_to").isNull()
    zero = F.lit(0).cast(AREA_SUM)
    signed = F.when(into, F.col("area_ha")).when(out_of, -F.col("area_ha")).otherwise(zero)
    net = flows.groupBy("geocode").agg(
        F.count_distinct("period").alias("_periods"),
        F.sum(signed).cast(T.DecimalType(31, 6)).alias("net_flow_ha"),
    ).where(F.col("_periods") == len(set(periods)))
    stock = (
        fact_coverage.where(F.col("year").isin(first_year, last_year))
        .join(ids, "class_id", "left_semi")
        .groupBy("geocode")
        .agg(
            F.sum(F.when(F.col("year") == last_year, F.col("area_ha"))).alias("_last"),
            F.sum(F.when(F.col("year") == first_year, F.col("area_ha"))).alias("_first"),
        )
    )
    change = (F.col("_last").cast(T.DecimalType(20, 6)) - F.col("_first").cast(T.DecimalType(20, 6))).cast(
        T.DecimalType(21, 6)
    )
    joined = net.join(stock, "geocode", "left").withColumn("stock_change_ha", change)
    diff = (F.col("net_flow_ha") - F.col("stock_change_ha")).cast(T.DecimalType(32, 6))
    return joined.select(
        "geocode",
        "net_flow_ha",
        "stock_change_ha",
        diff.alias("diff_ha"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance), F.lit(False)).alias("within"),
    )


def raise_on_failures(verdicts: DataFrame, what: str) -> None:
    """Collect a small verdict table and raise :class:`CheckFailed` if any row failed."""
    failed = verdicts.where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed(f"{what}: " + "; ".join(str(r.asDict()) for r in failed))
