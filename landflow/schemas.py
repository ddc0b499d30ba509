"""Explicit schemas of the warehouse tables (staging, dimensions, facts)."""

from __future__ import annotations

from pyspark.sql import types as T

AREA = T.DecimalType(20, 6)
AREA_SUM = T.DecimalType(30, 6)
PCT = T.DecimalType(38, 1)

CLASS_LEVELS = [f"class_level_{i}" for i in range(5)]

STAGING_POPULATION = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("uf_code", T.IntegerType()),
        T.StructField("municipality_code", T.IntegerType()),
        T.StructField("geocode", T.IntegerType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]
)

STAGING_COVERAGE = T.StructType(
    [
        T.StructField("geocode", T.IntegerType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("state", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in CLASS_LEVELS],
        T.StructField("year", T.IntegerType()),
        T.StructField("area_ha", AREA),
    ]
)

STAGING_TRANSITION = T.StructType(
    [
        T.StructField("geocode", T.IntegerType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("class_from", T.StringType()),
        T.StructField("class_to", T.StringType()),
        T.StructField("area_ha", AREA),
    ]
)

DIM_MUNICIPALITY = T.StructType(
    [
        T.StructField("geocode", T.IntegerType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("is_comparison_group", T.BooleanType()),
    ]
)

DIM_CLASS = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in CLASS_LEVELS],
        T.StructField("class_name_en", T.StringType()),
        T.StructField("class_name_pt", T.StringType()),
    ]
)

FACT_COVERAGE = T.StructType(
    [
        T.StructField("geocode", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("area_ha", AREA),
    ]
)

FACT_TRANSITION = T.StructType(
    [
        T.StructField("geocode", T.IntegerType()),
        T.StructField("class_id_from", T.IntegerType()),
        T.StructField("class_id_to", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("area_ha", AREA),
    ]
)

WAREHOUSE_TABLES = {
    "staging_population": STAGING_POPULATION,
    "staging_coverage": STAGING_COVERAGE,
    "staging_transition": STAGING_TRANSITION,
    "dim_municipality": DIM_MUNICIPALITY,
    "dim_class": DIM_CLASS,
    "fact_coverage": FACT_COVERAGE,
    "fact_transition": FACT_TRANSITION,
}

# Primary keys, enforced by the uniqueness checks before a write.
PRIMARY_KEYS = {
    "dim_municipality": ["geocode"],
    "dim_class": ["class_id"],
    "fact_coverage": ["geocode", "class_id", "year"],
    "fact_transition": ["geocode", "class_id_from", "class_id_to", "period"],
}

# Values of columns that an appended batch leaves out; other columns get null.
COLUMN_DEFAULTS = {"dim_municipality": {"is_comparison_group": False}}

# Columns that may hold nulls; every other warehouse column is required.
NULLABLE = {
    "staging_coverage": {"class_level_1", "class_level_2", "class_level_3", "class_level_4"},
    "dim_class": {"class_level_1", "class_level_2", "class_level_3", "class_level_4", "class_name_pt"},
}


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
