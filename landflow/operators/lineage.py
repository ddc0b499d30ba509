"""The source rows behind the facts of the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landflow.config import year_columns
from landflow.functions import deepest_label
from landflow.operators.model import _resolve_flow_labels, class_lookup
from landflow.schemas import AREA
from landflow.sources.transitions import parse_flow_lines


def trace_stocks(sheet: DataFrame, dim_class: DataFrame, dim_municipality: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """One row per row and year of the coverage sheet that a stock counts; blank cells have a null area.

    The wide rows meet the dimensions, and are only then turned into years.
    """
    years = list(years or year_columns())
    kept = (sheet.withColumn("geocode", F.col("geocode").cast("int")).withColumn("class_name_en", deepest_label())
            .join(class_lookup(dim_class, "class_name_en"), "class_name_en").join(dim_municipality.select("geocode"), "geocode", "left_semi"))
    cells = kept.select("row_id", "geocode", "class_id", *[F.col(y).cast(AREA).alias(y) for y in years])
    return cells.unpivot(["row_id", "geocode", "class_id"], years, "year", "area_ha").select(
        F.lit("coverage_sheet").alias("source"), F.col("row_id").alias("source_id"), F.substring("year", 2, 8).alias("period"),
        "geocode", "class_id", F.lit(None).cast("int").alias("class_id_to"), "area_ha")


def trace_flows(lines: DataFrame, files: DataFrame, dim_class: DataFrame) -> DataFrame:
    """One row per line of the export ``files`` (``file_path, geocode, period``) that a flow counts."""
    given = lines.join(files.select("file_path", "geocode", "period"), "file_path")
    found = _resolve_flow_labels(parse_flow_lines(given, keep=["line_id", "geocode", "period"]), dim_class)
    return found.where("class_id_from is not null and class_id_to is not null").select(
        F.lit("transition_lines").alias("source"), F.col("line_id").alias("source_id"), "period",
        "geocode", F.col("class_id_from").alias("class_id"), "class_id_to", "area_ha")
