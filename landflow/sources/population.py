"""Population workbook rows to ``staging_population``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landflow.functions import composite_key, int_part, is_number
from landflow.schemas import STAGING_POPULATION, conform

# Workbooks carry a title row and a header row before the data.
FIRST_DATA_ROW = 3


def population_data_rows(sheet: DataFrame) -> DataFrame:
    """Keep the data rows: numeric state code, municipality code and population cells.

    Title, header, blank and footnote rows are dropped because at least one of those
    cells does not read as a number.
    """
    return sheet.where(
        (F.col("row_no") >= FIRST_DATA_ROW)
        & is_number("uf_code")
        & is_number("mun_code")
        & is_number("population")
    )


def stage_population(sheet: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Typed population rows with a composite geocode, one row per data row.

    ``state`` and ``municipality`` are kept exactly as read. Repeated rows stay
    repeated; deduplication belongs to the municipality dimension.
    """
    rows = population_data_rows(sheet)
    if states is not None:
        rows = rows.where(F.col("uf").isin(list(states)))
    staged = rows.select(
        F.col("uf").alias("state"),
        int_part("uf_code").alias("uf_code"),
        int_part("mun_code").alias("municipality_code"),
        composite_key("uf_code", "mun_code").alias("geocode"),
        F.col("name").alias("municipality"),
        int_part("population").alias("population"),
    )
    return conform(staged, STAGING_POPULATION)
