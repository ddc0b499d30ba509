"""The raw inputs of the warehouse, read from a folder of Parquet tables.

``population_sheet``  workbook rows as read cell by cell (title, header, data, footnotes)
``coverage_sheet``    wide land-cover stocks, one row per municipality, biome and class path
``transition_lines``  lines of exported flow CSV files, one row per line
``export_scope``      which export folder (slug) belongs to which municipality
``class_labels``      English class name to the Portuguese flow-file label
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "population_sheet",
    "coverage_sheet",
    "transition_lines",
    "export_scope",
    "class_labels",
)


@dataclass(frozen=True)
class RawTables:
    population_sheet: DataFrame
    coverage_sheet: DataFrame
    transition_lines: DataFrame
    export_scope: DataFrame
    class_labels: DataFrame


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One raw table, ``<input_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


class RawFolder:
    """The raw tables of one input folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self._open = lambda name: read_table(spark, input_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        table = self._open(name)
        setattr(self, name, table)
        return table


def read_raw(spark: SparkSession, input_dir: str) -> RawFolder:
    """The raw tables of one input folder, as lazy scans."""
    return RawFolder(spark, input_dir)


def scope_rows(export_scope: DataFrame) -> DataFrame:
    """One scope row per slug: rows equal in slug are copies of each other."""
    return export_scope.dropDuplicates(["slug"])
