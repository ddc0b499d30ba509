"""Exported flow files to ``staging_transition``.

An export is a CSV file ``transition/<slug>/<period>.csv``: a header line, then
``origin,destination,hectares`` records. The files may arrive as lines already split
(the ``transition_lines`` table) or as a folder tree of CSV files
(:func:`read_export_tree`), which is turned into the same line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.functions import strip_quotes
from landflow.schemas import AREA, STAGING_TRANSITION, conform
from landflow.sources.raw import scope_rows

# 'transition/<slug>/<name>.csv'; the period is <name>, kept verbatim.
EXPORT_PATH = r"^transition/([^/]+)/([^/]+)\.csv$"
# A quoted CSV field, with doubled quotes as the escape of a quote.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FLOW_RECORD = "f1 STRING, f2 STRING, f3 STRING"


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) and empty lines."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_flow_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse data lines into ``file_path, class_from, class_to, area_ha``.

    ``keep`` names further columns of ``lines`` carried through to the output.

    Records have exactly three comma-separated fields with double-quote quoting.
    Labels lose every leading and trailing quote character; the amount is a decimal
    and may use an exponent (``4.2e-04``). A record with another field count,
    unbalanced quotes or a non-numeric amount fails the job, naming file and line.
    """
    rows = data_lines(lines)
    outside_quotes = F.regexp_replace("line", QUOTED_FIELD, "")
    separators = F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","), F.lit("")))
    well_formed = (separators == 2) & ~outside_quotes.contains('"')
    record = F.from_csv(F.col("line"), FLOW_RECORD, {"escape": '"'})
    keep = list(keep or [])
    parsed = rows.select(
        "file_path",
        "line_no",
        *keep,
        well_formed.alias("_ok"),
        record.alias("_r"),
    ).select(
        "file_path",
        "line_no",
        *keep,
        "_ok",
        strip_quotes(F.coalesce(F.col("_r.f1"), F.lit(""))).alias("class_from"),
        strip_quotes(F.coalesce(F.col("_r.f2"), F.lit(""))).alias("class_to"),
        F.trim(F.col("_r.f3")).try_cast(AREA).alias("_area"),
    )
    # A filter, so that it holds whichever columns are read. Naming the kept columns
    # ties it to them: below a join with the scope it would judge lines outside the scope.
    where = [F.col(c).cast("string") for c in ("line_no", *keep)]
    error = F.raise_error(F.concat_ws(" ", F.lit("malformed flow record in"), "file_path", F.lit("line"), *where))
    good = F.col("_ok") & F.col("_area").isNotNull()
    return parsed.where(F.when(good, F.lit(True)).otherwise(error.cast("boolean"))).select(
        "file_path", *keep, "class_from", "class_to", F.col("_area").alias("area_ha")
    )


def export_files(lines: DataFrame) -> DataFrame:
    """Distinct export files with their folder and period: ``file_path, slug, period``."""
    files = lines.select("file_path").distinct().where(F.col("file_path").rlike(EXPORT_PATH))
    return files.select(
        "file_path",
        F.regexp_extract("file_path", EXPORT_PATH, 1).alias("slug"),
        F.regexp_extract("file_path", EXPORT_PATH, 2).alias("period"),
    )


def path_columns(lines: DataFrame, export_scope: DataFrame) -> DataFrame:
    """Export files of scoped folders: ``file_path, slug, period, municipality, uf``.

    Unlisted folders are ignored; repeated scope rows do not repeat files.
    """
    scope = scope_rows(export_scope).select("slug", "municipality", "uf")
    return export_files(lines).join(scope, "slug").select(
        "file_path", "slug", "period", "municipality", "uf"
    )


def missing_sources(lines: DataFrame, export_scope: DataFrame) -> DataFrame:
    """Scoped slugs whose folder is absent (``no_folder``) or has no data line (``empty``)."""
    folder = F.regexp_extract("file_path", r"^transition/([^/]+)/", 1)
    per_slug = (
        lines.select(
            folder.alias("slug"),
            ((F.col("line_no") > 1) & (F.col("line") != "")).alias("is_data"),
        )
        .where(F.col("slug") != "")
        .groupBy("slug")
        .agg(F.max(F.col("is_data").cast("int")).alias("has_data"))
    )
    scope = scope_rows(export_scope).select("slug", "municipality", "uf")
    joined = scope.join(per_slug, "slug", "left")
    return joined.where(F.col("has_data").isNull() | (F.col("has_data") == 0)).select(
        "slug",
        "municipality",
        "uf",
        F.when(F.col("has_data").isNull(), F.lit("no_folder")).otherwise(F.lit("empty")).alias("reason"),
    )


def stage_transitions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``staging_transition`` from lines and the resolved files of scoped folders.

    ``files`` has one row per export file: ``file_path, geocode, municipality, period``.
    Lines of files not listed there are ignored, and never parsed, so a malformed
    line outside the scope cannot fail the load.
    """
    joined = lines.join(files.select("file_path", "geocode", "municipality", "period"), "file_path")
    parsed = parse_flow_lines(joined, keep=["geocode", "municipality", "period"])
    staged = parsed.select("geocode", "municipality", "period", "class_from", "class_to", "area_ha")
    return conform(staged, STAGING_TRANSITION)


def lines_from_files(files: DataFrame) -> DataFrame:
    """Split whole-text export files (``path, value, modified_at``) into line rows.

    The path is reduced to ``transition/<folder>/<file>`` and URL-decoded, so file
    names with spaces such as ``1995-2005 (1).csv`` keep their period text.
    """
    rel = F.regexp_extract(F.url_decode(F.col("path")), r"([^/]+/[^/]+)$", 1)
    exploded = files.select(
        F.concat(F.lit("transition/"), rel).alias("file_path"),
        F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"),
        F.col("modified_at"),
    )
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast(T.IntegerType()).alias("line_no"),
        "line",
        "modified_at",
    )


def read_export_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree ``<root>/<slug>/<period>.csv`` of flow exports as line rows.

    Each file is read whole (one task per file split), then split into lines, so
    line numbers are exact; the file modification time comes from the file metadata.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .load(f"{root.rstrip('/')}/*/*.csv")
        .select(
            F.col("_metadata.file_path").alias("path"),
            "value",
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    return lines_from_files(files)
