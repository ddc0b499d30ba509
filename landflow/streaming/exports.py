"""Continuous ingestion of flow exports into ``staging_transition``.

Arriving exports are read with Structured Streaming, either as a tree of CSV files
``<root>/<slug>/<period>.csv`` or as Parquet files of already-split lines
(``file_path, line_no, line, modified_at``). Each micro-batch is loaded with
:func:`landflow.plans.incremental.load_batch`: lines already loaded are skipped, and
the batch's rows are committed together with the list of its lines. A replay after a
failure, or a new checkpoint on an existing store, thus loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landflow.plans.incremental import load_batch
from landflow.sources import TableStore, lines_from_files

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of Parquet line files arriving in ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select("file_path", "line_no", "line", "modified_at")


def csv_tree_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV exports arriving as ``<root>/<slug>/<period>.csv``, each read whole."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(f"{root.rstrip('/')}/*/*.csv").select(
        F.col("_metadata.file_path").alias("path"),
        "value",
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return lines_from_files(files)


def start_ingest(
    lines: DataFrame,
    store: TableStore,
    export_scope: DataFrame,
    dim_municipality: DataFrame,
    checkpoint_location: str,
    name: str = "transition_exports",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending each micro-batch of arriving lines to the store.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running, triggered every ``processing_time``.
    Scope and dimension are static tables joined to every micro-batch.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch, export_scope, dim_municipality)

    writer = lines.writeStream.queryName(name).option("checkpointLocation", checkpoint_location).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
