"""The folder that all executors share, and intermediate tables written to it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("no shared folder: set spark.checkpoint.dir, or call setCheckpointDir on the Spark context")
    return configured.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder under the shared one, removed when the application ends."""
    path = f"{shared_folder(spark)}/landflow-{label}-{uuid.uuid4().hex}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def fresh_root(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the shared one for tables that outlive the application."""
    return f"{shared_folder(spark)}/landflow-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *folders: str) -> DataFrame:
    """Write a reused intermediate once as Parquet to the shared folder and read it back.

    Every later reference is a plain scan with exact size statistics, and the files
    survive the loss of an executor. They go when the application ends. Rows are kept in
    a folder for each value of the columns ``folders``, so a filter on them reads only its own.
    """
    spark = df.sparkSession
    path = new_folder(spark, "intermediate")
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
