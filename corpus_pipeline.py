"""From raw documents to an encoded training corpus, in stages that each read the last one's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landflow.llm.mixture import mix
from landflow.llm.near_duplicates import keep_one_of_each
from landflow.llm.pieces import encode_documents, read_model
from landflow.llm.privacy import sanitise
from landflow.llm.quality_rules import keep_good
from landflow.sources.shared import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with too few or too many repeated words, or unusual text for their language, go."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data give way to their kind in brackets."""
    return sanitise(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents leave or repeat until the sources have their target weights."""
    return mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents gain ``ids``, their tokens as packed 32-bit integers."""
    return encode_documents(docs, read_model(spark))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
