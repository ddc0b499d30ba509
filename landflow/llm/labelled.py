"""Bounded samples of labelled documents for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id"):
    """Rows that no model may learn from: a third of all ids, by checksum. A null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> tuple[pd.DataFrame, float]:
    """``text`` and the labels of up to ``rows`` documents, as many of either label, and the share of label 1 overall.

    Only documents that are not held out, with at most ``chars`` characters. The choice
    follows a hash of the id, so it repeats.
    """
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).dropDuplicates(["doc_id"])
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    texts = docs.where(F.length("text") <= chars).select("doc_id", "text")
    parts = []
    for value in (0, 1):
        chosen = known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        # At most rows / 2 labels, so they can go to every task.
        parts.append(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas())
    sample = pd.concat(parts).sort_values("doc_id", ignore_index=True)
    return sample, counts.get(1, 0) / max(1, sum(counts.values()))
