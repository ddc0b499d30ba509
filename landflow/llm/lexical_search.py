"""The highest-scoring documents for each of a set of text queries, by reading sorted lists until nothing can change.

Each task takes shards of documents. Within a shard, every query term has a list of its
documents by falling impact. A query reads its lists side by side and keeps, for every
document met, the score so far and the most that unread entries could add. It stops when
the best documents are certain and their scores final: no document outside can reach
them, and none of them has an open interval. Few rows per task and query then meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.sources.shared import materialize

#: Every other ASCII character becomes a space, A–Z become a–z. Bytes beyond ASCII stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Query terms, repeats included, that are answered at a time: this bounds what goes to every task.
QUERY_TERMS = 500_000
#: Documents and list entries of a shard.
SHARD_DOCUMENTS, SHARD_ENTRIES = 50_000, 4_000_000
#: Entries that a query first reads from each list. Every round reads four times as many.
FIRST_READ = 256


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_counts(terms: Sequence[bytes]):
    """Column function of a text: ``length`` in terms, and the ``terms`` among the given ones with their ``counts``."""
    width = len(terms) + 1

    @F.pandas_udf("length long, terms array<int>, counts array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = {t: i for i, t in enumerate(terms)}
        for texts in batches:
            lengths, found, counts = [], [], []
            for text in texts:
                words = terms_of(text)
                n = np.bincount(np.fromiter(map(number.get, words, repeat(width - 1)), np.int64, len(words)), minlength=width)
                seen = np.flatnonzero(n[:-1]) if width <= 4 * len(words) else np.unique([number[w] for w in words if w in number])
                seen = seen.astype(np.int32)
                lengths.append(len(words))
                found.append(seen)
                counts.append(n[seen].astype(np.int32))
            yield pd.DataFrame({"length": lengths, "terms": found, "counts": counts})

    return count


class Shard:
    """Lists of the documents that hold each term, by falling impact."""

    def __init__(self, frame: pd.DataFrame, n_terms: int):
        sizes = frame["terms"].str.len().to_numpy(np.int64)
        term, count = (np.concatenate([np.zeros(0, np.int64), *frame[c]]).astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(frame)), sizes)
        impact = (1_000_000_000 * count) // (1000 * count + 12 * np.repeat(frame["m"].to_numpy(np.int64), sizes))
        order = np.lexsort((-impact, term))
        self.ids, self.docs, self.impacts = frame["doc_id"].to_numpy(), doc[order], impact[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=n_terms))])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int, read: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that can be among the k best, ties included, with a score of ``floor`` or more.

        ``read`` entries of each list are read first.
        """
        at, ends = self.starts[terms], self.starts[terms + 1]
        low = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(self.ids), len(terms)), bool)
        met, closed = np.zeros(0, np.int64), False
        while True:
            fresh = []
            for t in np.flatnonzero(at < ends):
                part = slice(at[t], min(at[t] + read, ends[t]))
                docs = self.docs[part]
                low[docs] += weights[t] * self.impacts[part]
                seen[docs, t] = True
                fresh.append(docs)
                at[t] = part.stop
            # What an unread entry of each list can add at most.
            limit = np.where(at < ends, weights * self.impacts[np.minimum(at, len(self.impacts) - 1)], 0)
            if not closed:
                met = np.unique(np.concatenate([met, *fresh]))
            if len(met) >= k:
                floor = max(floor, int(np.partition(low[met], -k)[-k]))
            closed = closed or limit.sum() < floor
            open_ = limit > 0
            rest = (~seen[np.ix_(met, open_)] * limit[open_]).sum(1)
            near = low[met] + rest >= floor
            met, rest = met[near], rest[near]
            if (closed or not open_.any()) and not rest.any():
                return met, low[met]
            read *= 4


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, k: int):
    """Each task's k best documents for every query, from ``doc_id``, ``m``, ``terms`` and ``counts``."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q, _, _ in queries}

        def read(parts: list[pd.DataFrame]) -> None:
            shard = Shard(pd.concat(parts, ignore_index=True), n_terms)
            for query, terms, weights in queries:
                ids, scores = best[query]
                found, score = shard.best(terms, weights, k, int(scores[-1]) if len(ids) == k else 1, FIRST_READ)
                ids, scores = np.concatenate([ids, shard.ids[found]]), np.concatenate([scores, score])
                first = np.lexsort((ids, -scores))[:k]
                best[query] = ids[first], scores[first]

        waiting, entries, rows = [], 0, 0
        for frame in frames:
            waiting.append(frame)
            rows += len(frame)
            entries += int(frame["terms"].str.len().sum())
            if rows >= SHARD_DOCUMENTS or entries >= SHARD_ENTRIES:
                read(waiting)
                waiting, entries, rows = [], 0, 0
        if rows:
            read(waiting)
        for query, (ids, scores) in best.items():
            if len(ids):
                yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores})

    return search


def _ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """``query`` (a place in ``items``), ``rank``, ``doc_id`` and ``score`` for a bounded number of queries."""
    terms = sorted({t for item in items for t in item})
    counted = in_small_batches(docs).where("doc_id is not null").select("doc_id", term_counts(terms)("text").alias("c"))
    counted = materialize(counted.select("doc_id", "c.*").where("length > 0"))
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = {r["term"]: r["n"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    number, queries = {t: i for i, t in enumerate(terms)}, []
    for q, item in enumerate(items):
        own, often = np.unique(np.array([number[t] for t in item], np.int64), return_counts=True)
        useful = weight[own] > 0
        if useful.any():
            queries.append((q, own[useful], (often * weight[own])[useful]))
    # Decimals: the product outgrows 64 bits in a large corpus.
    m = F.expr(f"75 + (25 * cast(length as decimal(18, 0)) * {total}BD) div {max(1, length)}BD").alias("m")
    found = counted.where(F.size("terms") > 0).select("doc_id", m, "terms", "counts").mapInPandas(
        _search(queries, len(terms), k), "query int, doc_id long, score long")
    # Tasks' results meet in parts first, so that no task sorts those of all tasks.
    parts = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(32))), k, "query", "part")
    return _ranked(parts, k, "query").select("query", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items with their terms, at most :data:`QUERY_TERMS` terms at a time; one empty block if there are none."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        terms = terms_of(row["text"])
        if block and size + len(terms) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the k best documents for every item.

    A term counts more the fewer documents hold it, and the more often it stands in a
    short document. Ties go to the smaller ``doc_id``. Only scores above 0 are returned, so
    items without terms, or whose terms no document holds, have no row. Null texts hold no
    terms. Repeated documents are ranked one by one, those without an id take no part, and
    equal items are answered once.
    Items are read in blocks of :data:`QUERY_TERMS` terms, each against all documents.
    """
    spark, result = docs.sparkSession, None
    for block in _blocks(items):
        ids = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], "query int, item_id long")
        found = _search_block(docs, [terms for _, terms in block], k).join(F.broadcast(ids), "query")
        found = found.select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_matches(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """The documents most like each benchmark item, which may have leaked into them."""
    docs, items = (spark.read.parquet(f"{input_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs.select("doc_id", "text"), items, k)
