"""Exact search for the vectors with the highest inner product, by KD-trees per shard.

Candidates are dealt into shards. Each shard's tree halves its vectors at the median of
their widest component and keeps a tight box for every leaf. A box bounds the inner
product of all its vectors with a query, so a query visits leaves from the highest bound
down and stops at its k-th score. The first shard's k-th score goes with the query to
all others, where few leaves are left to visit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landflow.sources.shared import materialize

SHARD_VECTORS, BLOCK_QUERIES, LEAF_VECTORS = 8192, 2048, 256
#: Ids within a shard are ranked, and the rank fills the low bits of a score, so ties go to smaller ids.
RANK = 1 << 16
LOWEST = np.iinfo(np.int64).min


def usable_vectors(table: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: components as floor(scale * x). Repeated rows count once.

    Rows without an id, with a null or non-finite component, or of another length than
    most take no part.
    """
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.select(F.col(id_column).alias("vec_id"), F.when(fine, F.transform(x, lambda c: F.floor(c * scale))).alias("v"))
    rows = rows.where("vec_id is not null and v is not null")
    length = rows.agg(F.mode(F.size("v"), True)).first()[0]
    return rows.where(F.size("v") == F.lit(length)).distinct()


def _pack(rows: DataFrame, number: int, name: str, *more: str) -> DataFrame:
    """Rows dealt by id into ``number`` groups, each one row of packed arrays."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        packed = {c: [group[c].to_numpy(np.int64).tobytes()] for c in ("vec_id", *more)}
        return pd.DataFrame({name: group[name].iloc[:1].to_numpy(), "v": [np.stack(group["v"]).astype(np.float64).tobytes()], **packed})

    columns = "".join(f", {c} binary" for c in ("vec_id", *more))
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(number)))
    return dealt.groupBy(name).applyInPandas(pack, f"{name} long, v binary{columns}")


def leaves(v: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf, after median splits of the widest component."""
    open_parts, done = [np.arange(len(v))], []
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= LEAF_VECTORS:
            done.append(rows)
            continue
        part = v[rows]
        widest = np.argmax(part.max(0) - part.min(0))
        half = len(rows) // 2
        order = np.argpartition(part[:, widest], half)
        open_parts += [rows[order[:half]], rows[order[half:]]]
    return done


def search_shard(ids: np.ndarray, v: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, ids and scores of each query's k best in one shard, none below its ``floor``."""
    parts = leaves(v)
    low, high = np.stack([v[p].min(0) for p in parts]), np.stack([v[p].max(0) for p in parts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), LOWEST)
    active = np.arange(len(queries))
    for turn in range(len(parts)):
        leaf = order[active, turn]
        bound = bounds[active, leaf]
        goes_on = (bound >= floor[active]) & (bound * RANK + RANK > best[active, 0])
        active, leaf = active[goes_on], leaf[goes_on]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
        for rows in np.split(by_leaf, cuts):
            part, q = parts[leaf[rows[0]]], active[rows]
            scores = (queries[q] @ v[part].T).astype(np.int64)
            keys = scores * RANK + (RANK - 1 - part)
            keys[(scores < floor[q][:, None]) | (ids[part] == query_ids[q][:, None])] = LOWEST
            better = keys.max(1) > best[q, 0]
            q, keys = q[better], keys[better]
            best[q] = np.partition(np.concatenate([best[q], keys], axis=1), -k, axis=1)[:, -k:]
        # After partitioning, the first of the k best is the lowest.
    query, place = np.nonzero(best > LOWEST)
    keys = best[query, place]
    return query, ids[RANK - 1 - keys % RANK], keys // RANK


def _search(blocks: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    def search(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids, query_ids = np.frombuffer(row.vec_id, np.int64), np.frombuffer(row.query_id, np.int64)
                v, queries = np.frombuffer(row.v).reshape(len(ids), -1), np.frombuffer(row.q).reshape(len(query_ids), -1)
                query, found, score = search_shard(ids, v, query_ids, queries, np.frombuffer(row.floor, np.int64), k)
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": found, "score": score})

    # Each block goes to many shards, which Spark's estimate of its size leaves out: unasked, it would broadcast them all.
    return blocks.hint("merge").join(shards, "shard").mapInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k highest inner products.

    Both tables have ``vec_id`` and ``v``, integers. A query's own id is no candidate;
    ties go to the smaller id; fewer candidates give fewer rows.
    """
    vectors, queries = materialize(vectors), materialize(queries)
    shards_number = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks_number = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    shards = materialize(_pack(vectors, shards_number, "shard"))

    def against(rows: DataFrame, numbers: Column) -> DataFrame:
        packed = _pack(rows, blocks_number, "block", "floor").withColumnsRenamed({"v": "q", "vec_id": "query_id"})
        return _search(packed.withColumn("shard", F.explode(numbers)), shards, k)

    first_shard = shards.agg(F.min("shard")).first()[0] or 0
    found = materialize(against(queries.withColumn("floor", F.lit(LOWEST)), F.array(F.lit(first_shard))))
    if shards_number > 1:
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(LOWEST)).alias("floor"))
        floored = queries.join(kth, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards_number - 1)), lambda s: s != first_shard)
        found = found.unionByName(against(floored, others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = materialize(usable_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"), "vec_id", "embedding", 64))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
