"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles. Documents with equal sets form a class, and
all work is on classes. The k smallest hashes of a set are its sketch. Sets that overlap
much share many neighbouring pairs of sketch values, so inverted lists hold classes by
such pairs. What the lists bring together is estimated on the union's sketch, then
confirmed on the full sets. A large group is compared within blocks first; only what these
leave unconnected meets the whole group, and only links that hold a group together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.sources.shared import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH = 32
#: Sketch pairs that similar sets share at least. At 80 % similarity they share 21 of 31 on average, with a
#: standard deviation below 4. Sets smaller than the sketch share at least 0.6 n - 1 of their n - 1 pairs,
#: or 17 if the other set is larger than the sketch: up to 7 of its 32 values are new, and each breaks two of 31 pairs.
LEAST_SHARED, LEAST_SHARED_SMALL = 5, 17
#: Estimates this far below the limit are dropped unseen: more than four standard deviations.
ESTIMATE_SLACK = 0.3
CACHED_WORDS = 200_000
#: Bits of the map that tells tasks which documents' full sets are needed: 8 MB, whatever the corpus.
MARKS = 1 << 26
#: Most classes, and shingles, of a group's block; two blocks are compared at a time, so many columns at once.
BLOCK_MEMBERS, BLOCK_SHINGLES, COLUMNS = 256, 4_000_000, 4096
#: Members, on average, that all blocks of a group share.
PIVOTS = 8


def _mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads them evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, size: int):
        import xxhash

        self.hash, self.size, self.words = xxhash.xxh3_64_intdigest, size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """A–Z count as lower case; words are runs without ASCII white space. Fewer words than a shingle make one."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.int64)
        if len(words) < self.size:
            return np.array([self.hash(b" ".join(words))], np.uint64).view(np.int64)
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = self.hash(w)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        out = np.zeros(len(h) - self.size + 1, np.uint64)
        for k in range(self.size):
            out = _mixed(out + h[k:len(h) - self.size + 1 + k])
        return np.unique(out.view(np.int64))


def sketches(text: str | Column, size: int) -> Column:
    """Column function: ``n`` (shingles), ``node`` (a 128-bit digest of the set) and ``sketch``."""
    import xxhash

    @F.pandas_udf("n long, node binary, sketch array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        for texts in batches:
            sets = [shingles(t) for t in texts]
            yield pd.DataFrame({
                "n": np.array([len(s) for s in sets], np.int64),
                "node": pd.Series([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], dtype=object),
                "sketch": pd.Series([s[:SKETCH] for s in sets], dtype=object)})

    return sketch(text)


def marked_keys(rows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every ``row_key``. Other keys may share a bit, so it only rules out."""
    bit = F.col("row_key").bitwiseAND(MARKS - 1)
    words = rows.groupBy(F.shiftright(bit, 5).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int"))).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 32, np.uint32)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return marks


def _marked(keys: pd.Series, marks: Broadcast) -> np.ndarray:
    bit = keys.to_numpy(np.int64) & (MARKS - 1)
    return (marks.value[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


def is_marked(row_key: Column, marks: Broadcast) -> Column:
    """Column function: whether the key's bit is set. False rules the key out."""

    @F.pandas_udf("boolean")
    def look(keys: pd.Series) -> pd.Series:
        return pd.Series(_marked(keys, marks))

    return look(row_key)


def shingle_sets(text: Column, row_key: Column, marks: Broadcast, size: int) -> Column:
    """Column function: ``node`` and the full set of ``shingles`` of rows with a marked key, null for others."""
    import xxhash

    @F.pandas_udf("node binary, shingles array<long>")
    def full(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        for texts, keys in batches:
            sets = [shingles(t) if m else None for t, m in zip(texts, _marked(keys, marks))]
            yield pd.DataFrame({
                "node": pd.Series([None if s is None else xxhash.xxh3_128_digest(s.tobytes()) for s in sets], dtype=object),
                "shingles": pd.Series(sets, dtype=object)})

    return full(text, row_key)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of an edge ``a``–``b``; connected nodes share a root.

    Every node joins its smallest neighbour, and the joined nodes become the next
    round's graph. Nodes must be digests: in random order a constant share goes each round.
    """
    edges, rounds = materialize(edges), []
    while not rounds or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                            .select("node", F.least("node", "root").alias("root")))
        rounds.append(joins)
        root = lambda end: joins.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        edges = materialize(edges.join(root("a"), "a").join(root("b"), "b")
                            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct())
    result = rounds[0]
    for joins in rounds[1:]:
        later = joins.select(F.col("node").alias("root"), F.col("root").alias("later"))
        result = result.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return result


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """``key`` and ``row_key``: the lists that can bring similar classes together.

    A class that shares fewer pairs than similar sets must share appears in no list.
    Of the others, the longest lists are left out as far as that number allows, which
    removes passages that many documents quote.
    """
    pairs = F.transform(F.slice("sketch", 2, SKETCH), lambda v, i: F.xxhash64(F.get("sketch", i), v))
    entries = classes.select("row_key", "n", F.explode(pairs).alias("key"))
    lengths = materialize(entries.groupBy("key").agg(F.count("*").alias("length")).where("length > 1"))
    # Most pairs belong to one class only. The map keeps them from moving to meet the lengths.
    marks = classes.sparkSession.sparkContext.broadcast(marked_keys(lengths.select(F.col("key").alias("row_key"))))
    shared = entries.where(is_marked(F.col("key"), marks)).join(lengths, "key").groupBy("row_key", "n").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"))
    small = F.least(F.greatest(F.ceil(0.6 * F.col("n") - 1), F.lit(1)), F.lit(LEAST_SHARED_SMALL))
    least = F.when(F.col("n") < SKETCH, small).otherwise(LEAST_SHARED)
    kept = F.slice("lists", F.lit(1), F.greatest(F.size("lists") - least + 1, F.lit(0)).cast("int"))
    return shared.select("row_key", F.explode(kept).alias("l")).select("l.key", "row_key")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of incidence matrices a few thousand columns wide."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    columns = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, columns, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        incidence = np.zeros((len(sets), min(COLUMNS, columns - low)), np.float32)
        incidence[rows[part], column[part] - low] = 1
        out += incidence @ incidence.T
    out[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return out


def _estimates(drawn: list[np.ndarray]) -> np.ndarray:
    """Estimated similarity of all pairs: shared values among those of the union that both sketches reach."""
    last = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in drawn])
    reached = np.array([np.searchsorted(s, last, side="right") for s in drawn])
    common = _common(drawn)
    # The sketch that ends first is whole up to there; of the other, only the values below count.
    own = np.array([len(s) for s in drawn])
    first = last[:, None] <= last[None, :]
    union = np.where(first, own[:, None] + reached.T, reached + own[None, :]) - common
    return common / np.maximum(union, 1)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix connects."""
    left, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            at = ahead.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            links += [(at, int(f)) for f in found]
            ahead += found.tolist()
    return links


def _blocks() -> Column:
    """Number of blocks that hold a group's members, as an aggregate."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _each(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _within_blocks(members: DataFrame) -> DataFrame:
    """Members of each ``head``'s group, dealt into blocks ``i``. A few pivots are in every block and tie them together."""
    sizes = members.groupBy("head").agg(_blocks().alias("blocks"), F.count("*").alias("size"))
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("size")) < PIVOTS
    places = F.when(pivot, _each("blocks")).otherwise(F.array(_block_of("blocks")))
    return members.join(sizes, "head").select("head", "node", "n", F.explode(places).alias("i"), F.lit(0).cast("long").alias("j"))


def _with_all(rest: DataFrame, members: DataFrame) -> DataFrame:
    """Blocks ``i`` and ``j`` in which every member of ``rest`` meets all members of its group."""
    sizes = (rest.groupBy("head").agg(_blocks().alias("rest_blocks"))
             .join(members.groupBy("head").agg(_blocks().alias("blocks")), "head"))
    one = rest.join(sizes, "head").select("head", "node", "n", F.explode(_each("blocks")).alias("i"), _block_of("rest_blocks").alias("j"))
    other = members.join(sizes, "head").select("head", "node", "n", _block_of("blocks").alias("i"), F.explode(_each("rest_blocks")).alias("j"))
    return one.unionByName(other).distinct()


def _only_of(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``node`` is in the blocks, and a few others: a bitmap spares most of the rest from moving."""
    key = F.xxhash64("node")
    marks = table.sparkSession.sparkContext.broadcast(marked_keys(blocks.select(key.alias("row_key"))))
    return table.where(is_marked(key, marks))


def _in_large_groups(members: DataFrame) -> DataFrame:
    """Members of groups that fill more than one block."""
    large = members.groupBy("head").agg(_blocks().alias("blocks")).where("blocks > 1").select("head")
    return members.join(large, "head", "left_semi")


def _with_partners(members: DataFrame, drawn: DataFrame, percent: int) -> DataFrame:
    """Members whose estimate with another member of their group comes near the limit.

    Most members of a large group find a partner in their own block. Only the rest meet the whole group.
    """

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        near = _estimates(group["sketch"].tolist()) >= percent / 100 - ESTIMATE_SLACK
        n = group["n"].to_numpy()
        near &= 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
        return group.loc[near.sum(1) > 1, ["head", "node", "n"]]

    def near(blocks: DataFrame) -> DataFrame:
        # The sketches join last, so they move as little as possible.
        blocks = materialize(blocks)
        found = blocks.join(_only_of(blocks, drawn), "node").groupBy("head", "i", "j").applyInPandas(estimate, "head long, node binary, n long")
        return found.distinct()

    found = materialize(near(_within_blocks(members)))
    rest = materialize(_in_large_groups(members).join(found, ["head", "node"], "left_anti"))
    return found if rest.isEmpty() else materialize(found.unionByName(near(_with_all(rest, members))).distinct())


def _outside_largest(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of large groups that are not yet connected with most of their group."""
    rooted = materialize(_in_large_groups(members).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    largest = (rooted.groupBy("head", "root").agg(F.count("*").alias("size"))
               .groupBy("head").agg(F.max(F.struct("size", "root"))["root"].alias("largest")))
    return rooted.join(largest, "head").where("root <> largest").select("head", "node", "n")


def _connected(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all members linked by their full sets.

    Blocks link most of a large group. What is connected needs no further links, so
    only members outside a group's largest part are compared with the whole group.
    """

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        common, n = _common(group["shingles"].tolist()), group["n"].to_numpy()
        links = _forest(100 * common >= percent * (np.add.outer(n, n) - common))
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": [node[a] for a, _ in links], "b": [node[b] for _, b in links]}, dtype=object)

    def links(blocks: DataFrame, sets: DataFrame) -> DataFrame:
        found = blocks.join(sets, "node").groupBy("head", "i", "j").applyInPandas(confirm, "a binary, b binary")
        return materialize(found.distinct())

    found = links(_within_blocks(members), sets)
    roots = components(found)
    rest = materialize(_outside_largest(members, roots))
    if rest.isEmpty():
        return roots
    blocks = materialize(_with_all(rest, members))
    return components(found.unionByName(links(blocks, _only_of(blocks, sets))))


def group_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and ``group`` for every row; linked documents share a group.

    Documents link when their sets' intersection is at least ``percent`` of the union.
    Texts that are null or without words have no group. Other columns are ignored;
    repeated rows share a group.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    drawn = docs.select("doc_id", _row_key().alias("row_key"), sketches("text", size).alias("s"))
    rows = materialize(drawn.select("doc_id", "row_key", "s.*"))
    classes = materialize(rows.where("n > 0").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    # Lists with the same head overlap, so their classes meet once, as that head's group.
    lists = materialize(_inverted_lists(classes))
    heads = lists.groupBy("key").agg(F.min("row_key").alias("head"), F.count("*").alias("length")).where("length > 1")
    members = lists.join(heads, "key").select("head", "row_key").distinct().join(classes.drop("sketch"), "row_key")
    members = materialize(members.select("head", "node", "n"))
    near = _with_partners(members, classes.select("node", "sketch"), percent)
    # The full sets come from one document of each class.
    wanted = marked_keys(near.select("node").distinct().join(classes.select("node", "row_key"), "node"))
    marks = docs.sparkSession.sparkContext.broadcast(wanted)
    # Filtered once written: Spark would make the sets a second time for a filter before that.
    sets = materialize(docs.select(shingle_sets(F.col("text"), _row_key(), marks, size).alias("s")).select("s.*")).where("node is not null")
    roots = _connected(near, sets, percent)
    grouped = rows.select("doc_id", "row_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return grouped.join(roots, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("root", "node").alias("group"))


def _with_first(grouped: DataFrame) -> DataFrame:
    """The rows with ``component_id``, the smallest ``doc_id`` of their group."""
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "group", "left").withColumn(
        "component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first")))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group, with all its columns; documents without words all stay."""
    grouped = materialize(_with_first(group_duplicates(docs, size, percent)))
    kept = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Rows that repeat, or share an id within a group, are told apart by their place in the group.
    keys = kept.where("group is not null").groupBy("group").agg(F.min("row_key").alias("_key"), F.count("*").alias("_rows"))
    once = materialize(keys.select("_key", "_rows").unionByName(
        kept.where("group is null").select(F.col("row_key").alias("_key"), F.lit(1).cast("long").alias("_rows")).distinct()))
    # Most documents stay, and the map shows which surely do. Only the texts of the others move to meet the keys.
    gone = grouped.select("row_key").join(once.select(F.col("_key").alias("row_key")), "row_key", "left_anti")
    repeated = once.where("_rows > 1").select(F.col("_key").alias("row_key"))
    marks = docs.sparkSession.sparkContext.broadcast(marked_keys(gone.unionByName(repeated)))
    doubtful = docs.where(is_marked(_row_key(), marks)).withColumn("_key", _row_key()).join(once, "_key")
    stay = docs.where(~is_marked(_row_key(), marks)).unionByName(doubtful.where("_rows = 1").select(*docs.columns))
    if repeated.isEmpty():
        return stay
    return stay.unionByName(doubtful.where("_rows > 1").dropDuplicates(["_key"]).select(*docs.columns))


def duplicate_report(spark: SparkSession, input_dir: str, size: int = 4) -> DataFrame:
    """Per document: its number of shingles, its group's smallest id, and whether it is the one to keep."""
    grouped = _with_first(group_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"), size))
    return grouped.select("doc_id", "n_shingles", "component_id",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
