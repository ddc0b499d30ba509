"""How far sources of one language differ in their words, and which words set a source apart.

Only terms that enough documents of a language hold are compared. They are found without
counting every term there is: term prefixes are counted first, and a term is looked at
further only while enough documents hold its prefix. Prefixes grow until only whole terms
are left, so the long tail of rare terms drops out early.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.sources.shared import materialize

#: Every other ASCII character becomes a space, A–Z become a–z. Bytes beyond ASCII stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LEAST_DOCUMENTS, MOST_TERMS = 30, 50
#: Bytes of the first prefixes, and how many times longer the next ones are. A space ends a whole term.
FIRST_BYTES, GROWTH = 8, 3
#: Bits of the map that tells tasks which prefixes are still of interest. Others may share a bit: it only rules out.
MAP_BITS = 1 << 24
#: Counts that a task holds before it hands them on, and terms whose fate it remembers.
HELD_COUNTS, HELD_TERMS = 1_000_000, 500_000
#: Cells, and sources, of the tables in which sources are compared.
CELLS, SOURCES_AT_ONCE = 100_000, 500


def _map_of(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every ``lang`` and ``key``."""
    place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b" "), "key")) % MAP_BITS
    words = keys.groupBy(F.shiftright(place, 5).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")).toPandas()
    bits = np.zeros(MAP_BITS // 32, "<u4")
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype("<u4")
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


class Keys(dict):
    """What a term counts as: its prefix of ``length`` bytes, or itself; None if its ``before`` bytes were ruled out."""

    def __init__(self, lang: bytes, length: int | None, before: int | None, alive: np.ndarray | None):
        super().__init__()
        self.lang, self.length, self.before, self.alive = lang, length, before, alive

    def __missing__(self, term: bytes) -> bytes | None:
        if len(self) > HELD_TERMS:
            self.clear()
        self[term] = key = self._key(term)
        return key

    def _key(self, term: bytes) -> bytes | None:
        if self.alive is not None:
            # Terms that an earlier prefix held whole are settled.
            asked = term + b" " if self.before is None else term[:self.before]
            if (self.before is not None and len(term) <= self.before) or not self.alive[zlib.crc32(self.lang + b" " + asked) % len(self.alive)]:
                return None
        return term + b" " if self.length is None or len(term) <= self.length else term[:self.length]


def _counted(docs: DataFrame, by: list[str], once: bool, keys: Callable[[bytes], Keys]) -> DataFrame:
    """``key`` and ``n`` per group: occurrences of every whole term, or with ``once`` the documents that hold each key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict[str, Keys] = {}
        held: dict[tuple, Counter] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for group, found in held.items():
                if not once:
                    # Occurrences were counted by term, which is faster. Each term has its own key.
                    found = {readers[group[0]][term]: n for term, n in found.items()}
                found.pop(None, None)
                columns = [pa.repeat(value, len(found)) for value in group]
                yield pa.record_batch([*columns, pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], [*by, "key", "n"])
            held.clear()

        for batch in batches:
            for *group, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                lang = group[0]
                if lang not in readers:
                    readers[lang] = keys(lang.encode())
                found = held.setdefault(tuple(group), Counter())
                found.update(set(map(readers[lang].__getitem__, terms)) if once else terms)
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from counts()
        yield from counts()

    schema = ", ".join([*(f"{c} string" for c in by), "key binary", "n long"])
    texts = docs.select(*by, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, schema).groupBy(*by, "key").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang`` and ``key`` (the term and a space) of all terms that ``least`` documents of the language hold."""
    spark, length, before, alive, kept = docs.sparkSession, FIRST_BYTES, None, None, None
    whole = F.substring("key", -1, 1) == F.lit(b" ")
    while True:
        keys = _keys(length, before, alive)
        often = materialize(_counted(docs, ["lang"], True, keys).where(F.col("n") >= least).select("lang", "key"))
        terms = often.where(whole)
        kept = terms if kept is None else kept.unionByName(terms)
        prefixes = often.where(~whole)
        if prefixes.isEmpty():
            return kept
        alive, before, length = spark.sparkContext.broadcast(_map_of(prefixes)), length, GROWTH * length


def _keys(length: int | None, before: int | None, alive: Broadcast | None) -> Callable[[bytes], Keys]:
    return lambda lang: Keys(lang, length, before, None if alive is None else alive.value)


def term_shares(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Counts of the frequent terms, and the groups they are counted in.

    ``lang``, ``source``, ``key`` and ``n`` where a source holds the term; and ``lang``,
    ``source``, ``total`` and ``terms`` (of the language) for every source.
    """
    kept = materialize(frequent_terms(docs, least))
    alive = docs.sparkSession.sparkContext.broadcast(_map_of(kept))
    counts = materialize(_counted(docs, ["lang", "source"], False, _keys(None, None, alive)).join(kept, ["lang", "key"], "left_semi"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["total", "terms"]))
    return counts, materialize(groups)


def _share(n: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share of all terms in units of 10^-9, plus one; decimals keep it exact."""
    wide = lambda c: F.col(c).cast("decimal(20, 0)")
    count = wide(n) if isinstance(n, str) else n.cast("decimal(20, 0)")
    return F.lit(1).cast("long") + F.call_function("div", (count + 5) * F.lit(1_000_000_000), F.greatest(wide(total) + 5 * wide(terms), F.lit(1)))


def _between_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of every two sources of a language, each pair both ways.

    A table has a row for each source and a column for some of the terms. Tasks add up
    the differences within their table, so no pair of sources is listed for every term.
    """
    size = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).select(
        "lang", F.ceil(F.col("sources") * F.col("terms") / CELLS + 1).alias("tables"),
        F.ceil(F.col("sources") / SOURCES_AT_ONCE).alias("blocks"))
    sized = groups.join(size, "lang")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    empty = sized.select("lang", "source", _share(F.lit(0), "total", "terms").alias("p"), F.lit(None).cast("binary").alias("key"),
                         "blocks", each("tables").alias("table"))
    filled = counts.join(sized, ["lang", "source"]).select(
        "lang", "source", _share("n", "total", "terms").alias("p"), "key", "blocks", F.pmod(F.xxhash64("key"), "tables").alias("table"))
    cells = empty.unionByName(filled).select("lang", "source", "p", "key", "table", each("blocks").alias("block"), "blocks")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        absent = frame["key"].isna()
        bases, rest = frame[absent].sort_values("source"), frame[~absent]
        names = bases["source"].to_numpy()
        column, found = pd.factorize(rest["key"])
        table = np.repeat(bases["p"].to_numpy(np.int64)[:, None], len(found), 1)
        table[np.searchsorted(names, rest["source"].to_numpy()), column] = rest["p"]
        own = [i for i in range(len(names)) if i % frame["blocks"].iloc[0] == frame["block"].iloc[0]]
        parts = [pd.DataFrame({"source": names[i], "item": np.delete(names, i), "value": np.delete(np.abs(table - table[i]).sum(1), i)})
                 for i in own]
        out = pd.concat([pd.DataFrame({"source": [], "item": [], "value": []}), *parts]).astype({"value": "int64"})
        return out.assign(lang=frame["lang"].iloc[0])[["lang", "source", "item", "value"]]

    found = cells.groupBy("lang", "table", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _marked_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does, with the difference of their shares."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = counts.groupBy("lang", "key").agg(F.sum("n").alias("lang_n")).join(whole, "lang")
    both = counts.join(groups, ["lang", "source"]).join(usual, ["lang", "key"])
    value = _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")
    item = F.col("key").cast("string").substr(F.lit(1), F.length(F.col("key").cast("string")) - 1)
    return both.select("lang", "source", item.alias("item"), value.alias("value")).where("value > 0")


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: the report on every source of every language.

    Part ``pair`` ranks the language's other sources by how much their use of frequent
    terms differs. Part ``term`` ranks the up to ``most`` terms that the source uses more
    than the language as a whole. Null texts, languages and sources count as empty.
    Repeated rows count as often as they occur; an empty table gives no row.
    """
    docs = in_small_batches(docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]))
    counts, groups = term_shares(docs, least)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    report = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return report("pair", _between_sources(counts, groups)).unionByName(
        report("term", _marked_terms(counts, groups)).where(F.col("rank") <= most))


def source_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report of :func:`compare_sources` on all documents."""
    return compare_sources(spark.read.parquet(f"{input_dir}/documents.parquet"))
