"""Rules that reject low-quality documents: counts of repeats, and character n-gram perplexity.

Spark counts runs of five characters over all documents, by language. From the counts
comes a modified Kneser-Ney model with all its lower orders, which grows with the corpus.
Every task holds the probabilities of frequent n-grams; where that is not all of them, the
others stay in a table that the documents' rare n-grams are joined to. A document goes when its perplexity lies outside the band of its
language: text in senseless order surprises the model, endless repeats bore it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.sources.shared import materialize

ORDER = 5
#: Bits of a character in a packed n-gram. Characters beyond the first PLACES share the places of others.
BITS, PLACES = 12, 4093
#: N-grams of all languages together that every task holds, 12 bytes each. Beyond them, Spark computes and joins the model.
MOST_NGRAMS = 2_000_000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that are counted or scored at a time.
CHUNK_CHARS = 1_000_000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Half-width of a band in nats per character: a fixed part, and deviations that shrink with length.
BAND_FLOOR, BAND_DEVIATIONS = 0.02, 3.0


def ngram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of all texts, one that ends at each character, end to end; and each text's length."""
    before = ORDER - 1
    points = np.frombuffer("".join([" " * before + t for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.where(points < PLACES, points, points % PLACES).astype(np.int64)
    places[(points >= 9) & (points <= 13)] = ord(" ")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    keys = np.zeros(len(places), np.int64)
    for i in range(ORDER):
        keys[before:] |= places[i:len(places) - before + i] << (BITS * (before - i))
    own = np.ones(len(places), bool)
    heads = np.cumsum(lengths + before) - lengths - before
    for i in range(before):
        own[heads + i] = False
    return keys[own], lengths


def _chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    sizes = frame["text"].str.len().cumsum() // CHUNK_CHARS
    return (part for _, part in frame.groupby(sizes.to_numpy(), sort=True))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``n`` over all documents. A null language is a language of its own."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = frame["text"].fillna("")
            for part in _chunks(frame):
                for lang, rows in part.groupby("lang", dropna=False):
                    keys, n = np.unique(ngram_keys(rows["text"].tolist())[0], return_counts=True)
                    yield pd.DataFrame({"lang": None if pd.isna(lang) else lang, "key": keys, "n": n})

    return (docs.select("lang", "text").mapInPandas(count, "lang string, key long, n long")
            .groupBy("lang", "key").agg(F.sum("n").alias("n")))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def discounts(often: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more, by how many n-grams occur one to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in often)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])


class NgramModel:
    """One language's n-grams of every order with their probabilities, and the back-off weights of their contexts."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        counts = [(keys[order], n[order])]
        for length in range(ORDER - 1, 0, -1):
            # Shorter n-grams count by the different characters that stand before them.
            counts.append(np.unique(counts[-1][0] & ((1 << BITS * length) - 1), return_counts=True))
        #: From single characters up: keys, probabilities, contexts, back-off weights.
        self.levels: list[tuple[np.ndarray, ...]] = []
        for keys, n in reversed(counts):
            taken = discounts([int((n == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(n, 3)]
            contexts, context = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(context, n)
            left = np.bincount(context, taken) / total
            p = (n - taken) / total[context] + left[context] * self.probability(keys & ((1 << BITS * len(self.levels)) - 1))
            self.levels.append((keys, p.astype(np.float32), contexts, left.astype(np.float32)))

    def probability(self, wanted: np.ndarray, level: int | None = None) -> np.ndarray:
        """Probability of each n-gram's last character after the others; unseen n-grams back off to shorter ones."""
        level = len(self.levels) if level is None else level
        if not level:
            return np.full(len(wanted), 1 / (1 << BITS))
        keys, p, contexts, left = self.levels[level - 1]
        at, seen = _find(keys, wanted)
        out = p[at].astype(np.float64)
        unseen = wanted[~seen]
        if len(unseen):
            at, known = _find(contexts, unseen >> BITS)
            out[~seen] = np.where(known, left[at], 1) * self.probability(unseen & ((1 << BITS * (level - 1)) - 1), level - 1)
        return out


def probabilities(counts: DataFrame) -> DataFrame:
    """``lang``, ``key``, ``n`` and ``p`` of every n-gram: what :class:`NgramModel` gives, for models of any size."""
    # Unlike a null, a structure that holds one equals itself in joins.
    levels = [counts.withColumn("lang", F.struct("lang"))]
    for length in range(ORDER - 1, 0, -1):
        levels.append(materialize(levels[-1].groupBy("lang", _last("key", length).alias("key")).agg(F.count("*").alias("n"))))
    found = levels[-1].select("lang", F.lit(0).cast("long").alias("key"), F.lit(1 / (1 << BITS)).alias("p")).distinct()
    for length, level in enumerate(reversed(levels)):
        often: dict[str | None, list[int]] = {}
        for r in level.groupBy("lang", F.least("n", F.lit(5)).alias("n")).agg(F.count("*").alias("ngrams")).collect():
            often.setdefault(r["lang"]["lang"], [0] * 5)[r["n"] - 1] = r["ngrams"]
        taken = counts.sparkSession.createDataFrame(
            [((lang,), n, float(discounts(seen[:4])[n])) for lang, seen in often.items() for n in (1, 2, 3)],
            "lang struct<lang: string>, few long, taken double")
        context = Window.partitionBy("lang", F.shiftright("key", BITS))
        p = (F.col("n") - F.col("taken") + F.sum("taken").over(context) * F.col("shorter_p")) / F.sum("n").over(context)
        found = (level.withColumns({"few": F.least("n", F.lit(3)), "shorter": _last("key", length)})
                 .join(F.broadcast(taken), ["lang", "few"])
                 .join(found.select("lang", F.col("key").alias("shorter"), F.col("p").alias("shorter_p")), ["lang", "shorter"])
                 .select("lang", "key", "n", p.alias("p")))
    return found.withColumn("lang", F.col("lang.lang"))


def _last(key: str, length: int) -> Column:
    """The last characters of packed n-grams."""
    return F.col(key).bitwiseAND(F.lit((1 << BITS * length) - 1).cast("long"))


def fit_models(docs: DataFrame) -> tuple[Broadcast, DataFrame | None]:
    """Probabilities of all n-grams in the documents.

    First the frequent ones, as sorted keys and probabilities by language, for every task.
    Then a table of the others, if there are more than :data:`MOST_NGRAMS`.
    """
    counts = materialize(count_ngrams(in_small_batches(docs)))
    bits = F.length(F.bin("n"))
    sizes = dict(map(tuple, counts.groupBy(bits).agg(F.count("*")).collect()))
    langs = [r["lang"] for r in counts.select("lang").distinct().collect()]
    held, rare = counts, None
    if sum(sizes.values()) > MOST_NGRAMS:
        table, room, least = materialize(probabilities(counts)), MOST_NGRAMS, max(sizes) + 1
        while sizes.get(least - 1, 0) <= room:
            least -= 1
            room -= sizes.get(least, 0)
        held, rare = table.where(bits >= least), table.where(bits < least)
    frequent = {}
    for lang in langs:
        rows = held.where(F.col("lang").eqNullSafe(F.lit(lang))).drop("lang").toArrow()
        keys = rows["key"].to_numpy()
        if rare is None:
            frequent[lang] = NgramModel(keys, rows["n"].to_numpy()).levels[-1][:2]
        elif len(keys):
            order = np.argsort(keys)
            frequent[lang] = keys[order], rows["p"].to_numpy()[order].astype(np.float32)
    return docs.sparkSession.sparkContext.broadcast(frequent), rare


def _surprise(frequent: Broadcast):
    """Column function of text and language: nats per character from frequent n-grams, and the keys of all others.

    Texts without characters give null.
    """
    none = np.array([-1]), np.ones(1, np.float32)

    # Not an iterator: so it shares one Python worker, and one copy of the texts, with the counts of repeats.
    @F.pandas_udf("nats double, rare array<long>")
    def score(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        frame = pd.DataFrame({"text": texts.fillna(""), "lang": langs})
        nats, rare = pd.Series(np.nan, index=frame.index), {}
        for part in _chunks(frame):
            for lang, rows in part.groupby("lang", dropna=False):
                rows = rows[rows["text"] != ""]
                if rows.empty:
                    continue
                known, p = frequent.value.get(None if pd.isna(lang) else lang, none)
                keys, lengths = ngram_keys(rows["text"].tolist())
                different, place = np.unique(keys, return_inverse=True)
                at, seen = _find(known, different)
                ends = np.cumsum(lengths)
                logs = np.where(seen, np.log(p[at].astype(np.float64)), 0)
                nats[rows.index] = -np.add.reduceat(logs[place], ends - lengths) / lengths
                if not seen.all():
                    others = ~seen[place]
                    cuts = np.cumsum(others)[ends - 1]
                    rare.update(zip(rows.index, np.split(keys[others], cuts[:-1])))
        return pd.DataFrame({"nats": nats, "rare": pd.Series([rare.get(i) for i in frame.index], frame.index, object)})

    return score


def score(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns``, ``lang``, ``chars`` and ``nats`` of every document, written to the shared folder.

    ``nats`` are the mean per character, the logarithm of the perplexity under a model of all
    these documents. Texts without characters give null.
    """
    frequent, rare = fit_models(docs)
    scored = docs.select(*columns, "lang", F.length("text").alias("chars"), _surprise(frequent)("text", "lang").alias("_found"))
    if rare is None:
        return materialize(scored.withColumn("nats", F.col("_found.nats")).drop("_found"))
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    others = scored.select("_row", F.struct("lang").alias("_lang"), F.explode("_found.rare").alias("key"))
    table = rare.select(F.struct("lang").alias("_lang"), "key", (-F.log("p")).alias("more"))
    more = others.join(table, ["_lang", "key"]).groupBy("_row").agg(F.sum("more").alias("_more"))
    nats = F.col("_found.nats") + F.coalesce("_more", F.lit(0)) / F.col("chars")
    return materialize(scored.join(more, "_row", "left").withColumn("nats", nats).drop("_found", "_row", "_more"))


def _repeats(text: str) -> tuple[int, int, int, int, int]:
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = 0
        for i, w in enumerate(windows):
            if w in often:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


REPEATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeats(text: str | Column) -> Column:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated three-word windows."""

    @F.pandas_udf(", ".join(f"{c} long" for c in REPEATS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_repeats(t or "") for t in texts], columns=list(REPEATS), dtype="int64")

    return count(text)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((counts["n_words"] < LEAST_WORDS)
            | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))


def fit_bands(scored: DataFrame) -> dict[str | None, tuple[float, float]]:
    """Median surprise of each language, and the spread of one character's, from ``lang``, ``nats`` and ``chars``.

    Medians hold against the documents that the bands are to reject.
    """
    middle = scored.groupBy("lang").agg(F.percentile_approx("nats", 0.5, 10_000).alias("middle"))
    middles = {r["lang"]: r["middle"] for r in middle.where("middle is not null").collect()}
    off = F.abs(F.col("nats") - _of_language(middles, F.col("lang"))) * F.sqrt("chars")
    spread = scored.groupBy("lang").agg(F.percentile_approx(off, 0.5, 10_000).alias("spread")).collect()
    return {r["lang"]: (middles[r["lang"]], 1.4826 * r["spread"]) for r in spread if r["lang"] in middles}


def _of_language(values: dict[str | None, float], lang: Column) -> Column:
    known = [x for k, v in values.items() if k is not None for x in (F.lit(k), F.lit(float(v)))]
    found = F.create_map(*known)[lang] if known else F.lit(None).cast("double")
    return F.when(lang.isNull(), F.lit(values.get(None)).cast("double")).otherwise(found)


def in_band(nats: Column, chars: Column, lang: Column, bands: dict[str | None, tuple[float, float]]) -> Column:
    """Whether the surprise lies between its language's limits, which are wider for short texts."""
    middle = _of_language({k: m for k, (m, _) in bands.items()}, lang)
    spread = _of_language({k: s for k, (_, s) in bands.items()}, lang)
    return F.coalesce(F.abs(nats - middle) <= BAND_FLOOR + BAND_DEVIATIONS * spread / F.sqrt(chars), F.lit(True))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that pass both the counts and the band of their language."""
    scored = score(docs, F.md5("text").alias("_text"), repeats("text").alias("counts"))
    inside = in_band(F.col("nats"), F.col("chars"), F.col("lang"), fit_bands(scored))
    # Equal texts of a language have equal results.
    rejected = scored.where(base_failed(F.col("counts")) | ~inside).select("_text", F.col("lang").alias("_lang")).distinct()
    return docs.join(rejected, F.md5("text").eqNullSafe(F.col("_text")) & F.col("lang").eqNullSafe(F.col("_lang")), "left_anti")


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: the counts, whether they fail it, its perplexity, and whether it is kept.

    Null texts count as empty and fail for want of words; repeated rows give repeated results.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "lang", "text")
    scored = score(docs, "doc_id", repeats("text").alias("counts"))
    failed = base_failed(F.col("counts"))
    inside = in_band(F.col("nats"), F.col("chars"), F.col("lang"), fit_bands(scored))
    return scored.select("doc_id", "counts.*", failed.alias("base_failed"), (~failed & inside).alias("kept"),
                         F.exp("nats").alias("perplexity"))
