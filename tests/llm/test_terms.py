"""Byte-pair encoding, lexical search and the source audit, against the library and plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from landflow.llm import byte_pairs, lexical_search, source_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PARTS = [" ", "  ", "\n", "\r\n", "\t", "'", "'s", "'re", "'ll", "'LL", "'d", "a", "the", " and", "é", "日本", "😀", "1", "23", "!", "...",
         "\xa0", "\x1c", "\x85", "x" * 50, "n't", "é", "　", "²", " ontion"]


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(byte_pairs.read_ranks())


def split(ids, counts):
    ends = np.cumsum(counts)
    return [ids[end - n:end].tolist() for end, n in zip(ends, counts)]


def test_ids_equal_the_library(codec):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "a" * 3000, "'", " ", "\n", *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(5000))]
    texts += ["a" + chr(i) + "1" + chr(i) + "!" + chr(i) + " b" for i in range(1, 0x3000)]
    ids, counts = codec.encode(texts)
    assert split(ids, counts) == library.encode_ordinary_batch(texts)
    data, sizes = codec.decode(ids, counts)
    assert data.tobytes() == "".join(texts).encode() and sizes.tolist() == [len(t.encode()) for t in texts]


def test_every_entry_has_a_place_of_its_own(codec):
    places = codec.hash.place_of_key
    assert sorted(places.tolist()) == list(range(len(codec.ranks)))
    one = byte_pairs.PerfectHash([b"only"])
    assert one.place_of_key.tolist() == [0]


def test_words_are_right_after_the_memory_is_emptied(codec, monkeypatch):
    texts = [f"unusualword{i} again" for i in range(50)]
    whole = split(*codec.encode(texts))
    monkeypatch.setattr(byte_pairs, "CACHED_WORDS", 3)
    assert [split(*codec.encode([t]))[0] for t in texts] == whole


def documents(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int").write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_round_trip_report(spark, scratch):
    texts = [None, "", "It's   here\n", "many words 12345 " * 20_000]
    documents(spark, scratch, [(i, t, "en", "s", 7) for i, t in enumerate(texts)] + [(1, "", None, None, None)])
    rows = sorted(byte_pairs.byte_pair_round_trip(spark, scratch).collect())
    assert [r.doc_id for r in rows] == [0, 1, 1, 2, 3] and [r.n_tokens for r in rows[:3]] == [0, 0, 0]
    assert rows[-1].decoded_sha256 == hashlib.sha256(texts[3].encode()).hexdigest()
    assert rows[0].ids_sha256 == rows[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_null_ids_decode_to_null(spark, codec):
    rows = spark.createDataFrame([(None,), ([],), ([codec.ranks[b"the"], codec.ranks[b" and"]],)], "ids array<int>")
    assert [r.decoded for r in byte_pairs.decode_documents(rows, codec).collect()] == [None, b"", b"the and"]


def test_an_empty_table_gives_no_rows(spark, scratch):
    docs = documents(spark, scratch, [])
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert byte_pairs.byte_pair_round_trip(spark, scratch).isEmpty()
    assert lexical_search.ranked_search(docs, items).isEmpty() and lexical_search.ranked_search(docs, items.limit(0)).isEmpty()
    assert source_audit.compare_sources(docs).isEmpty()


def plain_search(docs, items, k):
    terms = lambda t: [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, total, df, out = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c), []
    for item, text in items:
        weights = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))) for t in terms(text)]
        scores = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights if t in c), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [lexical_search.QUERY_TERMS, 10])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", block)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(.6)) % 300}" for _ in range(4000)]
    text = lambda most: rng.choice(" -\n").join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(40)) for i in range(700)] + [(800, None), (801, ""), (802, "W1 w1É é"), (803, text(30_000))]
    # Many equal texts: ties over the last rank.
    docs += [(900 + i, "w7 w8 w9") for i in range(40)]
    items = [(i, text(12)) for i in range(25)] + [(50, None), (51, "?"), (52, "w1É w7 w7 w8"), (53, "nowhere")]
    found = lexical_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 20)


def plain_audit(rows, least, most):
    held, n, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        n[lang or "", source or ""].update(terms)
    for lang, df in held.items():
        kept, sources = [t for t, c in df.items() if c >= least], [s for la, s in n if la == lang]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = shares(sum((n[lang, s] for s in sources), Counter())), {s: shares(n[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t) for t in kept if n[lang, s][t] and p[s][t] > q[t])[:most]
            out += [(lang, s, part, item, -v, r + 1) for part, found in (("pair", pairs), ("term", terms)) for r, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_a_plain_version(spark, monkeypatch, small):
    if small:
        for name, value in (("FIRST_BYTES", 1), ("CELLS", 50), ("SOURCES_AT_ONCE", 2), ("HELD_COUNTS", 20), ("HELD_TERMS", 10), ("MAP_BITS", 64)):
            monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(4)
    words = ["a", "ab", "abc", "Abcdefgh", "abcdefghi", "abcdefghijklmno", "é", "éé", "日本語日本語", *(f"{'xy' * (i % 9)}z{chr(97 + i % 26)}" for i in range(60))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "é", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("one two", "fr", "alone"), ("one two", "fr", "other"), ("ab " * 50_000, "en", "s1")] + rows[:5]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_audit.compare_sources(docs, 8, 5).collect())) == plain_audit(rows, 8, 5)
