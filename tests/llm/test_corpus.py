"""Operators that compare documents or vectors, the totals, and the pipeline."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from landflow.llm import near_duplicates, quality_rules, vector_search
from landflow.llm.pieces import PieceCodec, read_model
from landflow.llm.token_totals import apply_batch, token_totals, without_common_start
from landflow.sources.shared import materialize
from landflow.sources.store import TableStore


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*[words[k:] for k in range(size)])) if len(words) >= size else frozenset([tuple(words)] if words else [])


def near_copies(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one two", "One TWO", "one two three"]
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 5, 6, 30, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = words[:]
            for _ in range(rng.randint(0, len(words) // 25 + 1)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    return texts + texts[-3:]


def test_groups_equal_those_of_all_pairs(spark):
    texts = near_copies(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, root = [shingles(t, 4) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    grouped = near_duplicates._with_first(near_duplicates.group_duplicates(docs, 4)).collect()
    assert {r.doc_id: r.component_id for r in grouped} == dict(enumerate(root))
    kept = near_duplicates.keep_one_of_each(docs.unionByName(docs), 4).collect()
    worded = [r.doc_id for r in kept if (r.text or "").strip()]
    assert sorted(worded) == sorted({r for r, s in zip(root, sets) if s})


def test_small_sets_meet_larger_ones_that_hold_them(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(41)) for _ in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i + 1000, " ".join(t.split()[:34])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grouped = near_duplicates._with_first(near_duplicates.group_duplicates(docs, 4)).collect()
    assert {r.n_shingles for r in grouped} == {31, 38}
    assert not [r.doc_id for r in grouped if r.component_id != r.doc_id % 1000]


def test_blocks_give_the_groups_of_one_block(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(near_copies(2))), "doc_id long, text string")
    groups = lambda: {r.doc_id: r.component_id for r in near_duplicates._with_first(near_duplicates.group_duplicates(docs, 4)).collect()}
    whole = groups()
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 3)
    assert groups() == whole


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(3)
    v = rng.integers(-4, 5, (500, 6))
    rows = [(int(i), (x / 64).tolist()) for i, x in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 5 + [None]), (902, [float("nan")] * 6), (None, [1.0] * 6), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = vector_search.usable_vectors(table, "vec_id", "embedding", 64)
    found = vector_search.top_k(usable, usable.where("vec_id % 20 = 0"), 5).collect()
    for q in range(0, 500, 20):
        want = sorted((-int(v[q] @ v[i]), i) for i in range(500) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_search_broadcasts_no_vectors(spark):
    usable = vector_search.usable_vectors(spark.createDataFrame([(i, [i / 64, 1.0]) for i in range(40)], "vec_id long, v array<double>"), "vec_id", "v", 64)
    shards = vector_search.materialize(vector_search._pack(usable, 2, "shard"))
    blocks = vector_search._pack(usable.withColumn("floor", vector_search.F.lit(0)), 2, "block", "floor").withColumnsRenamed({"v": "q", "vec_id": "query_id"})
    everywhere = blocks.crossJoin(shards.select("shard").hint("broadcast"))
    found = vector_search._search(everywhere, shards, 3)
    assert found._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 0
    assert found.where("query_id = 39").agg({"score": "max"}).first()[0] == 39 * 38 + 64 * 64


def test_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    model, store = read_model(None), TableStore(spark, scratch)
    count = PieceCodec(model).count
    document = "struct<source:string,lang:string,text:string>"
    feed = lambda *rows: spark.createDataFrame(list(rows), f"before {document}, after {document}")
    assert apply_batch(store, "0", feed(), model, "t") and token_totals(store).isEmpty()
    assert apply_batch(store, "1", feed((None, ("a", "en", "one two")), (None, (None, None, None)), (None, ("b", "en", "x")), (None, ("c", "en", "y z"))), model, "t")
    change = feed((("a", "en", "one two"), ("a", "en", "one two three")), (("b", "en", "x"), None), (("c", "en", "y z"), ("d", "en", "y z")), (None, None))
    assert apply_batch(store, "2", change, model, "t") and not apply_batch(store, "2", change, model, "t")
    rows = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(store).collect()}
    assert rows == {("a", "en"): (1, count(["one two three"])[0]), (None, None): (1, 0), ("d", "en"): (1, count(["y z"])[0])}


def test_what_revisions_share_cancels_out():
    codec, rng = PieceCodec(read_model(None)), random.Random(5)
    text = lambda: "".join(rng.choices([" ", "  ", "▁", "a", "ab ", "ction", "é", "\n"], k=rng.randint(0, 12)))
    shared = 0
    for _ in range(20_000):
        start = text()
        a, b = start + text(), start + text()
        short = without_common_start(a, b)
        assert int.__sub__(*codec.count([a, b])) == int.__sub__(*codec.count(short)), (a, b)
        shared += short[0] != a
    assert shared > 5000


def test_stages_keep_columns_and_take_empty_tables(spark):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choices([f"word{i}" for i in range(400)], k=80)) + " write to me@site.org"
    rows = [(i, text(), "en", f"s{i % 2}", 1, "x") for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 1, "y"), (101, None, None, None, None, None), (102, "short", "en", "s1", 1, "z")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, node string"
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            assert result.columns[:len(docs.columns)] == docs.columns, name
            docs = spark.createDataFrame(result.collect(), result.schema)
        if data:
            ids = {r.doc_id for r in docs.collect()}
            assert ids and not ids & {100, 101, 102}
            assert all("[EMAIL]" in r.text for r in docs.collect())
        else:
            assert docs.isEmpty()


def test_texts_go_to_python_once_for_each_result(spark, monkeypatch):
    plans = []

    def noted(df, *folders):
        if {"shingles", "nats"} & set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *folders)

    for module in (near_duplicates, quality_rules):
        monkeypatch.setattr(module, "materialize", noted)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:58] + [f"x{i}", f"y{i}"]), "en") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert near_duplicates.keep_one_of_each(docs).count() == 1
    quality_rules.keep_good(docs).collect()
    assert len(plans) == 2 and all(p.count("ArrowEvalPython") == 1 for p in plans)
