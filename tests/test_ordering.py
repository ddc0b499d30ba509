"""Distributed positions and ranks agree with a brute-force ordering, across many ranges."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landflow.operators import ordering
from landflow.operators.model import nearest_peers, nearest_peers_all


def brute_rank(values):
    return {v: 1 + sum(1 for w in values if w is not None and w > v) for v in values if v is not None}


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7, 1])
def test_global_rank_matches_brute_force(spark, rows_per_range, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    rng = random.Random(3)
    # A hot value held by a third of the rows, ties, a null and a spread of others.
    values = [Decimal("5.5")] * 40 + [Decimal(rng.randint(0, 30)) / 4 for _ in range(80)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(20,6)")
    got = {r.id: r.rank for r in ordering.global_rank(df, "v").collect()}
    want = brute_rank(values)
    for i, v in enumerate(values):
        assert got[i] == (want[v] if v is not None else None)


@pytest.mark.parametrize("rows_per_range", [1_000_000, 5, 1])
def test_positions_over_a_composite_order(spark, rows_per_range):
    rng = random.Random(5)
    rows = [(rng.randint(0, 9), i, f"name {i}") for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, name string")
    got = ordering.exclusive_prefix(df, ["a", "b"], descending=[True, False], rows_per_range=rows_per_range)
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    want = {r[1]: pos for pos, r in enumerate(order)}
    assert {r.b: r.before for r in got.collect()} == want


def test_weighted_prefix_counts_rows_ahead(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "k string, n long")
    got = ordering.exclusive_prefix(df, ["k"], weight="n", rows_per_range=1)
    assert {r.k: r.before for r in got.collect()} == {"a": 0, "b": 3, "c": 4}


def brute_peers(pop, k):
    out = {}
    for g, p in pop.items():
        cands = sorted((abs(p - q), h) for h, q in pop.items() if h != g)
        out[g] = [(h, gap) for gap, h in cands[:k]]
    return out


@pytest.mark.parametrize("k", [1, 3, 5])
def test_peers_for_every_anchor_match_brute_force(spark, k):
    rng = random.Random(11)
    # Many equal populations (a hot value) and close ties on both sides.
    pop = {}
    for g in range(1, 120):
        pop[g] = 500 if g % 3 == 0 else rng.choice([100, 200, 300, 400, 600, 700, 800, rng.randint(0, 1000)])
    dim = spark.createDataFrame([(g, f"m{g}", "XX", p, False) for g, p in pop.items()],
                                "geocode int, municipality string, state string, population int, "
                                "is_comparison_group boolean")
    got = {}
    for r in nearest_peers_all(dim, k).orderBy("geocode", "peer_rank").collect():
        got.setdefault(r.geocode, []).append((r.peer_geocode, r.population_gap))
    assert got == brute_peers(pop, k)
    anchor = 9
    single = [(r.geocode, r.population_gap) for r in nearest_peers(dim, anchor, k).orderBy("peer_rank").collect()]
    assert single == got[anchor]


def test_missing_anchor_fails(spark):
    from landflow.operators.model import ModelError

    dim = spark.createDataFrame([(1, "a", "XX", 10, False)],
                                "geocode int, municipality string, state string, population int, "
                                "is_comparison_group boolean")
    with pytest.raises(ModelError):
        nearest_peers(dim, 2, 3)
