"""Streaming ingest: arrivals, a restart and repeated files give the batch load's rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from landflow.plans.warehouse import stage_transitions_for_scope
from landflow.sources import TableStore
from tests.fixture import PARAMS, raw_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_build_that_fails_at_its_last_table_changes_nothing(spark, scratch, monkeypatch):
    from landflow.plans import warehouse as W

    raw, store = raw_tables(spark), TableStore(spark, scratch)
    W.build_warehouse(raw, store, PARAMS)
    before = {name: store._entries(name)[-1].version for name in W.TABLE_ORDER}
    check = W._check_table

    def fail_last(store, name, *rest):
        if name == "fact_transition":
            raise RuntimeError("refused")
        check(store, name, *rest)

    monkeypatch.setattr(W, "_check_table", fail_last)
    with pytest.raises(RuntimeError):
        W.build_warehouse(raw, store, PARAMS)
    assert {name: store._entries(name)[-1].version for name in W.TABLE_ORDER} == before
