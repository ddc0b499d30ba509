"""Spans of text found by regular expressions, as column expressions.

A span is a struct of ``start``, ``end`` (code points, end exclusive), ``kind`` and
``value``. Patterns are Java's; write repeated groups possessively, so that long
matches need no stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def find_all(text: Column, pattern: str) -> Column:
    """All non-overlapping matches, from the left."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def locate(text: Column, pattern: str, found: Column, kind: str, offset: Column | int = 0,
           keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of ``found``, which must be what :func:`find_all` gives for this text and pattern.

    ``keep`` tells by their values which spans are wanted; the others cost no copying.

    The text between the matches and the matches themselves add up to their positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    start = F.lit(offset) if isinstance(offset, int) else offset

    def step(done: Column, m: Column) -> Column:
        start, end = done["at"] + m["gap"], done["at"] + m["gap"] + F.length(m["value"])
        spans = F.array_append(done["spans"], F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))
        if keep is not None:
            spans = F.when(keep(m["value"]), spans).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    steps = F.aggregate(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value")),
        F.struct(start.cast("int").alias("at"), no_spans().alias("spans")), step)
    return F.when(F.size(found) > 0, steps["spans"]).otherwise(no_spans())


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by their kind's place in ``kinds``, then by end."""
    place = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span, in order of start, replaced by its kind in brackets.

    Spans that overlap are replaced once, by the kind of the first.
    """
    joined = F.aggregate(
        spans, F.array().cast("array<struct<start:int,end:int,kind:string>>"),
        lambda done, s: F.when(
            F.coalesce(F.get(done, F.size(done) - 1)["end"] > s["start"], F.lit(False)),
            F.array_append(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end"),
                F.get(done, F.size(done) - 1)["kind"].alias("kind"))),
        ).otherwise(F.array_append(done, F.struct(s["start"], s["end"], s["kind"]))),
    )
    parts = F.transform(joined, lambda s, i: F.concat(
        F.substring(text, F.coalesce(F.get(joined, i - 1)["end"], F.lit(0)) + 1,
                    s["start"] - F.coalesce(F.get(joined, i - 1)["end"], F.lit(0))),
        F.lit("["), F.upper(s["kind"]), F.lit("]")))
    rest = F.substring(text, F.get(joined, F.size(joined) - 1)["end"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)
