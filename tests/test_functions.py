"""Column helpers: exact percentages, numeric text and labels, against Python's decimal."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from landflow.functions import composite_key, deepest_label, int_part, pct_1dp, strip_quotes

amounts = st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=6,
                      allow_nan=False, allow_infinity=False)


def exact_pct(n: Decimal, d: Decimal):
    """100 * n / d rounded half away from zero to one decimal, with Python integers."""
    if d == 0:
        return None
    num, den = abs(int(n * 10**6)) * 1000, abs(int(d * 10**6))
    whole = (2 * num + den) // (2 * den)
    sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
    return Decimal(sign * whole) / 10


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=1, max_size=40))
def test_pct_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(20,6), d decimal(20,6)")
    got = [r[0] for r in df.select(pct_1dp("n", "d")).collect()]
    assert got == [exact_pct(n, d) for n, d in pairs]


def test_pct_boundaries(spark):
    rows = [(Decimal("1"), Decimal("16")), (Decimal("0.062499"), Decimal("1")), (Decimal("-1"), Decimal("16")),
            (Decimal("3"), Decimal("0")), (None, Decimal("2"))]
    df = spark.createDataFrame(rows, "n decimal(20,6), d decimal(20,6)")
    got = [r[0] for r in df.select(pct_1dp("n", "d")).collect()]
    assert got == [Decimal("6.3"), Decimal("6.2"), Decimal("-6.3"), None, None]


def test_numeric_text_and_keys(spark):
    rows = [("35", "49805"), ("35.0", "00017"), ("41.9", "17.0"), ("x", "1"), (None, "1")]
    df = spark.createDataFrame(rows, "hi string, lo string")
    got = [(r[0], r[1]) for r in df.select(int_part("hi"), composite_key("hi", "lo")).collect()]
    assert got == [(35, 3549805), (35, 3500017), (41, 4100017), (None, None), (None, None)]


def test_deepest_label_counts_empty_strings(spark):
    rows = [("A", "B", None, None, None), ("A", "B", "", None, None), ("A", None, None, None, None)]
    df = spark.createDataFrame(rows, ",".join(f"class_level_{i} string" for i in range(5)))
    assert [r[0] for r in df.select(deepest_label()).collect()] == ["B", "", "A"]


def test_strip_quotes(spark):
    df = spark.createDataFrame([('""Pasto""',), ('Cana',), ('"a"b"',)], "s string")
    assert [r[0] for r in df.select(strip_quotes("s")).collect()] == ["Pasto", "Cana", 'a"b']
