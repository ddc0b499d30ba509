"""Credentials in text: known forms, and strings whose characters look random.

Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.spans import count_kind, find_all, in_order, listed, locate

#: Assigned values of 12 or more characters, access key ids of 18 or more, hexadecimal runs of 16 or more.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}+", "hex": r"[0-9a-f]{16,}+"}
KINDS = (*FORMS, "entropy")

WINDOW = 20
#: Runs of at least one window with a digit; words alone are no candidates.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
#: Bits per character that a window must reach, by the characters that the candidate is made of.
#: Of random strings one window long, 999 in 1,000 reach them.
CLASS_BITS = {"[0-9]+": 2.3, "[0-9A-Fa-f]+": 2.7, "[0-9a-z]+|[0-9A-Z]+": 3.2, ".+": 3.45}
#: A word, capitalised words run together or an acronym, each with up to three digits after it; or a short number.
PART = r"(?:(?:[A-Z]*[a-z]+(?:[A-Z][a-z]{2,})*+|[A-Z]+)[0-9]{0,3}|[0-9]{1,4})"
#: Identifiers that look random and are no secrets: UUIDs, integrity digests, paths and joined words.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    r"sha(1|256|384|512)-.*",
    rf"{PART}?(?:[_/=-]{PART}?)*+",
)


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    The sum of n * log2(n) over the character counts changes only by the character
    that enters and the one that leaves. Shorter values give 0.
    """
    chars = F.split(value, "")

    def step(state: Column, i: Column) -> Column:
        inside = F.slice(chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        count = lambda of: F.size(F.filter(inside, lambda c: c == of))
        enters, leaves = F.get(chars, i - 1), F.get(chars, i - 1 - window)
        n = count(enters)
        grown = state["sum"] + _weight(n + 1) - _weight(n)
        m = count(leaves) + F.when(enters == leaves, 1).otherwise(0)
        total = F.when(i > window, grown - _weight(m) + _weight(m - 1)).otherwise(grown)
        bits = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.when(F.length(value) >= window,
                  F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step)["best"]).otherwise(0.0)


def looks_random(value: Column, class_bits: Mapping[str, float], allowed: Sequence[str]) -> Column:
    """Whether a window reaches the bits set for the candidate's characters, and no allow-list entry fits it."""
    least = F.coalesce(*[F.when(value.rlike(f"^(?:{chars})$"), F.lit(bits)) for chars, bits in class_bits.items()])
    free = F.lit(True)
    for pattern in allowed:
        free = free & ~value.rlike(f"^(?:{pattern})$")
    return F.when(free, highest_entropy(value) >= least).otherwise(False)


def find_secrets(docs: DataFrame, class_bits: Mapping[str, float] = CLASS_BITS,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id``, ``base`` (spans of the known forms) and ``spans`` (with the random-looking strings).

    A random-looking string that touches a known form is not repeated. Null texts
    count as empty; other columns are ignored; repeated rows give repeated results.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *[find_all(text, p).alias(f"found_{k}") for k, p in FORMS.items()],
        find_all(text, CANDIDATE).alias("candidates"))
    long_enough = F.filter(
        locate(text, ASSIGNED, F.col("found_assign"), "assign"),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= 12)
    placed = found.select(
        "doc_id",
        in_order(F.concat(long_enough, *[locate(text, FORMS[k], F.col(f"found_{k}"), k) for k in ("access", "hex")]),
                 KINDS).alias("base"),
        locate(text, CANDIDATE, F.col("candidates"), "entropy").alias("candidates"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.filter("candidates", lambda s: F.when(apart(s), looks_random(s["value"], class_bits, allowed)).otherwise(False))
    return placed.select("doc_id", "base", in_order(F.concat("base", random), KINDS).alias("spans"))


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their places, and all places listed."""
    found = find_secrets(spark.read.parquet(f"{input_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in FORMS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
