"""Token totals by source, language and tokenizer, kept up to date from change feeds.

Every batch of changes adds signed sums to the totals: inserted documents count up,
deleted ones down, and a revised document does both, with its text before and after. What
a revision leaves as it was cancels out, so only the rest of it is counted. A batch takes
effect once, however often it is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.llm.pieces import SPACE, PieceCodec, _chunks
from landflow.sources.store import TableStore

TABLE = "token_changes"
KEYS = ("source", "lang", "tokenizer")


def without_common_start(a: str, b: str) -> tuple[str, str]:
    """Both texts from the first word on that may differ, so that their numbers of ids differ by as much as before.

    No piece reaches across a space, so the words cut off have as many ids in one text as in
    the other. Texts without a common word stay whole.
    """
    a, b = a.replace(SPACE, " "), b.replace(SPACE, " ")
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    # Something must follow the space, since a text that ends with one has an id for it.
    cut = a.rfind(" ", 0, max(0, min(low, len(a) - 1, len(b) - 1)))
    while cut > 0 and a[cut - 1] == " ":
        cut -= 1
    return (a[cut + 1:], b[cut + 1:]) if cut > 0 else (a, b)


def count_both(model: bytes):
    """Column function of two texts and whether they are in one group: the numbers of ids of both, as far as they differ.

    Null counts as empty, with none. In different groups both texts are counted whole.
    """

    @F.pandas_udf("before long, after long")
    def count(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for before, after, together in batches:
            pairs = [without_common_start(a, b) if same and a and b else (a, b)
                     for a, b, same in zip(before.fillna(""), after.fillna(""), together)]
            yield pd.DataFrame({name: pd.Series([n for part in _chunks(pd.Series(texts, dtype=object)) for n in codec.count(part.tolist())], dtype="int64")
                                for name, texts in (("before", [a for a, _ in pairs]), ("after", [b for _, b in pairs]))})

    return count


def signed_totals(changes: DataFrame, model: bytes, tokenizer: str) -> DataFrame:
    """Signed ``documents`` and ``tokens`` per source, language and tokenizer.

    A change has a document ``before`` and one ``after``, each a struct with ``source``, ``lang``
    and ``text``: an insertion only the latter, a deletion only the former. Null sources and
    languages are groups of their own. A change without any document has no effect.
    """
    before, after = F.col("before"), F.col("after")
    same = F.coalesce(before["source"].eqNullSafe(after["source"]) & before["lang"].eqNullSafe(after["lang"]), F.lit(False))
    counted = in_small_batches(changes).select("before", "after", count_both(model)(before["text"], after["text"], same).alias("n"))

    def side(document: Column, sign: int, tokens: Column) -> Column:
        return F.when(document.isNotNull(), F.struct(
            document["source"].alias("source"), document["lang"].alias("lang"), F.lit(sign).alias("sign"), (sign * tokens).alias("tokens")))

    sides = counted.select(F.explode(F.array(side(before, -1, F.col("n.before")), side(after, 1, F.col("n.after")))).alias("s")).where("s is not null")
    return sides.select("s.*", F.lit(tokenizer).alias("tokenizer")).groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum("tokens").alias("tokens"))


def apply_batch(store: TableStore, batch_id: str, changes: DataFrame, model: bytes, tokenizer: str) -> bool:
    """Add a batch to the totals in one commit. False, and no change, if it was added before."""
    tag = f"{tokenizer}/{batch_id}"
    if store.has_tag(tag):
        return False
    store.append(TABLE, signed_totals(changes, model, tokenizer), tag=tag)
    return True


def token_totals(store: TableStore) -> DataFrame:
    """The present totals; groups whose documents are all gone have no row."""
    sums = store.read(TABLE).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
