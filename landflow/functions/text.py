"""Unicode checks that Spark has no built-in function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BooleanType())
def nfc_differs(names: pd.Series) -> pd.Series:
    """True where a name is not in Unicode NFC form (for example decomposed accents).

    Arrow-batched; nulls give null. Only the distinct names of a table are meant to be
    passed through it, so its cost grows with the vocabulary, not with the row count.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s) != s
    ).astype("boolean")
