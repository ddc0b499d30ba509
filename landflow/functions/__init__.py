"""Column expressions shared by the operators; all JVM-side except ``nfc_differs``."""

from landflow.functions.columns import (
    composite_key,
    deepest_label,
    int_part,
    is_number,
    pct_1dp,
    strip_quotes,
)
from landflow.functions.text import nfc_differs

__all__ = [
    "composite_key",
    "deepest_label",
    "int_part",
    "is_number",
    "nfc_differs",
    "pct_1dp",
    "strip_quotes",
]
