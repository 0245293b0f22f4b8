"""Text expressions: every regex match of a pattern, as an array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Every match of ``pattern`` in ``text``; null text or no match gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), group), F.array().cast("array<string>"))
