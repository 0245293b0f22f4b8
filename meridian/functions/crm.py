"""CRM record ids: 15-character case-sensitive ids and their 18-character form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix alphabet: the 5-bit upper-case mask of each 5-character chunk indexes it.
ID_SUFFIX_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ012345"
OBJECT_PREFIXES = {"006": "opportunity", "001": "account"}


def id18(raw: Column) -> Column:
    """18-character form of a 15-character id; 18-character ids pass through; others unchanged."""
    suffix = []
    for chunk in range(3):
        bits = F.lit(0)
        for i in range(5):
            ch = F.substring(raw, chunk * 5 + i + 1, 1)
            bits = bits + F.when((ch >= "A") & (ch <= "Z"), 1 << i).otherwise(0)
        suffix.append(F.substring(F.lit(ID_SUFFIX_ALPHABET), bits + 1, 1))
    return F.when(F.length(raw) == 15, F.concat(raw, *suffix)).otherwise(raw)


def object_type(raw: Column) -> Column:
    prefix = F.substring(raw, 1, 3)
    expr = None
    for p, label in OBJECT_PREFIXES.items():
        expr = F.when(prefix == p, label) if expr is None else expr.when(prefix == p, label)
    return expr.otherwise("other")


def is_valid_id(raw: Column) -> Column:
    return F.length(raw).isin(15, 18)
