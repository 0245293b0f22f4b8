"""JSON documents as Spark variants: typed field access without guessing.

Payloads are parsed once with ``try_parse_json`` (invalid text gives null,
never an error). Typed getters check the JSON type first, so a string "12"
or a decimal 12.5 is not mistaken for an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    return F.try_parse_json(text)


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); null when missing."""
    return F.try_variant_get(doc, path, "variant")


def integer(value: Column) -> Column:
    """Long value of a JSON integer; null for other JSON types or JSON null."""
    return F.when(F.schema_of_variant(value).isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def boolean(value: Column) -> Column:
    """Boolean value of JSON true/false; null otherwise."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def members(value: Column) -> Column:
    """Object members as map<string, variant>; null unless the value is an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_text(value: Column) -> Column:
    """The value as JSON text; JSON null gives SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))
