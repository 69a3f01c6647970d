"""JSON helpers on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``; fields are then read with
``try_variant_get``. The variant keeps the JSON type of each value, so a
quoted number can be told apart from an integer, which ``from_json`` with a
fixed struct schema cannot do (it turns both into null or both into text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent. Text such as "n/a", "", "NaN" or "Infinity" fails.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_json_object(text: Column) -> Column:
    """VARIANT of the text when it is a JSON object, else null."""
    return F.when(text.rlike(r"^\s*\{"), F.try_parse_json(text))


def field(v: Column, name: str) -> Column:
    """The raw variant of one top-level field (SQL null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def field_text(v: Column, name: str) -> Column:
    """A field as text: strings as they are, numbers in their JSON spelling."""
    return F.try_variant_get(v, f"$.{name}", "string")


def is_present(v: Column) -> Column:
    """True when there is a value other than JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_integer(v: Column) -> Column:
    """True when the value is a JSON integer that fits in 64 bits."""
    return F.schema_of_variant(v).isin(INTEGER_TYPES)


def field_is_integer(v: Column, name: str) -> Column:
    """True when the field holds a JSON integer that fits in 64 bits."""
    return is_integer(field(v, name))


def field_is_number(v: Column, name: str) -> Column:
    """True when the field holds a JSON number (integer or decimal)."""
    t = F.schema_of_variant(field(v, name))
    return t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def decimal_text_to_double(text: Column) -> Column:
    """Double of numeric text, null for anything that is not a finite number."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)
