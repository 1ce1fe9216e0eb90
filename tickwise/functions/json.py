"""Strict JSON parsing on Spark's variant type.

``try_parse_json`` accepts only standard JSON (double quotes, no ``NaN`` tokens)
but ignores text after the first value, which ``parse_strict`` refuses. It keeps each value's JSON type, which the lenient
``from_json`` reader loses. The helpers below test those types without leaving
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN or Infinity token in value position, as some producers write them.
_NON_FINITE_TOKEN = r"([:\[,]\s*)[+-]?(NaN|Infinity)(\s*[,}\]])"

# Variant types that hold a JSON integer.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_strict(text: Column) -> Column:
    """Variant of ``text`` when all of it is one standard JSON value, else null.

    The text is parsed as the first element of an array whose second element is
    the text's hash. That element is found in its place only if the text holds
    exactly one value and nothing after it.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant")))
    return whole[0]


def non_finite_tokens_as_null(text: Column) -> Column:
    """``text`` with bare NaN and Infinity value tokens spelled as JSON null.

    Such tokens make a document non-standard but not unreadable; parsing the
    result lets a caller report the affected values as bad instead of the
    whole text as malformed.
    """
    return F.when(
        text.contains("NaN") | text.contains("Infinity"),
        F.regexp_replace(text, _NON_FINITE_TOKEN, "$1null$3"),
    ).otherwise(text)


def is_object_text(text: Column) -> Column:
    """True when the first character after JSON white space opens an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def field(doc: Column, name: str) -> Column:
    """The variant at key ``name`` of an object, null when absent."""
    return F.variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ..."""
    return F.schema_of_variant(value)


def is_integer_kind(k: Column) -> Column:
    """True for the kind of a JSON integer."""
    return k.isin(_INTEGER_KINDS)


def is_number_kind(k: Column) -> Column:
    """True for the kind of any JSON number."""
    return k.isin(_INTEGER_KINDS + ["DOUBLE", "FLOAT"]) | k.startswith("DECIMAL")


def as_double(value: Column) -> Column:
    """The value as a double, null where it has none."""
    return F.try_variant_get(value, "$", "double")


def as_long(value: Column) -> Column:
    """The value as a long, null where it has none."""
    return F.try_variant_get(value, "$", "bigint")


def as_text(value: Column) -> Column:
    """Text of a string value, or the literal spelling of any other scalar."""
    return F.try_variant_get(value, "$", "string")
