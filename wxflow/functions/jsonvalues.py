"""Typed access to untrusted JSON, through Spark's VARIANT type.

``from_json`` silently turns a wrong-typed field into NULL, which hides exactly
the cases the loader must reject (a measurement sent as a string, an object
sent as JSON null). Parsing to VARIANT keeps the JSON type of every value:
a SQL NULL means the path is absent, ``is_variant_null`` means JSON null, and
``schema_of_variant`` names the type of a scalar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_END = "end of text"


def parse_json(text: Column) -> Column:
    """VARIANT of ``text`` if all of it is one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows, so the
    text is read as the first of two elements: text after its value then breaks
    the array or adds to it. Of repeated keys the last counts (a setting that
    ``session.prepare`` makes).
    """
    elements = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>"
    )
    last = lambda v: F.try_variant_get(F.get(v, F.lit(1)), "$", "string")
    whole = F.filter(F.array(elements), lambda v: (F.size(v) == 2) & (last(v) == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` if it is a well-formed JSON object, else NULL.

    Truncated bodies and HTML error pages fail to parse; arrays and scalars
    parse but are not objects (the first non-blank character tells).
    """
    return F.when(text.rlike(r"^\s*\{"), parse_json(text))


def at(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT scalar ('STRING', 'BOOLEAN', 'VOID' for null...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True when the value is present and is JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    """True when the value is a JSON number; False when absent or another type."""
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the value is a JSON string."""
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def number_value(v: Column) -> Column:
    """A JSON number as the double nearest to its decimal text; NULL otherwise.

    Going through the number's text keeps the correctly rounded conversion a
    JSON parser would make, even for 17-digit numbers.
    """
    return F.when(is_number(v), F.to_json(v).cast("double"))


def string_value(v: Column) -> Column:
    """A JSON string's text; NULL when absent, JSON null or not a string."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def text_value(v: Column) -> Column:
    """A value as text: strings as they are, other non-null values as JSON."""
    return F.when(is_string(v), F.variant_get(v, "$", "string")).when(
        v.isNotNull() & ~is_json_null(v), F.to_json(v)
    )
