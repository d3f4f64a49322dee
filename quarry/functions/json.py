"""Typed fields of JSON object text.

Bodies are parsed once into Spark's VARIANT type.  A field is returned only when its
JSON type is the expected one, so a number where a string belongs gives null for that
column and leaves the other columns intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# White space JSON allows around a document: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def parse_object(body: str | Column) -> Column:
    """VARIANT of a body that is one complete JSON object, else null.

    Spark's parser stops after the first value and ignores what follows.  So the body is
    parsed as the first element of an array whose second element is the body's own hash:
    anything after the object breaks the array or moves the hash.  An object that names a
    field twice counts as malformed, because it doesn't say which value is meant.
    """
    text = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    complete = (F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")
                & (F.try_variant_get(pair, "$[1]", "bigint") == mark))
    return F.when(complete, F.try_variant_get(pair, "$[0]", "variant"))


def json_type(v: Column, path: str) -> Column:
    """Spark type name of the field at ``path`` (e.g. STRING, BIGINT, ARRAY<...>)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, escapes resolved; otherwise null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_field(v: Column, path: str) -> Column:
    """The field when it is a JSON integer that fits in 64 bits; otherwise null."""
    return F.when(json_type(v, path).isin(*_INTEGER_TYPES),
                  F.try_variant_get(v, path, "bigint"))


def decimal_field(v: Column, path: str, precision: int = 12, scale: int = 2) -> Column:
    """A JSON number, or a string holding a decimal number, rounded half up.

    The number's text is cast once, so it is rounded once: 0.125 becomes 0.13 and
    0.00499 becomes 0.00.  Anything else, or a value too large for
    decimal(precision, scale), gives null.
    """
    kind = json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    numeric = (kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL")
               | kind.isin("DOUBLE", "FLOAT") | (kind == "STRING"))
    return F.when(numeric, text.try_cast(DecimalType(precision, scale)))


def array_length(v: Column, path: str) -> Column:
    """Number of elements when the field is a JSON array; otherwise null."""
    return F.when(json_type(v, path).startswith("ARRAY"),
                  F.size(F.try_variant_get(v, path, "array<variant>")))
