"""JSON helpers built on Spark's VARIANT type (parse once, typed access)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Parse JSON text to a VARIANT; NULL when the text is not valid JSON.

    The text must be one value: it has to stay the only item of an array and
    the only field of an object. An object that repeats a key is ambiguous and
    not valid here.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.size(F.try_variant_get(item, "$", "array<variant>")) == 1
    return F.when(alone & field.isNotNull(), F.try_parse_json(text))


def json_type(v: Column, path: str | None = None) -> Column:
    """Type name of a VARIANT value (or of the value at ``path``)."""
    target = F.variant_get(v, path, "variant") if path else v
    return F.schema_of_variant(target)


def is_object(v: Column, path: str | None = None) -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str | None = None) -> Column:
    return F.coalesce(json_type(v, path).startswith("ARRAY"), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == "STRING", F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).isin(*INTEGER_TYPES), F.lit(False))


def has(v: Column, path: str) -> Column:
    """True when the path exists (a JSON null counts as present)."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def get_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), F.variant_get(v, path, "string"))


def get_long(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    return F.when(is_integer(v, path), F.try_variant_get(v, path, "bigint"))


def get_string_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<string>``; non-string items are NULL."""
    return F.when(is_array(v, path),
                  F.try_variant_get(v, path, "array<string>"))
