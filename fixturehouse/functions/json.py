"""Reading loosely typed JSON with Spark's VARIANT type.

Payloads rest as text and are parsed once per projection with
``try_parse_json``. VARIANT keeps JSON numbers exact (a decimal stays a
decimal), so amounts never pass through a double unless the source wrote an
exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text_col: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(text_col))


def field(v: Column, key: str) -> Column:
    """Top-level ``key`` of object ``v`` as a VARIANT.

    Absent keys give SQL NULL; a JSON null gives a VARIANT null, so the two
    stay distinguishable (see :func:`json_kind`).
    """
    return F.try_variant_get(v, _path(key), "variant")


def text(v: Column, key: str | None = None) -> Column:
    """Field as text: strings as they are, other scalars as their JSON text,
    arrays and objects as JSON, absent or JSON null as NULL."""
    return F.try_variant_get(v, "$" if key is None else _path(key), "string")


def id_text(v: Column) -> Column:
    """The ``id`` of a document as text; numeric and string IDs compare alike."""
    return text(v, "id")


def json_text(v: Column) -> Column:
    """A VARIANT back to JSON text."""
    return F.to_json(v)


def json_kind(v: Column) -> Column:
    """One of null, boolean, number, string, array, object; SQL NULL if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def truthy(v: Column) -> Column:
    """Truth in the source's sense: null, false, 0, "", [] and {} are false;
    absent is false; the string "0" is true."""
    k = json_kind(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(k == "null", F.lit(False))
        .when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(k == "number", F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(k == "string", F.try_variant_get(v, "$", "string") != F.lit(""))
        .when(k == "array", F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(k == "object", F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .otherwise(F.lit(False))
    )


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b``, or 0 when ``b`` is 0 or NULL."""
    return F.coalesce(F.try_divide(a, b), F.lit(0))


def element(arr: Column, i: int) -> Column:
    """0-based array element; NULL past the end."""
    return F.get(arr, i)
