"""Typing rules for payload fields, with a quarantine signal.

Each rule returns a :class:`TypedField`: the converted value, a ``bad`` flag
that is true when the source held a value the rule cannot convert, and the
payload key and raw JSON that were read, so a bad row can be withheld and
reported instead of failing the whole job.

Kinds of field:

* text: strings as they are, other scalars as JSON text, absent or null NULL.
* title: text with leading and trailing spaces removed, ``''`` when missing.
* flag: a boolean, or text true/false/t/f/yes/no/on/off/1/0 in any case with
  outer white space; absent or null is false; anything else is bad.
* amount: a number or numeric text (exponents allowed), rounded half-up to
  the target scale; overflow is bad.
* instant: ISO-8601 date or date-time with ``T`` or space, optional
  fraction, offset ``Z``, ``±hh``, ``±hh:mm``, ``±hhmm`` or none (UTC).
* list: a JSON array, or text holding one, elements as text.

Rules read a :class:`Fields` projection, in which every payload key is
extracted once with its JSON kind and text. Referencing those columns keeps
the generated code small; re-deriving them per rule would repeat the
variant lookups in every expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturehouse.functions.json import field, json_kind

# Accepted spellings of booleans held as text (compared after lower-casing).
TRUE_WORDS = ["true", "t", "yes", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "off", "0"]

# ISO-8601 date or date-time, 'T' or space, optional fraction and offset.
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)

# Unicode white space as str.strip() understands it, plus the ASCII separators.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


@dataclass(frozen=True)
class TypedField:
    """A typed output column and what it was read from."""

    name: str
    value: Column
    bad: Column
    key: Column
    raw: Column


class Fields:
    """Top-level payload keys extracted once, with kind, text and presence.

    ``stage(df, payload)`` adds, per key ``k``: ``_v_k`` (VARIANT, SQL NULL
    when absent), ``_k_k`` (JSON kind) and ``_s_k`` (value as text). A key is
    *present* unless absent, JSON null or the empty string.
    """

    def __init__(self, keys: list[str]):
        self.keys = list(dict.fromkeys(keys))

    @staticmethod
    def _n(prefix: str, key: str) -> str:
        return f"_{prefix}_{key}"

    def stage(self, df: DataFrame, payload: str) -> DataFrame:
        p = F.col(payload)
        df = df.select("*", *[field(p, k).alias(self._n("v", k)) for k in self.keys])
        return df.select(
            "*",
            *[json_kind(F.col(self._n("v", k))).alias(self._n("k", k)) for k in self.keys],
            *[F.try_variant_get(F.col(self._n("v", k)), "$", "string").alias(self._n("s", k)) for k in self.keys],
        )

    def drop(self, df: DataFrame) -> DataFrame:
        return df.drop(*[self._n(x, k) for k in self.keys for x in ("v", "k", "s")])

    def v(self, key: str) -> Column:
        return F.col(self._n("v", key))

    def kind(self, key: str) -> Column:
        return F.col(self._n("k", key))

    def s(self, key: str) -> Column:
        return F.col(self._n("s", key))

    def present(self, key: str) -> Column:
        k = self.kind(key)
        return k.isNotNull() & (k != "null") & ~((k == "string") & (self.s(key) == ""))

    def first_present(self, keys: list[str]) -> tuple[Column, Column, Column, Column]:
        """(value, kind, text, key name) of the first present key."""
        def pick(col):
            return F.coalesce(*[F.when(self.present(k), col(k)) for k in keys])

        return pick(self.v), pick(self.kind), pick(self.s), pick(F.lit)

    def raw(self, key: str) -> Column:
        return F.to_json(self.v(key))


def text(name: str, f: Fields, key: str) -> TypedField:
    return TypedField(name, f.s(key), F.lit(False), F.lit(key), f.raw(key))


def title(name: str, f: Fields, key: str) -> TypedField:
    return TypedField(name, F.trim(F.coalesce(f.s(key), F.lit(""))), F.lit(False), F.lit(key), f.raw(key))


def amount(
    name: str,
    f: Fields,
    keys: list[str] | str,
    precision: int = 20,
    scale: int = 6,
    default: Decimal | None = Decimal(0),
) -> TypedField:
    """Exact decimal from a number or numeric text; ``default`` when missing."""
    keys = [keys] if isinstance(keys, str) else keys
    v, kind, _, key = f.first_present(keys)
    dtype = f"decimal({precision},{scale})"
    converted = F.try_variant_get(v, "$", dtype)
    numeric = kind.isin("number", "string")
    fallback = F.lit(default).cast(dtype) if default is not None else F.lit(None).cast(dtype)
    value = F.when(kind.isNull(), fallback).when(numeric, converted)
    bad = kind.isNotNull() & (~numeric | converted.isNull())
    return TypedField(name, value, F.coalesce(bad, F.lit(False)), key, F.to_json(v))


def flag(name: str, f: Fields, key: str) -> TypedField:
    """Boolean with default false; unrecognised text is bad."""
    kind = f.kind(key)
    word = F.lower(strip_ws(f.s(key)))
    from_text = F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
    value = (
        F.when(kind.isNull() | (kind == "null"), F.lit(False))
        .when(kind == "boolean", f.s(key) == "true")
        .when(kind == "string", from_text)
    )
    bad = kind.isNotNull() & (kind != "null") & value.isNull()
    return TypedField(name, F.coalesce(value, F.lit(False)), F.coalesce(bad, F.lit(False)), F.lit(key), f.raw(key))


def instant(name: str, f: Fields, keys: list[str] | str) -> TypedField:
    """UTC timestamp from mixed ISO-8601 text; missing or blank is NULL."""
    keys = [keys] if isinstance(keys, str) else keys
    v, kind, s, key = f.first_present(keys)
    ts = F.when((kind == "string") & s.rlike(INSTANT_PATTERN), s.try_cast("timestamp"))
    bad = kind.isNotNull() & ts.isNull()
    return TypedField(name, ts, F.coalesce(bad, F.lit(False)), key, F.to_json(v))


def json_list(name: str, f: Fields, key: str) -> TypedField:
    """Array of text from a JSON array or from text holding one."""
    kind, s, v = f.kind(key), f.s(key), f.v(key)
    missing = kind.isNull() | (kind == "null") | ((kind == "string") & (s == ""))
    value = (
        F.when(missing, F.lit(None).cast("array<string>"))
        .when(kind == "array", F.try_variant_get(v, "$", "array<string>"))
        .when(kind == "string", F.try_variant_get(F.try_parse_json(s), "$", "array<string>"))
    )
    bad = ~missing & value.isNull()
    return TypedField(name, value, F.coalesce(bad, F.lit(False)), F.lit(key), f.raw(key))
