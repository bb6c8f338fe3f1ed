"""Column expressions for tolerant JSON reading and typing."""

from fixturehouse.functions.json import (
    field,
    id_text,
    json_kind,
    json_text,
    parse,
    text,
    truthy,
)
from fixturehouse.functions.coerce import (
    Fields,
    TypedField,
    amount,
    flag,
    instant,
    json_list,
    title,
)

__all__ = [
    "field", "id_text", "json_kind", "json_text", "parse", "text", "truthy",
    "Fields", "TypedField", "amount", "flag", "instant", "json_list", "title",
]
