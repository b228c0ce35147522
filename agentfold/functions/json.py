"""JSON helpers over Spark's VARIANT type.

Cards are parsed once into a variant and every field is read with typed
accessors that keep JSON types strict: a string column only takes JSON
strings, a boolean column only JSON booleans, anything else becomes NULL.
All helpers are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from agentfold.functions.text import strip_ws


def _lit_path(path: str) -> str:
    return "'" + path.replace("'", "\\'") + "'"


def sealed(text: Column, digest: Column) -> Column:
    """``text`` parsed as the first item of an array that ends with ``digest``, a hash of the text.

    The text is one JSON value just if the second item :func:`is_sealed`: to end the array early, or to add an item, a text
    would have to hold its own hash. So one parse tells what :func:`parse_strict` needs two for.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))


def is_sealed(items: Column, digest: Column) -> Column:
    return F.coalesce(F.try_variant_get(items, "$[1]", "string") == digest, F.lit(False))


def parse_strict(text: Column) -> tuple[Column, Column]:
    """Parse ``text`` as exactly one JSON value.

    Returns ``(is_valid, value)``.  ``is_valid`` is true when the text holds
    one complete JSON value with only white space around it and no object that
    repeats a key.  Spark's parser already rejects repeated keys and broken
    text; wrapping the text in an array and in an object rejects trailing
    values, which a bare parse would ignore.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    valid = as_member.isNotNull() & as_item.isNotNull()
    value = F.when(valid, F.variant_get(as_member, "$.v", "variant"))
    return valid, value


def kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID, numbers."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object (variant), NULL when absent."""
    return F.try_variant_get(v, "$." + _quote(name), "variant")


def _quote(name: str) -> str:
    if name.replace("_", "").isalnum():
        return name
    return "['" + name + "']"


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    """The value when it is a JSON boolean, else NULL."""
    return F.when(kind(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def is_object(v: Column) -> Column:
    return kind(v).startswith("OBJECT")


def is_number(v: Column) -> Column:
    k = kind(v)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def variants(names: Iterable[str]) -> str:
    """The schema of a JSON object's members ``names``, each kept as it is."""
    return ", ".join(f"`{n}` variant" for n in names)


def records(v: Column, names: Iterable[str]) -> Column:
    """The objects of a JSON array as structs of their members ``names``, read in one pass; NULL for other values."""
    return F.try_variant_get(v, "$", f"array<struct<{variants(names)}>>")


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_text(v: Column) -> Column:
    """Canonical JSON text of a present value (keys sorted, compact), NULL when absent.

    A JSON ``null`` stays the text ``null`` so that an explicit null differs
    from a missing member.
    """
    return F.when(v.isNotNull(), F.to_json(v))


def string_items(text: Column) -> Column:
    """Read a list kept in a string column.

    A JSON array of strings is read as such; any other text is split on
    commas.  Items are trimmed and empty items dropped; case is kept.
    """
    elements = as_array(parse_strict(text)[1])
    from_json = F.when(F.forall(elements, lambda e: kind(e) == "STRING"), F.transform(elements, as_string))
    items = F.coalesce(from_json, F.split(text, ","))
    trimmed = F.transform(items, lambda s: strip_ws(s))
    return F.filter(trimmed, lambda s: s.isNotNull() & (F.length(s) > 0))


def plain_decimal_text(v: Column) -> Column:
    """Text of a score: a JSON number, or a string holding a plain decimal number.

    Returns NULL for anything else (and for JSON null).
    """
    k = kind(v)
    s = strip_ws(as_string(v))
    return (
        F.when(is_number(v), F.to_json(v))
        .when((k == "STRING") & s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), s)
    )
