"""JSON object parsing for landed lines.

A line is parsed once into ``map<string, variant>``: the map is null when the
line is not a JSON object (empty, truncated, an array, a bare value), its keys
are the object's top-level keys, and each variant keeps the value's JSON type,
so a numeric string and a number can be told apart. Spark's parser accepts the
bare tokens NaN and Infinity, which the landing feeds emit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_SCHEMA = "map<string,variant>"


def parse_object(line: Column, schema: str = OBJECT_SCHEMA) -> Column:
    """The line as map<string, variant>, or as another type that holds an object's fields; null when it is not
    exactly one JSON object.

    Spark's parser stops at the end of the first value. The line is therefore parsed as the value of a
    larger object: text after the line's own object then breaks that one or adds keys to it.
    """
    whole = F.concat(F.lit('{"_line":'), line, F.lit(',"_end":1}'))
    parsed = F.from_json(whole, OBJECT_SCHEMA, {"allowSingleQuotes": "false"})
    value = lambda p: F.when(
        (F.size(p) == 2) & F.map_contains_key(p, "_end"),
        F.try_variant_get(p["_line"], "$", schema),
    )
    return F.transform(F.array(parsed), value)[0]


def field_text(obj: Column, key: str) -> Column:
    """A field as text: strings unescaped, numbers as decimal text, NaN/Infinity tokens by
    name; JSON null and an absent key give null."""
    return F.variant_get(obj[key], "$", "string")


def field_type(obj: Column, key: str) -> Column:
    """The JSON type of a field as Spark names it (STRING, DOUBLE, DECIMAL(p,s), BIGINT,
    BOOLEAN, OBJECT<...>, ARRAY<...>); null for JSON null or an absent key."""
    return F.nullif(F.schema_of_variant(obj[key]), F.lit("VOID"))


def field_is_string(obj: Column, key: str) -> Column:
    """True when the field is a JSON string, false for another type, null when null or absent."""
    return field_type(obj, key) == F.lit("STRING")


def sorted_keys(obj: Column) -> Column:
    """The object's top-level key names, distinct and sorted in binary order."""
    return F.array_sort(F.array_distinct(F.map_keys(obj)))
