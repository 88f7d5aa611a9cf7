"""Typed access to JSON text through Spark's VARIANT type.

`try_parse_json` keeps each value's JSON type (string, number, boolean,
null, array, object), which plain `from_json` with a string schema loses:
it silently turns numbers and lists into text. All helpers here take a
VARIANT column and stay inside Spark's JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts of any length, and nothing that other JSON readers reject.
JSON_ONLY = {"maxStringLen": "2000000000", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; invalid JSON gives SQL null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def object_members(text: Column | str, value_type: str = "variant") -> Column:
    """JSON text of an object as MAP<STRING, value_type>; null for anything else.

    Takes texts of any length that Spark can hold in a string. The text is
    parsed inside an outer object whose last member must still be there, so
    text after the object makes it invalid. So does a name that occurs twice,
    at this level or in a value.
    """
    c = F.col(text) if isinstance(text, str) else text
    outer = F.from_json(F.concat(F.lit('{"v":'), c, F.lit(',"_end_":{}}')),
                        f"map<string,map<string,{value_type}>>", JSON_ONLY)
    whole = (F.size(outer) == 2) & F.map_contains_key(outer, "v") & F.map_contains_key(outer, "_end_")
    return F.when(whole & names_once(outer["v"]), outer["v"])


def names_once(m: Column) -> Column:
    """True when no key of the map occurs twice."""
    return F.size(F.array_distinct(F.map_keys(m))) == F.size(m)


def computed_once(value: Column) -> Column:
    """`value` as a generator: Spark computes it once for each row.

    A plain column is copied into every later expression that uses it, so a
    parsed text would be parsed again for each of its members.
    """
    return F.explode(F.array(value))


def at(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: 'STRING', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'BOOLEAN', 'VOID' (JSON null), 'ARRAY<...>', 'OBJECT<...>'.
    SQL null when the value is absent."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
        F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("VOID"), F.lit(True))


def as_string(v: Column) -> Column:
    """A JSON string's decoded text; null for any other type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """A JSON number as double; null for any other type (strings included)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def cell_text(v: Column) -> Column:
    """A cell as text: strings decoded, other values as JSON text, null for
    JSON null or absence."""
    return (F.when(is_string(v), F.try_variant_get(v, "$", "string"))
            .when(is_null_or_absent(v), F.lit(None).cast("string"))
            .otherwise(F.to_json(v)))


def members(v: Column, value_type: str = "variant") -> Column:
    """An object's members as MAP<STRING, value_type>; null when not an object."""
    return F.when(is_object(v), F.try_variant_get(v, "$", f"map<string,{value_type}>"))


def all_members_are(m: Column, pred) -> Column:
    """True when every value of the map satisfies `pred` (a VARIANT predicate)."""
    return F.forall(F.map_values(m), pred)
