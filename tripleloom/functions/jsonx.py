"""Strict JSON parsing and JSON type tests on Spark VARIANT values.

``try_parse_json`` stops after the first JSON value, so ``{"a": 1} trailing``
parses.  A strict parse rejects anything around the value: the text is parsed
once wrapped in ``[...]`` (must give exactly one element) and once as the
value of ``{"x": ...}``.  Text after the value breaks at least one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strict_parse_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value (white space allowed), else NULL."""
    as_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    items = F.try_variant_get(as_list, "$", "array<variant>")
    as_field = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    ok = (F.size(items) == 1) & as_field.isNotNull()
    return F.when(ok, F.try_variant_get(as_list, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    """Type name of a VARIANT: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The member ``key`` of an object VARIANT (SQL NULL when absent)."""
    return F.try_variant_get(v, "$['" + key.replace("'", "\\'") + "']", "variant")


def has_key(v: Column, key: str) -> Column:
    return F.coalesce(field(v, key).isNotNull(), F.lit(False))


def as_string(v: Column) -> Column:
    """String value of a STRING variant, else NULL (no coercion of numbers)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def is_falsy(v: Column) -> Column:
    """JSON values that are false in a boolean context: null, false, 0, '', {}, [].

    Objects and arrays are recognised by shape first, so the type name of a
    large object (which spells out every nested field) is never built.
    """
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    as_list = F.try_variant_get(v, "$", "array<variant>")
    t = vtype(v)
    scalar = ((t == "VOID")
              | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
              | (is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
              | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == "")))
    return F.coalesce(
        F.when(as_map.isNotNull(), F.size(as_map) == 0)
        .when(as_list.isNotNull(), F.size(as_list) == 0)
        .otherwise(scalar),
        F.lit(False))


# Numbers written as JSON text: sign, digits, optional fraction and exponent,
# with surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def lax_double(v: Column) -> Column:
    """A number, or a string holding a decimal number, as DOUBLE; else NULL."""
    s = F.try_variant_get(v, "$", "string")
    from_text = F.when(is_string(v) & s.rlike(NUMERIC_TEXT), F.trim(s).try_cast("double"))
    return F.when(is_number(v), F.try_variant_get(v, "$", "double")).otherwise(from_text)
