"""Typed checks on exchange JSON, through Spark's VARIANT type.

``from_json`` into ``array<array<string>>`` would coerce numbers into strings
and accept candles the feed never meant as bars, and exploding a variant would
also explode error objects; so every check tests the variant's own type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.columns import col_

# Item types of a well-formed candle: open time, open, high, low, close, volume.
CANDLE_FIELDS = ["opentime", "open", "high", "low", "close", "volume"]
CANDLE_MIN_ITEMS = 6
BODY_END = "end of body"


def parse_body(body: str | Column) -> Column:
    """The body as a VARIANT, NULL when it is not one valid JSON value.

    The parser stops after the first value, so the body is parsed as the first
    of two items: text after it would move or hide the closing mark.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), col_(body), F.lit(f',"{BODY_END}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == BODY_END
    return F.when(whole & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_array(v: Column) -> Column:
    """``array<variant>`` when the variant is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_json_long(v: Column) -> Column:
    """A JSON integer written without fraction or exponent that fits a signed
    64-bit long (wider integers parse as DECIMAL, fractions as DECIMAL or
    DOUBLE)."""
    return F.coalesce(variant_type(v) == "BIGINT", F.lit(False))


def item(e: Column, k: int) -> Column:
    """Item ``k`` of a JSON array variant by path, NULL when absent or when
    ``e`` is not an array; nothing is materialized."""
    return F.try_variant_get(e, f"$[{k}]", "variant")


def candle_element(e: Column, i: Column) -> Column:
    """Struct of one page element: its 0-based ``pos``, whether it is an
    accepted candle, the candle fields (NULL unless accepted) and the raw
    element.

    Accepted: a JSON array of at least six items whose item 0 is a JSON
    integer that fits 64 bits and items 1 to 5 are JSON strings; later items
    are ignored. Items are reached by path, so an element that is not an
    array simply has no items.
    """
    ok = is_json_long(item(e, 0))
    for k in range(1, CANDLE_MIN_ITEMS):
        ok = ok & is_json_string(item(e, k))
    fields = [F.when(ok, F.variant_get(e, "$[0]", "bigint")).alias("opentime")]
    for k, name in enumerate(CANDLE_FIELDS[1:], start=1):
        fields.append(F.when(ok, F.variant_get(e, f"$[{k}]", "string")).alias(name))
    return F.struct(i.cast("int").alias("pos"), ok.alias("accepted"), *fields, e.alias("element"))


def extra_items(element: Column, start: int = CANDLE_MIN_ITEMS) -> Column:
    """Items of an array element from ``start`` on as text: a JSON string as
    its value, anything else as its JSON text."""
    items = as_array(element)
    rest = F.slice(items, start + 1, F.greatest(F.size(items) - start, F.lit(0)))
    return F.transform(rest, lambda x: F.when(variant_type(x) == "STRING",
                                              F.variant_get(x, "$", "string"))
                       .otherwise(F.to_json(x)))


def object_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def string_field(v: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    f = object_field(v, name)
    return F.when(is_json_string(f), F.variant_get(f, "$", "string"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))
