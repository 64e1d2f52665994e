"""Numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column | str) -> Column:
    """A double as the shortest plain decimal text (no exponent) that reads back as the same value.

    ``45.0`` gives ``"45"``, ``0.0001`` gives ``"0.0001"``.
    """
    col = F.col(x) if isinstance(x, str) else x
    text = col.cast("string")
    expanded = col.cast("decimal(38,18)").cast("string")
    chosen = F.when(F.upper(text).contains("E"), expanded).otherwise(text)
    trimmed = F.when(chosen.contains("."), F.regexp_replace(chosen, r"\.?0+$", "")).otherwise(chosen)
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def json_document(text: Column | str) -> Column:
    """The text as an array variant that holds its one JSON value, else null.

    Text after the value, single quotes and bare NaN make it null. Read fields from ``$[0]``.
    """
    col = F.col(text) if isinstance(text, str) else text
    # Inside brackets, anything after the value is an error or a second element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    alone = F.filter(F.array(wrapped), lambda doc: F.try_variant_get(doc, "$[1]", "variant").isNull())
    return F.when(F.regexp_like(col, F.lit(r"\S")), F.get(alone, F.lit(0)))


def json_text(value: Column, path: str) -> Column:
    """A scalar inside a variant as text, numbers in plain decimal; null if it is missing or null."""
    found = F.try_variant_get(value, path, "variant")
    text = F.try_variant_get(value, path, "string")
    exact = F.try_variant_get(value, path, "double")
    whole = F.when((F.schema_of_variant(found) == "DOUBLE") & (exact == F.floor(exact)), F.format_string("%.0f", exact))
    return F.coalesce(whole, text)


def json_number(value: Column, path: str) -> Column:
    """A JSON number inside a variant as a double; null for anything else, numbers in quotes included."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(value, path, "double"))


def is_one_element(xml: Column | str) -> Column:
    """Nothing but white space, comments and instructions stands outside the text's root element."""
    col = F.col(xml) if isinstance(xml, str) else xml
    aside = r"(?s)<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>"
    text = F.trim(F.regexp_replace(F.regexp_replace(col, aside, ""), r"^[\s\x{FEFF}]+|\s+\z", ""))

    def one(bare: Column) -> Column:
        root = F.regexp_extract(bare, r"^<([^\s/>]+)", 1)
        last = F.regexp_replace(F.substring_index(bare, "</", -1), r"\s*>\z", "")
        once = F.size(F.split(bare, F.concat(F.lit("</"), root, F.lit("\\s*>")))) == 2
        return F.coalesce((root != "") & (last == root) & once, F.lit(False))

    return F.exists(F.array(text), one)  # cleans the text once, not for each test
