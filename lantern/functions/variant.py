"""Reading loosely typed JSON documents through Spark's ``VariantType``.

A document field can be absent, an explicit null, a date written as
``{"$date": "<ISO text>"}``, a string, a number or another JSON value.
Variant keeps these apart: an absent path reads as SQL NULL and an explicit
null as a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(body: Column) -> Column:
    """JSON text to a variant; text that is not JSON gives NULL."""
    return F.try_parse_json(body)


def get(v: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def get_as(v: Column, path: str, type_name: str) -> Column:
    """The value at a path cast to ``type_name``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_name)


def exists(x: Column) -> Column:
    """True when the field is present, an explicit null included."""
    return x.isNotNull()


def is_null_value(x: Column) -> Column:
    """True for an explicit JSON null."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def date_text(x: Column) -> Column:
    """The ISO text of a ``{"$date": ...}`` value, else NULL."""
    return F.try_variant_get(x, '$["$date"]', "string")


def is_date(x: Column) -> Column:
    """True when the field is a date value (an object holding ``$date``)."""
    return date_text(x).isNotNull()


def date_value(x: Column) -> Column:
    """The instant of a date value, NULL for every other type (a string has no ``$date`` member)."""
    return date_text(x).try_cast("timestamp")


def date_at(v: Column, path: str) -> Column:
    """The instant of the date value at ``path``, read in one step from the document root."""
    return F.try_variant_get(v, f'{path}["$date"]', "string").try_cast("timestamp")


def type_name(x: Column) -> Column:
    """Runtime type of a field: missing, null, date, string, number, boolean, object or array."""
    schema = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit("missing"))
        .when(is_null_value(x), F.lit("null"))
        .when(is_date(x), F.lit("date"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def number(x: Column) -> Column:
    """A JSON number as a double; NULL for every other value, number texts included."""
    return F.when(F.schema_of_variant(x).rlike("^([A-Z]*INT|DECIMAL.*|FLOAT|DOUBLE)$"), F.try_variant_get(x, "$", "double"))


def as_tag_number(x: Column) -> Column:
    """An integer, or a string of decimal digits, as an int; anything else NULL."""
    schema = F.schema_of_variant(x)
    as_string = F.try_variant_get(x, "$", "string")
    return (
        F.when(schema.isin(_INTEGER_TYPES), F.try_variant_get(x, "$", "int"))
        .when((schema == "STRING") & as_string.rlike(r"^[0-9]+$"), as_string.try_cast("int"))
    )


def value_text(x: Column) -> Column:
    """A scalar as the document store's ``$toString`` prints it; NULL for null or absent.

    Strings stay as they are; numbers print in shortest decimal form (7.0 as
    ``7``, 1e7 as ``10000000``). The value is serialised once and the text
    decides the case.
    """
    from lantern.functions.text import number_text

    text = F.to_json(x)
    return (
        F.when(x.isNull() | (text == "null"), F.lit(None).cast("string"))
        .when(text.startswith('"'), F.try_variant_get(x, "$", "string"))
        .when(text.rlike(r"^-?[0-9]+$"), text)
        .when(text.rlike(r"^-?[0-9]+\.[0-9]+$"),
              F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ""))
        .when(text.rlike(r"^-?[0-9.]+[eE][-+]?[0-9]+$"), number_text(text.try_cast("double")))
        .otherwise(text)
    )
