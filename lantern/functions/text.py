"""Text forms of numbers as the document store prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(x: Column) -> Column:
    """Shortest decimal text of a double, without a trailing ``.0`` (7.0 gives ``7``).

    Doubles from 1e7 upward (or tiny ones) print with an exponent in Spark; those
    go through an exact decimal so the text stays plain, like ``10000000``.
    NaN and infinities keep their names. NULL stays NULL.
    """
    plain = F.regexp_replace(x.cast("string"), r"\.0$", "")
    via_decimal = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    has_exponent = x.cast("string").contains("E")
    return F.when(has_exponent & via_decimal.isNotNull(), via_decimal).otherwise(plain)


def integer_text(x: Column) -> Column:
    """Decimal text of an integer value."""
    return x.cast("long").cast("string")


def or_na(text: Column) -> Column:
    """``na`` in place of a NULL part of a composite key."""
    return F.coalesce(text, F.lit("na"))
