"""Time expressions: epoch conversion, text parsing and formatting.

All results are instants (``TimestampType``); text parsing never depends on the
session zone because zone-less text is labelled UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-second bounds of the trip time guard: 2000-01-01 and 2030-01-01 UTC, both kept.
GUARD_LO_SECONDS = 946684800
GUARD_HI_SECONDS = 1893456000

# Epoch microseconds of 0001-01-01 and 10000-01-01 UTC: the span of four-digit years.
MIN_YEAR1_MICROS = -62135596800000000
END_YEAR9999_MICROS = 253402300800000000

# Millisecond ISO-8601 text in UTC, as the document store writes instants.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Text accepted as a time: date, a space or T, clock, optional fraction, optional Z or +HH:MM/-HH:MM.
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def epoch_to_timestamp(micros: Column, lo: int = GUARD_LO_SECONDS, hi: int = GUARD_HI_SECONDS) -> Column:
    """Epoch microseconds to a whole-second instant, or NULL outside ``[lo, hi]`` seconds.

    The value is divided by 1,000,000 truncating toward zero before the range
    check, so sub-seconds are dropped and nothing is clamped.
    """
    seconds = trunc_div(micros, 1000000)
    return F.when(seconds.between(lo, hi), F.timestamp_seconds(seconds))


def trunc_div(value: Column, divisor: int) -> Column:
    """Integral division truncating toward zero, like SQL ``DIV``."""
    # ``%`` keeps the sign of the dividend, so the difference is an exact multiple toward zero.
    return ((value - value % F.lit(divisor)) / F.lit(divisor)).cast("long")


def micros_to_millis_timestamp(micros: Column) -> Column:
    """Epoch microseconds truncated down to whole milliseconds, NULL outside years 1 to 9999."""
    floored = micros - F.pmod(micros, F.lit(1000))
    return F.when(
        (micros >= MIN_YEAR1_MICROS) & (micros < END_YEAR9999_MICROS), F.timestamp_micros(floored)
    )


def parse_time_text(text: Column) -> Column:
    """Time text to an instant: naive text is UTC, an offset is converted; anything else is NULL."""
    labelled = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIME_TEXT), labelled.try_cast("timestamp"))


def to_utc(c: Column, source_tz: str = "UTC") -> Column:
    """Time text or a timestamp as a UTC instant; unparseable text gives NULL instead of failing.

    Text with ``Z`` or an offset is converted; zone-less text is read in
    ``source_tz`` (UTC unless the source wrote local times).
    """
    text = c.cast("string")
    parsed = parse_time_text(text)
    if source_tz == "UTC":
        return parsed
    naive = F.when(text.rlike(_TIME_TEXT) & ~text.rlike(_HAS_ZONE), text.try_cast("timestamp_ntz"))
    return F.coalesce(F.when(naive.isNotNull(), F.to_utc_timestamp(naive.cast("timestamp"), source_tz)), parsed)


def iso_millis(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session zone must be UTC)."""
    return F.date_format(ts, ISO_MILLIS_UTC)


def month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of ``ts``."""
    return F.date_trunc("month", ts)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour."""
    return F.date_trunc("hour", ts)
