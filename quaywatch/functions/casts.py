"""Lenient conversions of board text to typed values.

Every board leaf is text.  Integers (delays, epoch seconds) are read with the
pattern below and then range-checked, so ``" 60 "`` and ``"60.9"`` give 60 and
``"n/a"``, ``"1e3"`` or an out-of-range value give null, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, an optional fractional part that is dropped,
# surrounding whitespace allowed.  Group 1 is the integer read.
INTEGER_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Largest epoch second a Spark timestamp holds (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799


def lenient_int(text: Column | str, type_name: str = "int") -> Column:
    """Group 1 of :data:`INTEGER_PATTERN` cast to ``type_name``; null if absent or out of range."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c, INTEGER_PATTERN, 1).try_cast(type_name)


def lenient_bigint(text: Column | str) -> Column:
    return lenient_int(text, "bigint")


def lenient_float(text: Column | str) -> Column:
    """Text to 32-bit float; null when the text is not numeric."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("float")


def lenient_double(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("double")


def epoch_to_timestamp(text: Column | str) -> Column:
    """Epoch-seconds text to a timestamp (64-bit seconds; null beyond the timestamp range)."""
    secs = lenient_bigint(text)
    return F.when(F.abs(secs) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(secs))


def flag(text: Column | str) -> Column:
    """Board flags: '1' is true, '0' false, anything else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def utf8_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))
