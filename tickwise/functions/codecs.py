"""Column expressions for the topic wire format and for times.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the
# span of instants that have a four-digit year.
FIRST_RENDERABLE_MS = -62135596800000
LAST_RENDERABLE_MS = 253402300799999

# Largest magnitude of epoch milliseconds that a Spark timestamp (microseconds
# in a signed 64-bit integer) can hold.
TIMESTAMP_LIMIT_MS = 9223372036854775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Key bytes as text, byte for byte; nothing is trimmed or case-folded."""
    return _col(raw).cast("string")


def is_utf8(raw: Column | str) -> Column:
    """True when the bytes are valid UTF-8; null for a null input."""
    return F.call_function("is_valid_utf8", _col(raw).cast("string"))


def be_long(raw: Column | str) -> Column:
    """Signed 64-bit integer from exactly 8 big-endian bytes; null otherwise.

    ``conv`` reads the 16 hex digits as an unsigned number and a negative
    target base renders it as two's complement, so FFFFFFFFFFFFFFFF is -1.
    """
    raw = _col(raw)
    return F.when(
        F.octet_length(raw) == 8, F.conv(F.hex(raw), 16, -10).cast("long")
    )


def be_bytes(value: Column | str) -> Column:
    """A long as 8 bytes, two's complement, most significant byte first."""
    value = _col(value)
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded toward negative infinity."""
    return F.unix_millis(_col(ts))


def ms_to_timestamp(ms: Column | str) -> Column:
    """Timestamp of epoch milliseconds; null where no timestamp can hold it."""
    ms = _col(ms)
    return F.when(
        ms.between(-TIMESTAMP_LIMIT_MS, TIMESTAMP_LIMIT_MS), F.timestamp_millis(ms)
    )


def render_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as log text in UTC, whatever the session time zone.

    Milliseconds are not shown; instants outside years 1 to 9999 give null.
    The text is put together from a date and the seconds of its day, neither
    of which depends on a zone.
    """
    ms = _col(ms)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(DAY_MS)).cast("int"))
    second = F.floor(F.pmod(ms, F.lit(DAY_MS).cast("long")) / F.lit(1000))
    clock = F.concat_ws(":", *(
        F.lpad(F.floor(part).cast("string"), 2, "0")
        for part in (second / F.lit(3600), F.pmod(second, F.lit(3600)) / F.lit(60), F.pmod(second, F.lit(60)))
    ))
    text = F.concat(F.date_format(day, "EEE MMM dd "), clock, F.lit(" UTC "), F.date_format(day, "yyyy"))
    return F.when(ms.between(FIRST_RENDERABLE_MS, LAST_RENDERABLE_MS), text)


def floor_to(ms: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` not above ``ms`` (works for negative ms)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(step).cast("long"))


def ceil_to(ms: Column | str, step: int) -> Column:
    """Smallest multiple of ``step`` not below ``ms``.

    Callers bound ``ms`` first where it can be near the 64-bit maximum.
    """
    ms = _col(ms)
    rem = F.pmod(ms, F.lit(step).cast("long"))
    return F.when(rem == 0, ms).otherwise(ms - rem + step)
