"""Timestamp text and instants.

Poll times travel as text.  Three forms are readable: ``yyyy-MM-dd HH:mm:ss`` and
``yyyy-MM-dd`` (midnight), both wall-clock time in a given zone, and ISO-8601 with an
explicit offset (``2026-03-14T22:38:46+01:00``, ``...Z``), read at that offset; there the
seconds may be missing, the offset may be ``+0100`` or ``+01``, and digits after the
microseconds are cut.
Anything else, null included, gives null without failing the row.  Wall times that a
daylight-saving jump skips use the offset in force before the jump; repeated wall
times take the earlier instant (the java.time rules Spark applies).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes accepted for poll-time text (checked before parsing, so partial or
# padded text never slips through a lenient parser).
DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
ISO_OFFSET_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _full_iso(text: Column) -> Column:
    """ISO-8601 text with seconds, at most six fraction digits and a colon in the offset."""
    for pattern, full in ((r"(:\d{2})[.,](\d{1,6})\d*", "$1.$2"), (r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00"),
                          (r"([+-]\d{2})(\d{2})$", "$1:$2"), (r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")):
        text = F.regexp_replace(text, pattern, full)
    return text


def parse_quote_ts(text="timestamp", tz: str | Column = "UTC") -> Column:
    """Read poll-time text as an instant; zoneless forms are wall-clock time in ``tz``."""
    t = _col(text)
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return (
        F.when(t.rlike(DATETIME_SHAPE),
               F.try_to_timestamp(F.concat(t, F.lit(" "), zone), F.lit("yyyy-MM-dd HH:mm:ss VV")))
        .when(t.rlike(DATE_SHAPE),
              F.try_to_timestamp(F.concat(t, F.lit(" "), zone), F.lit("yyyy-MM-dd VV")))
        .when(t.rlike(ISO_OFFSET_SHAPE),
              F.try_to_timestamp(_full_iso(t), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
    )


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def wall_clock_text(ts, tz: str = "UTC") -> Column:
    """Instant shown as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``tz``; the fraction
    of a second is dropped.  Requires the UTC session zone the jobs pin."""
    shifted = _col(ts) if tz == "UTC" else F.from_utc_timestamp(_col(ts), tz)
    return F.date_format(shifted, "yyyy-MM-dd HH:mm:ss")
