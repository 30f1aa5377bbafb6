"""ISO-8601 instants as epoch milliseconds, with JVM-side expressions only.

The accepted shape, checked on the upper-cased text, is
``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to 9 digits, then ``Z`` or
a signed ``HH:MM`` offset.  The calendar part must be a real date and time;
the fraction is cut to milliseconds toward the past.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
ZULU = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}:\d{2}\z"
NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def iso_instant_ms(text: Column, accept_offsets: bool = True) -> Column:
    """Epoch milliseconds of an ISO-8601 instant, or null when the text is unusable.

    One shape check and one strict parse; the parser rejects impossible dates
    and times and reads 1 to 9 fraction digits, which ``unix_millis`` cuts to
    milliseconds toward the past.  With ``accept_offsets=False`` only ``Z`` is
    accepted, as on runtimes whose instant parser predates offset support.
    """
    up = F.upper(text)
    shape = up.rlike(ZONED if accept_offsets else ZULU)
    parsed = F.try_to_timestamp(up, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(shape, F.unix_millis(parsed))


def timestamp_shape(text: Column) -> Column:
    """Shape of timestamp text: missing, zulu, offset, no_zone or other."""
    up = F.upper(text)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(up.rlike(ZULU), F.lit("zulu"))
        .when(up.rlike(OFFSET), F.lit("offset"))
        .when(up.rlike(NO_ZONE), F.lit("no_zone"))
        .otherwise(F.lit("other"))
    )


def iso_utc_millis_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.mmmZ`` in UTC (the session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_utc_micros_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC (the session zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
