"""Time parsing and UTC date helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the feed writes it: T or space between date and time,
# optional fraction, optional Z or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant; any other text gives NULL.

    Text without an offset is read as UTC, whatever the session time zone.
    """
    t = F.trim(text)
    has_zone = t.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def today_utc() -> _dt.date:
    """Today's date in UTC, taken on the driver once per job."""
    return _dt.datetime.now(_dt.timezone.utc).date()
