"""Days and reading times as column expressions that ignore the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def reading_time(text: str) -> Column:
    """The moment that a device's time stamp names, or null if it names none.

    Without its outer spaces it is epoch milliseconds (13 digits), epoch seconds (10 digits)
    or ``yyyy-mm-ddThh:mm:ss.SSSZ`` in UTC.
    """
    stamp = F.trim(F.col(text))
    number = F.expr(f"try_cast(trim(`{text}`) AS BIGINT)")
    return (
        F.when(stamp.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(number))
        .when(stamp.rlike(r"^[0-9]{10}\z"), F.timestamp_seconds(number))
        .when(stamp.rlike(_ISO), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    )
