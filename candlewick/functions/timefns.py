"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO-8601 UTC text with 0 to 6 fraction digits and a Z, as exchange feeds send it.
ISO_UTC_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
# ISO-8601 text where the zone may be +00:00, Z or missing (missing means UTC).
ISO_OPTIONAL_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of ``...Z`` text with 0-6 fraction digits, else null."""
    return F.when(text.rlike(ISO_UTC_Z), text.try_cast("timestamp"))


def parse_iso_default_utc(text: Column) -> Column:
    """Timestamp of ISO text; text without a zone is taken as UTC."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_OPTIONAL_ZONE), zoned.try_cast("timestamp"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def utc_day_string(ts: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC date."""
    return utc_date(ts).cast("string")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
