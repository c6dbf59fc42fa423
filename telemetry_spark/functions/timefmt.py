"""Time helpers.  All times are epoch milliseconds in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def readable(ms: Column) -> Column:
    """Format epoch ms as ``yyyy-MM-dd_HH:mm:ss_UTC`` (the control table's display format)."""
    return F.concat(F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd_HH:mm:ss"), F.lit("_UTC"))


def floor_to(ms: Column, step_ms: int | Column) -> Column:
    """Start of the epoch-aligned bucket of ``step_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


def iso_millis_to_timestamp(text: Column) -> Column:
    """Parse ``2026-10-14T18:00:51.435Z`` (exactly three fraction digits); otherwise null."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
