"""Clock text and event-time windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only clock text accepted: millisecond precision with a literal UTC 'Z'.
CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def parse_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as UTC, cut to whole seconds.

    Any other text (no fraction, other precision, an offset, junk, an invalid
    date) gives null instead of an error.  The zone comes from the text, so the
    result does not depend on the session time zone.
    """
    parsed = F.try_to_timestamp(text, F.lit(CLOCK_FORMAT))
    return F.when(text.rlike(CLOCK_PATTERN), F.date_trunc("second", parsed))


def window_start(ts: Column, duration: str) -> Column:
    """Start of the tumbling, epoch-aligned, half-open window holding ``ts``."""
    return F.window(ts, duration).start


def format_clock(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
