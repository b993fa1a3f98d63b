"""Parsing of text timestamps into ``timestamp_ntz`` without session time-zone effects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts: "YYYY-MM-DD HH:MM:SS[.ffffff]" and "YYYY-MM-DDTHH:MM:SSZ".
SPACE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_Z_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_event_time(col: str | Column) -> Column:
    """Text to ``timestamp_ntz``; both layouts read as the same wall clock.

    Anything else (other layouts, impossible dates, NULL) becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso_as_space = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    text = (F.when(c.rlike(SPACE_LAYOUT), c)
            .when(c.rlike(ISO_Z_LAYOUT), iso_as_space))
    return text.try_cast("timestamp_ntz")


def event_day(col: str | Column) -> Column:
    """Calendar date of a text event time, NULL when it does not parse."""
    return F.to_date(parse_event_time(col))


def wall_micros(col: str | Column) -> Column:
    """Microseconds of a ``timestamp_ntz`` since the start of 1970 on the same clock, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
