"""Event-time parsing and UTC text rendering."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .schemas import EVENT_TIME_FORMAT


def parse_event_time(text: Column) -> Column:
    """Timestamp from 'yyyy-MM-dd HH:mm:ss' text (a 'T' for the space also accepted).

    Any other shape gives null, never an error. The session time zone must be
    UTC (see ``cardpulse.session``), so the wall clock is read as UTC.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_time(text: Column) -> Column:
    """Timestamp from ISO-8601 text with date and time, read as UTC if it names no zone; else null.

    A plain cast would also take a bare year, or a time of day as today's.
    """
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def utc_text(ts: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' text in the (UTC) session zone."""
    return F.date_format(ts, EVENT_TIME_FORMAT)
