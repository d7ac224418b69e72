"""Strict date parsing and time-zone-independent timestamp formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_DAY = 86_400


def parse_date(column: Column | str, pattern: str | None = None) -> Column:
    """Convert a date, timestamp (in UTC) or string to a date, returning null if invalid.

    Without a ``pattern``, strings must match ``yyyy-MM-dd`` exactly.
    """
    value = as_column(column)
    text = value.cast("string")
    data_type = F.typeof(value)
    iso_date = F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    epoch_days = F.floor(
        F.unix_seconds(value.try_cast("timestamp_ltz")) / SECONDS_PER_DAY
    )
    return (
        F.when(data_type == "timestamp", F.date_from_unix_date(epoch_days.cast("int")))
        .when(data_type.isin("date", "timestamp_ntz"), text.try_cast("date"))
        .otherwise(iso_date if pattern is None else F.try_to_date(text, pattern))
    )


def utc_seconds_text(column: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2026-07-01T08:30:00``, regardless of session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(as_column(column)), epoch)
    return F.translate(utc_timestamp.cast("string"), " ", "T")
