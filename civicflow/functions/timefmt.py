"""Event-time parsing and window labels (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text with an offset ('Z', '+00:00', '+05:30') to a
    UTC timestamp. Anything else, such as a time without a date, gives null
    and never fails the job."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INSTANT), trimmed.try_cast("timestamp"))


def window_labels(window: Column) -> list[Column]:
    """date of the window start plus start and end as 'yyyy-MM-dd HH:mm:ss'."""
    return [
        F.date_format(window.start, DATE_FORMAT).alias("date"),
        F.date_format(window.start, LABEL_FORMAT).alias("window_start"),
        F.date_format(window.end, LABEL_FORMAT).alias("window_end"),
    ]
