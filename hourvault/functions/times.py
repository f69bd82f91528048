"""Valid-time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of every hourly time string in a forecast document (UTC, minute precision).
VALID_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
VALID_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_valid_time(text: Column) -> Column:
    """UTC timestamp of a ``yyyy-MM-ddTHH:mm`` string; NULL when it is not a real calendar time."""
    return F.when(text.rlike(VALID_TIME_SHAPE), F.try_to_timestamp(text, F.lit(VALID_TIME_FORMAT)))


def calendar_parts(ts: Column) -> list[Column]:
    """valid_year, valid_month, valid_day and valid_hour of a timestamp (NULL with it)."""
    return [
        F.year(ts).alias("valid_year"),
        F.month(ts).alias("valid_month"),
        F.dayofmonth(ts).alias("valid_day"),
        F.hour(ts).alias("valid_hour"),
    ]
