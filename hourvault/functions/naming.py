"""Document names and raw-zone object keys, built and parsed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix and suffix of every forecast document name.
FILE_PREFIX = "openmeteo-16day-hourly-forecast_"
FILE_SUFFIX = ".json"
RAW_ROOT = "forecast_raw"

_STAMP = "yyyyMMddHHmm"


def capture_minute(ts: Column) -> Column:
    """The capture time: the request wall clock truncated (not rounded) to the minute."""
    return F.date_trunc("minute", ts)


def capture_file_name(location: Column, requested_at: Column) -> Column:
    """``openmeteo-16day-hourly-forecast_{location}_{yyyyMMddHHmm}.json`` in UTC."""
    return F.concat(F.lit(FILE_PREFIX), location, F.lit("_"), F.date_format(requested_at, _STAMP), F.lit(FILE_SUFFIX))


_NAME_PATTERN = r"^openmeteo-16day-hourly-forecast_(.+)_([0-9]{12})\.json$"


def parse_file_name(file_name: Column) -> Column:
    """Struct(location_name, capture_datetime_utc) from a document name.

    The location is everything between the prefix and the last ``_`` before the
    twelve-digit stamp, so names containing ``_`` survive. An impossible stamp or
    a name outside the pattern gives NULL in both fields.
    """
    matched = file_name.rlike(_NAME_PATTERN)
    stamp = F.regexp_extract(file_name, _NAME_PATTERN, 2)
    ts = F.try_to_timestamp(stamp, F.lit(_STAMP))
    ok = matched & ts.isNotNull()
    return F.struct(
        F.when(ok, F.regexp_extract(file_name, _NAME_PATTERN, 1)).alias("location_name"),
        F.when(ok, ts).alias("capture_datetime_utc"),
    )


def raw_object_key(location: Column, capture_ts: Column, file_name: Column) -> Column:
    """``forecast_raw/location_name=L/capture_year=YYYY/.../capture_minute=mm/{file_name}``."""
    return F.concat(
        F.lit(f"{RAW_ROOT}/location_name="), location,
        F.lit("/capture_year="), F.date_format(capture_ts, "yyyy"),
        F.lit("/capture_month="), F.date_format(capture_ts, "MM"),
        F.lit("/capture_day="), F.date_format(capture_ts, "dd"),
        F.lit("/capture_hour="), F.date_format(capture_ts, "HH"),
        F.lit("/capture_minute="), F.date_format(capture_ts, "mm"),
        F.lit("/"), file_name,
    )


def base_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def _segment(key: Column, name: str, digits: str) -> Column:
    # A segment counts only as a whole directory level: preceded by start or '/', followed by '/'.
    return F.regexp_extract(key, rf"(?:^|/){name}=({digits})/", 1)


def key_location(key: Column) -> Column:
    """Location from the ``location_name=`` directory level of a key; ``''`` when absent."""
    return F.regexp_extract(key, r"(?:^|/)location_name=([^/]*)/", 1)


def key_capture_time(key: Column) -> Column:
    """Capture time from the five ``capture_*`` directory levels; NULL if one is missing or impossible."""
    parts = [
        _segment(key, "capture_year", r"[0-9]{4}"),
        _segment(key, "capture_month", r"[0-9]{2}"),
        _segment(key, "capture_day", r"[0-9]{2}"),
        _segment(key, "capture_hour", r"[0-9]{2}"),
        _segment(key, "capture_minute", r"[0-9]{2}"),
    ]
    complete = F.lit(True)
    for p in parts:
        complete = complete & (p != "")
    return F.when(complete, F.try_to_timestamp(F.concat(*parts), F.lit(_STAMP)))


def key_lineage(key: Column) -> list[Column]:
    """The lineage columns the curated table keeps for a raw object key."""
    return [
        base_name(key).alias("raw_object_key"),
        key_location(key).alias("location_name"),
        key_capture_time(key).alias("capture_datetime_utc"),
    ]
