"""Document names and raw-zone keys round-trip, whatever the location name holds."""

import datetime as dt

from pyspark.sql import functions as F

from hourvault.functions.naming import (
    capture_file_name,
    key_capture_time,
    key_location,
    parse_file_name,
    raw_object_key,
)

NAMES = ["Toronto", "New_York", "São Paulo", "Saint-Ormvik Heights_North", "Holiday=day=12", "123"]


def test_file_name_and_key_round_trip(spark):
    ts = dt.datetime(2025, 12, 31, 9, 5, 42)
    df = spark.createDataFrame([(n, ts) for n in NAMES], "location_name string, requested_at timestamp")
    named = df.select(
        "location_name",
        F.date_trunc("minute", "requested_at").alias("capture"),
        capture_file_name(F.col("location_name"), F.col("requested_at")).alias("file_name"),
    )
    keyed = named.select(
        "*",
        parse_file_name(F.col("file_name")).alias("p"),
        raw_object_key(F.col("location_name"), F.col("capture"), F.col("file_name")).alias("key"),
    ).select(
        "*",
        key_location(F.col("key")).alias("key_location"),
        key_capture_time(F.col("key")).alias("key_capture"),
    )
    for r in keyed.collect():
        assert r["p"]["location_name"] == r["location_name"]
        assert r["p"]["capture_datetime_utc"] == dt.datetime(2025, 12, 31, 9, 5)
        assert r["key_location"] == r["location_name"]
        assert r["key_capture"] == dt.datetime(2025, 12, 31, 9, 5)
    toronto = [r for r in keyed.collect() if r["location_name"] == "Toronto"][0]
    assert toronto["key"] == (
        "forecast_raw/location_name=Toronto/capture_year=2025/capture_month=12/capture_day=31/"
        "capture_hour=09/capture_minute=05/openmeteo-16day-hourly-forecast_Toronto_202512310905.json"
    )


def test_bad_names_and_keys(spark):
    df = spark.createDataFrame(
        [
            ("openmeteo-16day-hourly-forecast_X_202602302500.json", "forecast_raw/manual_upload/a.json"),
            ("something-else.json", "forecast_raw/location_name=A/capture_year=2026/capture_month=01/a.json"),
        ],
        "file_name string, key string",
    )
    rows = df.select(
        parse_file_name(F.col("file_name")).alias("p"),
        key_location(F.col("key")).alias("loc"),
        key_capture_time(F.col("key")).alias("cap"),
    ).collect()
    assert all(r["p"]["location_name"] is None and r["p"]["capture_datetime_utc"] is None for r in rows)
    assert [r["loc"] for r in rows] == ["", "A"]
    assert all(r["cap"] is None for r in rows)
