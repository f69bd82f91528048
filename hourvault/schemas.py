"""Column names and types shared by the raw, ledger, config and curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Hourly variables a location can request, in request order.
HOURLY_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "pressure_msl",
)

# Curated column name of each hourly variable.
CURATED_VARIABLE_NAMES = {
    "temperature_2m": "temperature_2m_celsius",
    "relative_humidity_2m": "relative_humidity_2m_percentage",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_10m_kmh",
    "wind_direction_10m": "wind_direction_10m_degrees",
    "pressure_msl": "pressure_msl_hpa",
}

# Unit-labelled column names that some exports use, and the curated name of each.
UNIT_LABELLED_NAMES = {
    "pressure_msl (hPa)": "pressure_msl_hpa",
    "precipitation (mm)": "precipitation_mm",
    "temperature_2m (°C)": "temperature_2m_celsius",
    "wind_speed_10m (km/h)": "wind_speed_10m_kmh",
    "relative_humidity_2m (%)": "relative_humidity_2m_percentage",
}

PARTITION_COLUMNS = ("location_name", "valid_year", "valid_month", "valid_day")
# Writers get whole months of a location. So each folder above the days is made by one task, not by nearly
# all of them, and moves to the table in one step.
WRITER_COLUMNS = PARTITION_COLUMNS[:-1]

CURATED_COLUMNS = (
    "raw_object_key",
    "capture_datetime_utc",
    "valid_datetime_utc",
    "valid_hour",
    "temperature_2m_celsius",
    "location_name",
    "valid_year",
    "valid_month",
    "valid_day",
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("raw_object_key", T.StringType()),
        T.StructField("capture_datetime_utc", T.TimestampType()),
        T.StructField("valid_datetime_utc", T.TimestampType()),
        T.StructField("valid_hour", T.IntegerType()),
        T.StructField("temperature_2m_celsius", T.DoubleType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("valid_year", T.IntegerType()),
        T.StructField("valid_month", T.IntegerType()),
        T.StructField("valid_day", T.IntegerType()),
    ]
)

ALL_VARIABLE_COLUMNS = CURATED_COLUMNS + tuple(
    CURATED_VARIABLE_NAMES[v] for v in HOURLY_VARIABLES if v != "temperature_2m"
)

RAW_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("archived_at", T.TimestampType()),
    ]
)

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("location_name", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("temperature_2m_celsius", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_digest", T.StringType()),
        T.StructField("meta_created_at", T.TimestampType()),
        T.StructField("meta_updated_at", T.TimestampType()),
    ]
)

CONFIG_SCHEMA = T.StructType(
    [T.StructField("location_name", T.StringType()),
     T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType())]
    + [T.StructField(v, T.BooleanType()) for v in HOURLY_VARIABLES]
    + [T.StructField("meta_created_at", T.TimestampType()),
       T.StructField("meta_updated_at", T.TimestampType())]
)


def document_struct(variables=HOURLY_VARIABLES) -> T.StructType:
    """Read schema of a forecast document: only ``hourly`` is materialized, plus a mark put after it."""
    hourly = T.StructType([T.StructField(name, T.ArrayType(T.StringType())) for name in ("time", *variables)])
    return T.StructType([T.StructField("hourly", hourly), T.StructField("end_of_document", T.BooleanType())])


ALL_VARIABLE_SCHEMA = T.StructType(
    list(CURATED_SCHEMA.fields)
    + [T.StructField(CURATED_VARIABLE_NAMES[v], T.DoubleType()) for v in HOURLY_VARIABLES if v != "temperature_2m"]
)
