"""Forecast vintages: every capture of a location's forecast for one valid hour.

The curated table keeps every vintage, so most questions start by reducing it to one
value per (location, valid hour, capture) and then to one row per (location, valid
hour). Both steps are hash aggregates with map-side partial aggregation: a location
captured far more often than others only adds rows that combine before the shuffle,
and the distinct captures of one valid hour are bounded by the minute resolution of
capture times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["location_name", "valid_datetime_utc"]
VINTAGE_KEY = KEY + ["capture_datetime_utc"]


def usable_rows(wf: DataFrame) -> DataFrame:
    """Rows with a valid time, a capture time and a non-empty location."""
    return wf.where(
        F.col("valid_datetime_utc").isNotNull()
        & F.col("capture_datetime_utc").isNotNull()
        & (F.col("location_name") != "")
    )


def vintage_values(wf: DataFrame) -> DataFrame:
    """One row per (location, valid, capture); the value is the greatest non-NULL temperature."""
    return (
        usable_rows(wf)
        .groupBy(*VINTAGE_KEY)
        .agg(F.max("temperature_2m_celsius").alias("temperature_2m_celsius"))
    )


def latest_forecast(wf: DataFrame) -> DataFrame:
    """Per (location, valid hour): the newest capture, its value and the number of vintages.

    The newest vintage's value is used even when it is NULL; an older value never fills it.
    """
    return (
        vintage_values(wf)
        .groupBy(*KEY)
        .agg(
            F.max("capture_datetime_utc").alias("capture_datetime_utc"),
            F.max_by("temperature_2m_celsius", "capture_datetime_utc").alias("temperature_2m_celsius"),
            F.count(F.lit(1)).alias("vintages"),
        )
    )


def latest_series(wf: DataFrame) -> DataFrame:
    """The latest forecast without the vintage count: the series most analyses run on."""
    return latest_forecast(wf).select(*KEY, "capture_datetime_utc", "temperature_2m_celsius")


def first_forecast(wf: DataFrame) -> DataFrame:
    """Per (location, valid hour): the earliest capture and its value."""
    return (
        vintage_values(wf)
        .groupBy(*KEY)
        .agg(
            F.min("capture_datetime_utc").alias("capture_datetime_utc"),
            F.min_by("temperature_2m_celsius", "capture_datetime_utc").alias("temperature_2m_celsius"),
        )
    )


DEFAULT_AS_OF = dt.datetime(2026, 2, 15, 0, 0, tzinfo=dt.timezone.utc)


def forecast_as_of(
    wf: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, prune_partitions: bool = False
) -> DataFrame:
    """What was known at ``as_of`` (UTC) about hours at or after it: the newest vintage then.

    Both bounds are plain column predicates, so they reach the scan as pushed filters.
    A filter on the valid time alone cannot skip partition directories; with
    ``prune_partitions`` the equivalent bound on the valid-date partition columns is
    added, which is exact only for tables whose partition values were derived from the
    valid time (as every load of this engine does).
    """
    bound = F.lit(as_of).cast("timestamp")
    known = wf.where((F.col("capture_datetime_utc") <= bound) & (F.col("valid_datetime_utc") >= bound))
    if prune_partitions:
        known = known.where(F.make_date("valid_year", "valid_month", "valid_day") >= F.to_date(bound))
    return latest_series(known)


def forecast_revisions(wf: DataFrame) -> DataFrame:
    """Each vintage after the first, with the previous vintage's capture, value and the change."""
    w = Window.partitionBy(*KEY).orderBy("capture_datetime_utc")
    prev = (
        vintage_values(wf)
        .withColumn("previous_capture", F.lag("capture_datetime_utc").over(w))
        .withColumn("previous_temperature", F.lag("temperature_2m_celsius").over(w))
    )
    return prev.where(F.col("previous_capture").isNotNull()).select(
        *VINTAGE_KEY,
        "previous_capture",
        "temperature_2m_celsius",
        "previous_temperature",
        (F.col("temperature_2m_celsius") - F.col("previous_temperature")).alias("revision"),
    )


def forecast_spread(wf: DataFrame) -> DataFrame:
    """Disagreement between vintages for one hour: count, range and population std dev."""
    return (
        vintage_values(wf)
        .where(F.col("temperature_2m_celsius").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count("temperature_2m_celsius").alias("n"),
            (F.max("temperature_2m_celsius") - F.min("temperature_2m_celsius")).alias("spread"),
            F.stddev_pop("temperature_2m_celsius").alias("stddev"),
        )
    )


def vintage_vs_latest(wf: DataFrame) -> DataFrame:
    """Pairs of an earlier vintage's value and the latest value for the same hour.

    Only vintages captured before the latest one and not after the valid time, with
    both values present. ``lead_day`` is whole days from capture to valid time. The
    latest capture and value come from window aggregates over each (location, valid
    hour), so the vintage reduction is computed once and nothing is joined.
    """
    w = Window.partitionBy(*KEY)
    values = vintage_values(wf).select(
        "*",
        F.max("capture_datetime_utc").over(w).alias("latest_capture"),
        F.max_by("temperature_2m_celsius", "capture_datetime_utc").over(w).alias("latest_temperature"),
    )
    lead_seconds = F.unix_seconds("valid_datetime_utc") - F.unix_seconds("capture_datetime_utc")
    return values.where(
        (F.col("capture_datetime_utc") < F.col("latest_capture"))
        & (F.col("valid_datetime_utc") >= F.col("capture_datetime_utc"))
        & F.col("temperature_2m_celsius").isNotNull()
        & F.col("latest_temperature").isNotNull()
    ).select(
        "location_name",
        F.floor(lead_seconds / 86400).cast("int").alias("lead_day"),
        F.col("temperature_2m_celsius").alias("x"),
        F.col("latest_temperature").alias("y"),
    )


def revision_by_lead_day(wf: DataFrame) -> DataFrame:
    """Mean absolute and signed difference from the final forecast, by location and lead day."""
    diff = F.col("x") - F.col("y")
    return (
        vintage_vs_latest(wf)
        .groupBy("location_name", "lead_day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(diff)).alias("mean_abs_diff"),
            F.avg(diff).alias("mean_diff"),
        )
    )


def forecast_bias_model(wf: DataFrame) -> DataFrame:
    """Least-squares line latest = intercept + slope * vintage, per lead day over all locations.

    Spark's ``regr_*`` aggregates merge partial moments, so the fit is one distributed
    aggregate; lead days with fewer than two pairs or a constant vintage value are dropped.
    """
    fit = (
        vintage_vs_latest(wf)
        .groupBy("lead_day")
        .agg(
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
            F.count(F.lit(1)).alias("n"),
            F.regr_r2("y", "x").alias("r2"),
            F.var_pop("x").alias("_var_x"),
        )
    )
    return fit.where((F.col("n") >= 2) & (F.col("_var_x") > 0)).drop("_var_x")


def vintage_counts(wf: DataFrame) -> DataFrame:
    """Per location and valid date: distinct vintages, distinct valid hours and distinct rows."""
    distinct_rows = usable_rows(wf).distinct()
    return (
        distinct_rows.withColumn("valid_date", F.to_date("valid_datetime_utc"))
        .groupBy("location_name", "valid_date")
        .agg(
            F.count_distinct("capture_datetime_utc").alias("vintages"),
            F.count_distinct("valid_datetime_utc").alias("valid_hours"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
