"""Location config: validation as the config table's constraints demand, and forecast requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.schemas import HOURLY_VARIABLES

DEFAULT_NOW = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
# Largest magnitude a NUMERIC(9,6) coordinate can hold.
COORDINATE_LIMIT = 999.999999
# Every request asks for GMT times over a 16-day horizon.
REQUEST_TIMEZONE = "GMT"
FORECAST_DAYS = 16

_REQUIRED = ("location_name", "latitude", "longitude") + HOURLY_VARIABLES


def _checked(staged: DataFrame) -> DataFrame:
    missing = F.lit(False)
    for c in _REQUIRED:
        missing = missing | F.col(c).isNull()
    lat6, lon6 = F.round("latitude", 6), F.round("longitude", 6)
    out_of_range = (F.abs(lat6) > COORDINATE_LIMIT) | (F.abs(lon6) > COORDINATE_LIMIT)
    return staged.select(
        "*",
        lat6.alias("_lat6"),
        lon6.alias("_lon6"),
        F.when(missing, F.lit("missing_field")).when(out_of_range, F.lit("coordinate_out_of_range")).alias("_invalid"),
    )


def _name_consistency(checked: DataFrame) -> DataFrame:
    variant = F.struct("_lat6", "_lon6", *HOURLY_VARIABLES)
    return (
        checked.where(F.col("_invalid").isNull())
        .groupBy("location_name")
        .agg(
            (F.min(variant) == F.max(variant)).alias("_consistent"),
            F.min(variant).alias("_v"),
            F.min("meta_created_at").alias("_created"),
            F.max("meta_updated_at").alias("_updated"),
        )
    )


def config_load(staged: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The loadable config: one row per name whose valid rows all agree.

    Coordinates are rounded half away from zero to six decimals and stored as
    DECIMAL(9,6); missing audit times default to ``now``.
    """
    names = _name_consistency(_checked(staged)).where("_consistent")
    now_lit = F.lit(now).cast("timestamp")
    return names.select(
        "location_name",
        F.col("_v._lat6").cast("decimal(9,6)").alias("latitude"),
        F.col("_v._lon6").cast("decimal(9,6)").alias("longitude"),
        *[F.col(f"_v.{v}").alias(v) for v in HOURLY_VARIABLES],
        F.coalesce(F.col("_created"), now_lit).alias("meta_created_at"),
        F.coalesce(F.col("_updated"), now_lit).alias("meta_updated_at"),
    )


def config_rejects(staged: DataFrame) -> DataFrame:
    """Every staged row config_load does not keep, with the first failing reason."""
    checked = _checked(staged)
    names = _name_consistency(checked).select("location_name", "_consistent")
    j = checked.join(names, "location_name", "left")
    reason = F.coalesce(
        F.col("_invalid"), F.when(~F.coalesce(F.col("_consistent"), F.lit(True)), F.lit("conflicting_name"))
    )
    return j.select(*_REQUIRED, reason.alias("reason")).where(F.col("reason").isNotNull())


def enabled_variables(flags=HOURLY_VARIABLES):
    """Comma-joined names of the true flags in request order; '' when none is true."""
    return F.concat_ws(",", *[F.when(F.col(v), F.lit(v)) for v in flags])


def request_plan(config: DataFrame) -> DataFrame:
    """The forecast request of each loadable location."""
    return config.select(
        "location_name",
        "latitude",
        "longitude",
        enabled_variables().alias("hourly"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
        F.lit(FORECAST_DAYS).alias("forecast_days"),
    )
