"""Forecast skill: against observed temperatures, and how early a forecast settled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.operators.vintages import KEY, latest_series, vintage_values

SETTLED_WITHIN = 1.0


def observed_values(observations: DataFrame) -> DataFrame:
    """One temperature per (location, time): the latest report's, NULL if that withdrew it."""
    newest = F.max(F.struct("reported_at", "temperature_2m_celsius"))
    return observations.groupBy("location_name", "observed_at").agg(newest.alias("_newest")).select(
        "location_name",
        F.col("observed_at").alias("valid_datetime_utc"),
        F.col("_newest.temperature_2m_celsius").alias("observed"),
    )


def lead_day() -> Column:
    """Whole days from a row's capture to its valid time."""
    seconds = F.unix_timestamp("valid_datetime_utc") - F.unix_timestamp("capture_datetime_utc")
    return F.floor(seconds / 86400).cast("int").alias("lead_day")


def forecast_errors(wf: DataFrame, observations: DataFrame) -> DataFrame:
    """(location_name, lead_day, error) of every vintage with an observed value: forecast minus observed."""
    vintages = vintage_values(wf).where("valid_datetime_utc >= capture_datetime_utc AND temperature_2m_celsius IS NOT NULL")
    observed = observed_values(observations).where("observed IS NOT NULL")
    error = (F.col("temperature_2m_celsius") - F.col("observed")).alias("error")
    return vintages.select("*", lead_day()).join(observed, list(KEY)).select("location_name", "lead_day", error)


def vintage_skill(wf: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean absolute difference between every vintage and the observation, by location and lead day."""
    by_lead = forecast_errors(wf, observations).groupBy("location_name", "lead_day")
    return by_lead.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mean_abs_error"))


def corrected_forecast(wf: DataFrame, observations: DataFrame) -> DataFrame:
    """The latest forecast less the mean error of the location's earlier forecasts of the same lead day.

    Hours before their capture are left out. Where no earlier forecast can be compared with an
    observation, ``n_pairs`` is 0 and the forecast stays as it is.
    """
    by_lead = forecast_errors(wf, observations).groupBy("location_name", "lead_day")
    bias = by_lead.agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("error").alias("bias"))
    latest = latest_series(wf).where("valid_datetime_utc >= capture_datetime_utc").select("*", lead_day())
    return latest.join(bias, ["location_name", "lead_day"], "left").select(
        *KEY,
        "capture_datetime_utc",
        "lead_day",
        "temperature_2m_celsius",
        F.coalesce("n_pairs", F.lit(0).cast("long")).alias("n_pairs"),
        (F.col("temperature_2m_celsius") - F.coalesce("bias", F.lit(0.0))).alias("corrected_celsius"),
    )


def _millionths(column: str) -> Column:
    return F.round(F.col(column) * 1_000_000).cast("long")


def frost_risk(wf: DataFrame, observations: DataFrame) -> DataFrame:
    """How likely frost is at each hour of the latest forecast, by its location's earlier errors of the same lead day.

    ``frost_probability`` is the share of earlier errors that, taken off the forecast, leave less than
    0 °C; NULL without any. Temperatures are compared in millionths of a degree. Hours before their
    capture and hours without a temperature are left out.

    Frost needs an error above the forecast, so errors and forecasts of a lead day are sorted together
    and errors are summed up from the greatest down. Equal errors are counted before they are
    shuffled, which leaves few rows for each lead day however many forecasts were checked.
    """
    lead = ["location_name", "lead_day"]
    errors = forecast_errors(wf, observations).select(*lead, _millionths("error").alias("_at"))
    counted = errors.groupBy(*lead, "_at").agg(F.count(F.lit(1)).alias("_pairs"))
    latest = latest_series(wf).where("valid_datetime_utc >= capture_datetime_utc AND temperature_2m_celsius IS NOT NULL")
    hours = latest.select("*", lead_day(), _millionths("temperature_2m_celsius").alias("_at"))
    greater = Window.partitionBy(*lead).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    n_pairs = F.coalesce(F.sum("_pairs").over(Window.partitionBy(*lead)), F.lit(0))
    frost = F.coalesce(F.sum("_pairs").over(greater), F.lit(0))
    judged = hours.unionByName(counted, allowMissingColumns=True).withColumns({"n_pairs": n_pairs, "_frost": frost})
    return judged.where("valid_datetime_utc IS NOT NULL").select(
        *KEY,
        "capture_datetime_utc",
        "lead_day",
        "temperature_2m_celsius",
        "n_pairs",
        F.when(F.col("n_pairs") > 0, F.col("_frost") / F.col("n_pairs")).alias("frost_probability"),
    )


def forecast_convergence(wf: DataFrame, within: float = SETTLED_WITHIN) -> DataFrame:
    """From which capture on every vintage stayed within ``within`` °C of the final forecast.

    Both result columns are NULL where the final forecast has no temperature.
    """
    hour = Window.partitionBy(*KEY)
    capture, value = F.col("capture_datetime_utc"), F.col("temperature_2m_celsius")
    final = F.max(F.struct(capture, value)).over(hour)["temperature_2m_celsius"]
    rows = vintage_values(wf).withColumn("_off", F.round(F.abs(value - final), 6) > within)
    last_off = F.max(F.when(F.col("_off"), capture)).over(hour)
    # A NULL difference marks vintages without a value, or a final forecast without one.
    settled = F.when(F.col("_off").isNotNull() & (F.col("_last_off").isNull() | (capture > F.col("_last_off"))), capture)
    found = rows.withColumn("_last_off", last_off).groupBy(*KEY).agg(F.min(settled).alias("settled_capture"))
    seconds = F.unix_timestamp("valid_datetime_utc") - F.unix_timestamp("settled_capture")
    return found.withColumn("lead_hours", seconds / 3600)
