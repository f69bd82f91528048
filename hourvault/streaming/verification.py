"""Forecasts against observed temperatures, kept up to date as station reports stream in.

Each micro-batch appends the pairs of its newest reports, with the time of the report, to a log. A
withdrawn value is logged as pairs without an observed temperature. Readers take the pairs of the newest
report for each location and time. So a correction replaces earlier pairs, a report that arrives
late changes nothing, and a micro-batch may be written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.operators.vintages import KEY, vintage_values
from hourvault.session import configure, cut_lineage
from hourvault.sources.files import path_exists
from hourvault.streaming.common import run_available

PAIR_SCHEMA = (
    "location_name string, valid_datetime_utc timestamp, capture_datetime_utc timestamp, forecast_celsius double, "
    "observed_celsius double, reported_at timestamp"
)


class PairLog:
    """Writes the pairs of each batch of reports; ``forecasts`` are curated rows, taken as they stand."""

    def __init__(self, forecasts: DataFrame, root: str):
        self.forecasts = forecasts
        self.path = f"{root.rstrip('/')}/pairs"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = F.max(F.struct("reported_at", F.col("temperature_2m_celsius").alias("observed_celsius"))).alias("_newest")
        reports = cut_lineage(
            batch.groupBy("location_name", F.col("observed_at").alias("valid_datetime_utc")).agg(newest).select(*KEY, "_newest.*")
        )
        first, last = reports.agg(F.min("valid_datetime_utc").cast("string"), F.max("valid_datetime_utc").cast("string")).first()
        if first is None:
            return
        # Files of other days are skipped by their statistics.
        valid = F.col("valid_datetime_utc")
        near = self.forecasts.where(valid.between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
        vintages = vintage_values(near).where("valid_datetime_utc >= capture_datetime_utc AND temperature_2m_celsius IS NOT NULL")
        pairs = reports.join(vintages.withColumnRenamed("temperature_2m_celsius", "forecast_celsius"), list(KEY))
        pairs.select(
            *KEY, "capture_datetime_utc", "forecast_celsius", "observed_celsius", "reported_at"
        ).write.mode("append").parquet(self.path)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each forecast and the value observed at its valid time."""
        exists = path_exists(spark, self.path)
        log = spark.read.schema(PAIR_SCHEMA).parquet(self.path) if exists else spark.createDataFrame([], PAIR_SCHEMA)
        newest = F.max(F.struct("reported_at", "observed_celsius", "forecast_celsius")).alias("_newest")
        pairs = log.groupBy(*KEY, "capture_datetime_utc").agg(newest).select(*KEY, "capture_datetime_utc", "_newest.*")
        return pairs.where("observed_celsius IS NOT NULL").select(
            *KEY,
            "capture_datetime_utc",
            "forecast_celsius",
            "observed_celsius",
            (F.col("forecast_celsius") - F.col("observed_celsius")).alias("error_celsius"),
            "reported_at",
        )


def streaming_verification(spark: SparkSession, reports: DataFrame, forecasts: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the stream of station reports until caught up; return the table of verified forecasts.

    A report has location_name, observed_at, reported_at and temperature_2m_celsius, which is NULL if it
    withdraws the value.
    """
    configure(spark)
    log = PairLog(forecasts, root)
    run_available(reports.writeStream.foreachBatch(log), checkpoint)
    return log.table(spark)
