"""Streaming latest forecast: a merge-on-read table of the newest vintage per hour.

Each micro-batch reduces its rows to vintage values (location, valid, capture), appends
them to a vintage log partitioned by location, and recomputes the latest row only for the keys it touched from
that log. The recomputed rows are appended to the output log under the batch id;
readers take the newest version per key. An older capture arriving late can never win
because the latest row is always recomputed from all vintages of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.operators.vintages import KEY, latest_forecast, usable_rows
from hourvault.session import configure, cut_lineage
from hourvault.streaming.common import append_versioned, newest_versions, run_available

VINTAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("valid_datetime_utc", T.TimestampType()),
        T.StructField("capture_datetime_utc", T.TimestampType()),
        T.StructField("temperature_2m_celsius", T.DoubleType()),
        T.StructField("_batch", T.LongType()),
        T.StructField("location_name", T.StringType()),
    ]
)

LATEST_COLUMNS = ("location_name", "valid_datetime_utc", "capture_datetime_utc", "temperature_2m_celsius", "vintages")


class LatestMerger:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def vintage_path(self) -> str:
        return f"{self.root}/vintages"

    @property
    def output_path(self) -> str:
        return f"{self.root}/latest"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        values = cut_lineage(
            usable_rows(batch)
            .groupBy(*KEY, "capture_datetime_utc")
            .agg(F.max("temperature_2m_celsius").alias("temperature_2m_celsius"))
        )
        if values.isEmpty():
            return
        (
            values.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .partitionBy("location_name")
            .parquet(self.vintage_path)
        )
        touched = values.select(*KEY).distinct()
        log = spark.read.schema(VINTAGE_LOG_SCHEMA).parquet(self.vintage_path).drop("_batch")
        history = log.join(touched, KEY, "left_semi")
        append_versioned(latest_forecast(history).select(*LATEST_COLUMNS), self.output_path, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        return newest_versions(spark.read.parquet(self.output_path), list(KEY)).select(*LATEST_COLUMNS)


def streaming_latest_forecast(spark: SparkSession, curated_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run the stream of curated rows until caught up; return the upserted latest table."""
    configure(spark)
    merger = LatestMerger(root)
    run_available(curated_stream.writeStream.foreachBatch(merger), checkpoint)
    return merger.table(spark)
