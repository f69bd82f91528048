"""Hourly arrival counts of archived documents as a stateful streaming aggregation.

Counts are kept per (hour window of archived_at, location) in the stream's state store,
so late objects still land in their window; update mode emits only changed counts, which
are appended to a versioned log. The per-window totals are read from the newest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.naming import key_location
from hourvault.session import configure
from hourvault.streaming.common import append_versioned, newest_versions, run_available


def arrival_counts_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming counts per (window_start, location_name)."""
    return (
        raw_stream.select(F.col("archived_at"), key_location(F.col("object_key")).alias("location_name"))
        .groupBy(F.window("archived_at", "1 hour").alias("w"), "location_name")
        .agg(F.count(F.lit(1)).alias("objects"))
        .select(F.col("w.start").alias("window_start"), "location_name", "objects")
    )


def streaming_arrival_counts(spark: SparkSession, raw_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run until caught up; return objects and distinct locations per arrival hour."""
    configure(spark)
    path = f"{root.rstrip('/')}/arrival_counts"
    writer = (
        arrival_counts_stream(raw_stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: append_versioned(df, path, batch_id))
    )
    run_available(writer, checkpoint)
    counts = newest_versions(spark.read.parquet(path), ["window_start", "location_name"])
    return counts.groupBy("window_start").agg(
        F.sum("objects").cast("long").alias("objects"),
        F.count(F.lit(1)).cast("long").alias("locations"),
    )
