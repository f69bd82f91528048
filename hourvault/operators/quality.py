"""Health of the curated table: missing values, capture regularity, repeats and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourvault.operators.vintages import usable_rows
from hourvault.schemas import CURATED_COLUMNS, PARTITION_COLUMNS

C = "capture_datetime_utc"


def null_temperature_rate(wf: DataFrame) -> DataFrame:
    """Share of rows without a temperature per location and UTC capture date, repeats included."""
    return (
        wf.where(F.col(C).isNotNull())
        .groupBy("location_name", F.to_date(C).alias("capture_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("temperature_2m_celsius").isNull()).alias("null_rows"),
        )
        .withColumn("null_share", F.col("null_rows") / F.col("rows"))
    )


def capture_cadence(wf: DataFrame) -> DataFrame:
    """Distinct captures per location, first and last, and the longest pause in whole minutes."""
    captures = usable_rows(wf).select("location_name", C).distinct()
    w = Window.partitionBy("location_name").orderBy(C)
    gaps = captures.withColumn(
        "gap", F.floor((F.unix_seconds(C) - F.unix_seconds(F.lag(C).over(w))) / 60)
    )
    return gaps.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.min(C).alias("first_capture"),
        F.max(C).alias("last_capture"),
        F.max("gap").cast("long").alias("max_gap_minutes"),
    )


def duplicate_groups(wf: DataFrame) -> DataFrame:
    """Groups of identical rows over all nine columns (NULLs equal) with their size."""
    return wf.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def curated_duplicates(wf: DataFrame) -> DataFrame:
    """Documents with rows loaded more than once: largest copy count and surplus rows."""
    return (
        duplicate_groups(wf)
        .where(F.col("copies") >= 2)
        .groupBy("raw_object_key")
        .agg(
            F.max("copies").alias("copies"),
            F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        )
    )


def partition_summary(wf: DataFrame) -> DataFrame:
    """Per curated partition: rows, documents, vintages and NULL temperatures."""
    return wf.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("raw_object_key").alias("documents"),
        F.count_distinct(C).alias("vintages"),
        F.count_if(F.col("temperature_2m_celsius").isNull()).alias("null_temperatures"),
    )


PREVIEW_ORDER = ("location_name", C, "valid_datetime_utc", "raw_object_key", "temperature_2m_celsius")


def curated_preview(wf: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order (NULLs first); a top-k, not a full sort."""
    return wf.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n).select(*CURATED_COLUMNS)
