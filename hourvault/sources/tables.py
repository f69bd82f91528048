"""Readers for the engine's tables stored as Parquet under one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.schemas import CURATED_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet data set ``{root}/{name}.parquet``; columns are pruned by the caller's select."""
    return spark.read.parquet(table_path(root, name))


def raw_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_objects").select("object_key", "body", "archived_at")


def forecast_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_fetches")


def ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingestion_log").select(
        "file_name", "file_digest", "meta_created_at", "meta_updated_at"
    )


def location_config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "location_config")


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def location_config_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The config table read from a relational database over JDBC (same columns as the Parquet set)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The curated table as stored with the data set, in table column order."""
    return read_table(spark, root, "weather_forecast").select(*CURATED_COLUMNS)


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id; rows sharing a fetch_id are exact copies, so any one is kept."""
    return fetches.dropDuplicates(["fetch_id"])


def with_location_default(df: DataFrame) -> DataFrame:
    """Partition discovery reads an empty location directory back as NULL; the table keeps ''."""
    return df.withColumn("location_name", F.coalesce(F.col("location_name"), F.lit("")))
