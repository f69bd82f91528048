"""Shared pieces of the streaming jobs: file sources and log-structured upsert tables.

Streaming outputs are written as append-only logs keyed by micro-batch id. A replayed
micro-batch writes rows identical to its first attempt, and readers take the newest
version of each key, so a sink never needs to delete files and restarts are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _source_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a data set stored as a single file is given as a
    glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file source: every file that appears under ``path`` is read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_source_path(spark, path))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restartable batch-style run)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(stream_writer, checkpoint: str, every: str = "1 hour"):
    """Start the stream with a processing-time trigger and return the running query.

    Uses the same checkpoint as the catch-up runs, so the two modes can alternate.
    """
    return stream_writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def append_versioned(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def newest_versions(log: DataFrame, key: list[str]) -> DataFrame:
    """The newest row of each key in a versioned log (rows of one batch are identical per key)."""
    w = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
    return log.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_batch")
