"""Session settings the engine relies on, and the shared scratch area for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Forecast times are UTC wall-clock values; every parse and calendar part assumes it.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # A table's many small files take time for each file, not byte: no task may get most of them.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Documents go to Python in batches; each holds some 15 KB of text for every row.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}

# Hadoop's default for local disks writes a checksum file beside every file and, without its native library,
# starts processes to set the permissions of both. For small partitions that takes longer than their rows.
# Parquet has checksums of its own.
LOCAL_STORE = "fs.file.impl"
PLAIN_LOCAL_FILES = {
    LOCAL_STORE: "org.apache.hadoop.fs.RawLocalFileSystem",
    # A file system that was opened before with other settings would be used again.
    f"{LOCAL_STORE}.disable.cache": "true",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LEAST_LISTING_TASKS = 48


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to an existing session."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.sparkContext._jsc.hadoopConfiguration().get(LOCAL_STORE) is None:  # else the cluster has chosen
        for key, value in PLAIN_LOCAL_FILES.items():
            spark.conf.set(key, value)
    # Spark lists a table's folders with one task for each by default, up to 10,000 tasks.
    spark.conf.set(LISTING_TASKS, str(max(LEAST_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)))
    return spark


def build_session(
    master: str = "local[*]", app_name: str = "hourvault", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own session to the jobs."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` points at shared storage and is used as is.
    Only when it is unset in a local run a private folder is created and set; executors on
    other machines could not see such a folder, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if "/" in current else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="hourvault-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's staging and output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably so iterative plans do not grow and survive executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the files instead of recomputing ``df``, also after executors are lost, and
    joins are planned by the files' real size.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parallelism(spark: SparkSession) -> int:
    """Writer tasks for a partitioned write: at least one per core so that many small
    partition files are opened in parallel; the cluster's shuffle setting wins when larger."""
    cores = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(cores, shuffle)

