"""Stream classification of fetched forecasts, with the ledger as state between runs.

Fetch rows may arrive in any order, also long after later runs. What becomes of a fetch depends only
on fetches with its digest or document name, on those that share one with them, and so on. So each
micro-batch classifies just the fetches linked to its own in this way, step by step, and leaves all
others as they are. Attempts are kept with their digests, without payloads; statuses are versioned
by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourvault.operators.fetches import digested_attempts
from hourvault.operators.ledger import classify_runs, new_ledger_rows
from hourvault.schemas import LEDGER_SCHEMA
from hourvault.session import configure, cut_lineage
from hourvault.sources.files import path_exists
from hourvault.sources.tables import distinct_fetches
from hourvault.streaming.common import append_versioned, newest_versions, run_available

STATUS_COLUMNS = ("fetch_id", "run_at", "location_name", "file_name", "file_digest", "status")


def linked_attempts(attempts: DataFrame, late: DataFrame) -> DataFrame:
    """The ``attempts`` linked to ``late`` ones by digest or name, directly or through others."""
    reached = newest = late
    while not newest.isEmpty():
        ties = [attempts.join(newest.select(key).distinct(), key, "left_semi") for key in ("file_digest", "file_name")]
        found = ties[0].unionByName(ties[1]).dropDuplicates(["fetch_id"])
        newest = cut_lineage(found.join(reached.select("fetch_id"), "fetch_id", "left_anti").select(late.columns))
        reached = reached.unionByName(newest)
    return reached


class RunClassifier:
    """foreachBatch handler keeping digested attempts and statuses under ``root``."""

    def __init__(self, initial_ledger: DataFrame, root: str):
        self.initial = initial_ledger.select(*[f.name for f in LEDGER_SCHEMA.fields])
        self.root = root.rstrip("/")

    @property
    def attempts_path(self) -> str:
        return f"{self.root}/attempts"

    @property
    def status_path(self) -> str:
        return f"{self.root}/status"

    def statuses(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.status_path)
        return newest_versions(log, ["fetch_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's attempts, then classify them and those linked to them."""
        spark = batch.sparkSession
        late = cut_lineage(digested_attempts(batch))
        if late.isEmpty():
            return
        late.write.mode("append").parquet(self.attempts_path)
        # A replayed batch, or a row delivered again, is there more than once.
        attempts = distinct_fetches(spark.read.schema(late.schema).parquet(self.attempts_path))
        usable = "http_status = 200 AND file_digest IS NOT NULL"
        linked = linked_attempts(attempts.where(usable), late.where(usable))
        todo = linked.unionByName(late.where(f"NOT coalesce({usable}, false)"))
        classified = cut_lineage(classify_runs(todo, self.initial))
        append_versioned(classified.select(*STATUS_COLUMNS, "requested_at"), self.status_path, batch_id)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """The ledger after the classified runs: initial rows plus every currently accepted document.

        Read from the newest status of each fetch, which stays right even when a late row
        means that another fetch is no longer accepted.
        """
        if not path_exists(spark, self.status_path):
            return self.initial
        return self.initial.unionByName(new_ledger_rows(self.statuses(spark)))


def stream_dedup(
    spark: SparkSession, fetch_stream: DataFrame, initial_ledger: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Run the classification stream until caught up; return the status of every fetch."""
    configure(spark)
    handler = RunClassifier(initial_ledger, root)
    run_available(fetch_stream.writeStream.foreachBatch(handler), checkpoint)
    return handler.statuses(spark).select(*STATUS_COLUMNS)
