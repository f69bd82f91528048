"""Ingestion jobs: classify fetched forecasts against the ledger, archive, log and load.

Every sink is idempotent, so a job that stops part way is simply run again:
the archive replaces objects by key, ledger rows are added only for names not yet
logged, and the load skips documents already in the curated table. Each job stages
the classified batch once (a checkpoint in the shared folder) and drives every sink
from that copy, because the classification itself depends on the ledger being written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.documents import content_digest
from hourvault.operators.acquire import acquire_forecasts, sent_by
from hourvault.operators.config import config_load, request_plan
from hourvault.operators.curate import flatten_temperature
from hourvault.operators.fetches import digested_attempts, documents_of
from hourvault.operators.ledger import classify_runs, ledger_after, ledger_repair, new_ledger_rows, with_object_keys
from hourvault.plans.load import curate_missing, loaded_rows_of
from hourvault.schemas import LEDGER_SCHEMA
from hourvault.session import configure, cut_lineage
from hourvault.sources import lake as lk
from hourvault.sources.files import path_exists
from hourvault.sources.writers import writing

STATUS_DIR = "fetch_status"

RUN_COLUMNS = ("fetch_id", "location_name", "file_name", "file_digest", "status", "object_key")


def seed_ledger(spark: SparkSession, lake: str, initial: DataFrame) -> None:
    """Start the lake's ledger from an existing ledger the first time the lake is used."""
    if not path_exists(spark, lk.ledger_root(lake)):
        lk.append_ledger(initial, lake)


def accepted_documents(fetches: DataFrame, new: DataFrame) -> DataFrame:
    """Stored form and object key of each accepted fetch, read back from the fetch log.

    Only accepted attempts have their payload re-read and rewritten; classification
    itself never carries documents.
    """
    docs = documents_of(fetches, new)
    return cut_lineage(docs.join(new.select("fetch_id", "object_key"), "fetch_id"))


def _store(spark: SparkSession, fetches: DataFrame, new: DataFrame, lake: str) -> None:
    """Sinks for accepted documents: raw archive, curated load, and the ledger last.

    A document counts as known once it is in the ledger. So a run that stops before that
    accepts the same documents again, and the first two sinks take them without repeats.
    """
    docs = accepted_documents(fetches, new)
    lk.write_raw_objects(docs.select("location_name", "capture_datetime_utc", "document"), lake)
    curate_missing(spark, docs.select("object_key", F.col("document").alias("body")), lake)
    logged = lk.read_ledger(spark, lake).select("file_name")
    lk.append_ledger(new_ledger_rows(new).join(logged, "file_name", "left_anti"), lake)


def ingest_run(
    spark: SparkSession,
    fetches: DataFrame,
    initial_ledger: DataFrame,
    lake: str,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """One hourly run: classify its attempts against the ledger as it stands, then store the new ones.

    ``run_at`` defaults to the earliest run; pass a UTC-aware datetime (a naive one is
    read in the Python process's local zone). Nothing is written when nothing is new;
    a failed location only marks its own rows. Of two calls at the same time one waits for the other.
    """
    configure(spark)
    if run_at is None:
        run_at = fetches.agg(F.min("run_at")).first()[0]
    rows = fetches.where(F.col("run_at") == F.lit(run_at).cast("timestamp"))
    with writing(spark, lake):
        seed_ledger(spark, lake, initial_ledger)
        lk.register_curated_table(spark, lake)
        classified = cut_lineage(with_object_keys(classify_runs(digested_attempts(rows), lk.read_ledger(spark, lake))))
        new = classified.where(F.col("status") == "new")
        if not new.isEmpty():
            _store(spark, rows, new, lake)
    return classified.select(*RUN_COLUMNS)


def scheduled_hours(fetches: DataFrame) -> list[dt.datetime]:
    """The hours for which a run was scheduled, in order."""
    hours = fetches.select(F.unix_micros("run_at").alias("micros")).distinct().orderBy("micros").collect()
    return [dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=hour.micros) for hour in hours]


def report_hourly_runs(spark: SparkSession, fetches: DataFrame, initial_ledger: DataFrame, lake: str) -> DataFrame:
    """Run every scheduled hour's ingestion on a lasting lake, in order, and report what each call added.

    Calls share nothing but the lake. ``table_rows`` is what a query of ``weather_forecast`` sees
    after the call. Columns: run_at, documents_added, rows_added, ledger_rows, table_rows.
    """
    configure(spark)
    rows = []
    for run_at in scheduled_hours(fetches):
        new = ingest_run(spark, fetches, initial_ledger, lake, run_at).where("status = 'new'")
        # Counted from the documents, because a stopped call may have stored part of their rows before.
        docs = documents_of(fetches, new).join(new.select("fetch_id", "object_key"), "fetch_id")
        documents = new.count()
        added = flatten_temperature(docs.select("object_key", F.col("document").alias("body"))).count() if documents else 0
        seen = lk.lake_sql(spark, lake, "SELECT count(*) FROM weather_forecast").first()[0]
        rows.append((run_at, documents, added, lk.read_ledger(spark, lake).count(), seen))
    return spark.createDataFrame(
        rows, "run_at timestamp, documents_added long, rows_added long, ledger_rows long, table_rows long"
    )


def repair_ledger(spark: SparkSession, raw: DataFrame, lake: str) -> DataFrame:
    """Log archived documents that a stopped run left out of the lake's ledger, as of their archiving.

    Returns the outcome for each of them (see :func:`hourvault.operators.ledger.ledger_repair`). A
    second run adds nothing.
    """
    configure(spark)
    with writing(spark, lake):
        lk.register_curated_table(spark, lake)
        outcomes = cut_lineage(ledger_repair(raw, lk.read_ledger(spark, lake)))
        logged = [F.col("archived_at").alias(column) for column in ("meta_created_at", "meta_updated_at")]
        lk.append_ledger(outcomes.where("outcome = 'added'").select("file_name", "file_digest", *logged), lake)
    return outcomes.drop("archived_at")


def classify_all_runs(fetches: DataFrame, initial_ledger: DataFrame) -> DataFrame:
    """Every attempt of every run classified in run order, the ledger growing after each run."""
    return cut_lineage(with_object_keys(classify_runs(digested_attempts(fetches), initial_ledger)))


def raw_archive(spark: SparkSession, fetches: DataFrame, initial_ledger: DataFrame, lake: str) -> DataFrame:
    """Archive every accepted document and report (object_key, digest of the stored body)."""
    configure(spark)
    new = classify_all_runs(fetches, initial_ledger).where(F.col("status") == "new")
    docs = accepted_documents(fetches, new)
    lk.write_raw_objects(docs.select("location_name", "capture_datetime_utc", "document"), lake)
    stored = lk.read_raw_zone(spark, lake)
    return stored.select("object_key", content_digest(F.col("body")).alias("file_digest"))


def ledger_after_runs(spark: SparkSession, fetches: DataFrame, initial_ledger: DataFrame, lake: str) -> DataFrame:
    """Write the ledger as it stands after replaying every run, and read it back."""
    configure(spark)
    final = ledger_after(initial_ledger, classify_all_runs(fetches, initial_ledger))
    path = f"{lake.rstrip('/')}/ledger_after_runs"
    final.write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _status_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{STATUS_DIR}"


def replay_ingest_backfill(
    spark: SparkSession, fetches: DataFrame, initial_ledger: DataFrame, lake: str
) -> DataFrame:
    """Re-ingest the whole fetch log: status, archive, ledger and curated rows.

    All runs not yet recorded are classified in one pass, against the initial ledger plus the
    documents that recorded runs accepted. Their statuses are recorded only after every sink
    has succeeded, so a backfill started again continues after the last recorded run, and what
    a stopped one has stored is not stored twice. Returns the curated rows of every accepted
    document.
    """
    configure(spark)
    with writing(spark, lake):
        return _replay(spark, fetches, initial_ledger, lake)


def _replay(spark: SparkSession, fetches: DataFrame, initial_ledger: DataFrame, lake: str) -> DataFrame:
    seed_ledger(spark, lake, initial_ledger)
    lk.register_curated_table(spark, lake)
    status_path = _status_root(lake)
    prior, pending = initial_ledger.select(*[f.name for f in LEDGER_SCHEMA.fields]), fetches
    if path_exists(spark, status_path):
        done = spark.read.parquet(status_path)
        prior = prior.unionByName(new_ledger_rows(done))
        pending = fetches.join(done.select("run_at").distinct(), "run_at", "left_anti")
    classified = cut_lineage(with_object_keys(classify_runs(digested_attempts(pending), prior)))
    new = classified.where(F.col("status") == "new")
    if not new.isEmpty():
        _store(spark, pending, new, lake)
    classified.select(
        "fetch_id", "run_at", "location_name", "file_name", "file_digest", "status", "requested_at", "object_key"
    ).write.mode("append").parquet(status_path)
    accepted = spark.read.parquet(status_path).where(F.col("status") == "new")
    return loaded_rows_of(spark, accepted, lake)


def hourly_run(
    spark: SparkSession,
    staged_config: DataFrame,
    run_at: dt.datetime,
    lake: str,
    transport,
    initial_ledger: DataFrame | None = None,
) -> DataFrame:
    """A complete hourly run: validate config, plan and fetch requests, then ingest the replies.

    Replies are kept in the lake's fetch log, and every later step reads that copy. Called again for
    the same hour, only locations without a good reply are asked again. ``run_at`` is the scheduled
    hour as a UTC-aware datetime.
    """
    configure(spark)
    plan = request_plan(config_load(staged_config, run_at))
    requests = plan.withColumn("run_at", F.lit(run_at).cast("timestamp"))
    if initial_ledger is None:
        initial_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    with writing(spark, lake):
        fetched = acquire_forecasts(requests, sent_by(transport), f"{lake.rstrip('/')}/fetch_log")
        return ingest_run(spark, fetched, initial_ledger, lake, run_at)
