"""Ready-to-run jobs over a folder of data sets, one per question the engine answers.

Every job takes ``(spark, data_dir)``, reads the Parquet data sets it needs from
``data_dir`` (``{data_dir}/{name}.parquet``) and returns a DataFrame. Jobs that write
(loads, archives, ledgers, streams) use a fresh folder under the session's shared
checkpoint root and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.functions.naming import key_capture_time
from hourvault.operators import acquire, archive, clusters, config, curate, fetches, grid, ledger, quality, series, skill, sketches, vintages
from hourvault.plans import ingest, load, maintenance, schedule
from hourvault.schemas import CURATED_SCHEMA, FETCH_SCHEMA, OBSERVATION_SCHEMA, RAW_OBJECT_SCHEMA, UNIT_LABELLED_NAMES
from hourvault.session import configure, work_dir
from hourvault.sources import lake as lk
from hourvault.sources import tables
from hourvault.streaming import arrivals, dedup, incremental, latest, verification
from hourvault.streaming.common import file_stream


def _wf(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return tables.weather_forecast(spark, d)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return tables.raw_objects(spark, d)


def _fetches(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return tables.forecast_fetches(spark, d)


def _ledger(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return tables.ingestion_log(spark, d)


def _config(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return tables.location_config(spark, d)


# ------------------------------------------------------------------ config


def config_load(spark: SparkSession, d: str) -> DataFrame:
    """Validate staged config rows, write the loadable ones as the config table, quarantine the rest."""
    staged = _config(spark, d)
    root = work_dir(spark, "config")
    config.config_load(staged).write.mode("append").parquet(f"{root}/location_config")
    config.config_rejects(staged).write.mode("append").parquet(f"{root}/location_config_rejects")
    return spark.read.parquet(f"{root}/location_config")


def config_rejects(spark: SparkSession, d: str) -> DataFrame:
    return config.config_rejects(_config(spark, d))


def request_plan(spark: SparkSession, d: str) -> DataFrame:
    return config.request_plan(config.config_load(_config(spark, d)))


# ------------------------------------------------------------------ fetches and ledger


def capture_file_name(spark: SparkSession, d: str) -> DataFrame:
    return fetches.capture_file_names(_fetches(spark, d))


def fetch_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return fetches.fetch_outcomes(_fetches(spark, d))


def run_completeness(spark: SparkSession, d: str) -> DataFrame:
    planned = config.config_load(_config(spark, d)).select("location_name")
    return fetches.run_completeness(_fetches(spark, d), planned)


def acquire_forecasts(spark: SparkSession, d: str) -> DataFrame:
    """Ask for every planned forecast of every hourly run, the data set's fetch log standing in for the service."""
    fetches, plan = _fetches(spark, d), request_plan(spark, d)
    # One moment for each hourly run.
    runs = [F.lit(row.run_at).cast("timestamp") for row in fetches.select(F.col("run_at").cast("string")).distinct().collect()]
    requests = plan.withColumn("run_at", F.explode(F.array(*runs).cast("array<timestamp>")))
    log = f"{work_dir(spark, 'acquire')}/fetch_log"
    return acquire.acquired_documents(requests, acquire.acquire_forecasts(requests, acquire.answered_from(fetches), log))


def fetch_failure_report(spark: SparkSession, d: str) -> DataFrame:
    return fetches.fetch_failure_report(_fetches(spark, d))


def fetch_latency(spark: SparkSession, d: str) -> DataFrame:
    return fetches.fetch_latency(_fetches(spark, d))


def strip_volatile(spark: SparkSession, d: str) -> DataFrame:
    return fetches.strip_volatile(_fetches(spark, d))


def content_digest(spark: SparkSession, d: str) -> DataFrame:
    return fetches.content_digests(_fetches(spark, d))


def parse_file_name(spark: SparkSession, d: str) -> DataFrame:
    return ledger.parsed_ledger_names(_ledger(spark, d))


def raw_object_path(spark: SparkSession, d: str) -> DataFrame:
    return ledger.raw_object_paths(_ledger(spark, d))


def ledger_scan_recent(spark: SparkSession, d: str) -> DataFrame:
    return ledger.ledger_scan_recent(_ledger(spark, d))


def newness_filter(spark: SparkSession, d: str) -> DataFrame:
    return ledger.newness_filter(_fetches(spark, d), _ledger(spark, d))


def ledger_uniqueness(spark: SparkSession, d: str) -> DataFrame:
    return ledger.ledger_uniqueness(_fetches(spark, d), _ledger(spark, d))


def _classified(spark: SparkSession, d: str) -> DataFrame:
    return ingest.classify_all_runs(_fetches(spark, d), _ledger(spark, d))


def route_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return ledger.route_outcomes(_classified(spark, d))


def status_by_location(spark: SparkSession, d: str) -> DataFrame:
    return ledger.status_by_location(_classified(spark, d))


def batch_manifest(spark: SparkSession, d: str) -> DataFrame:
    return ledger.batch_manifest(_classified(spark, d))


def ledger_after_runs(spark: SparkSession, d: str) -> DataFrame:
    return ingest.ledger_after_runs(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "ledger"))


def raw_archive(spark: SparkSession, d: str) -> DataFrame:
    return ingest.raw_archive(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "archive"))


def ingest_run(spark: SparkSession, d: str) -> DataFrame:
    return ingest.ingest_run(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "ingest"))


def hourly_lake_runs(spark: SparkSession, d: str) -> DataFrame:
    """Ingest hour after hour into one lake and report what each call added and what SQL then sees."""
    return ingest.report_hourly_runs(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "hourly-runs"))


def concurrent_lake_jobs(spark: SparkSession, d: str) -> DataFrame:
    """Ingest hour after hour by two calls at once while maintenance rewrites the table."""
    return schedule.run_beside_maintenance(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "concurrent-jobs"))


def ledger_repair(spark: SparkSession, d: str) -> DataFrame:
    """Log the archived documents that the ledger lacks, and say what became of each."""
    lake, raw = work_dir(spark, "ledger-repair"), _raw(spark, d)
    ingest.seed_ledger(spark, lake, _ledger(spark, d))
    return ingest.repair_ledger(spark, raw, lake)


def replay_ingest_backfill(spark: SparkSession, d: str) -> DataFrame:
    return ingest.replay_ingest_backfill(spark, _fetches(spark, d), _ledger(spark, d), work_dir(spark, "backfill"))


def stream_dedup(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    root = work_dir(spark, "stream-dedup")
    source = file_stream(spark, tables.table_path(d, "forecast_fetches"), FETCH_SCHEMA)
    return dedup.stream_dedup(spark, source, _ledger(spark, d), root, f"{root}/_checkpoint")


def shared_payload_locations(spark: SparkSession, d: str) -> DataFrame:
    return grid.shared_payload_locations(_fetches(spark, d))


def grid_cell_groups(spark: SparkSession, d: str) -> DataFrame:
    return grid.grid_cell_groups(_fetches(spark, d))


def approx_distinct_digests(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_digests(_fetches(spark, d))


# ------------------------------------------------------------------ raw archive


def object_key_parts(spark: SparkSession, d: str) -> DataFrame:
    return archive.object_key_parts(_raw(spark, d))


def raw_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Quarantine the documents that give no curated rows apart from the table, and read them back."""
    root = work_dir(spark, "rejects")
    lk.write_rejects(curate.reject_reasons(_raw(spark, d)), root)
    return spark.read.parquet(lk.rejects_root(root))


def document_coverage(spark: SparkSession, d: str) -> DataFrame:
    return archive.document_coverage(_raw(spark, d))


def bad_time_strings(spark: SparkSession, d: str) -> DataFrame:
    return archive.bad_time_strings(_raw(spark, d))


def archive_lag(spark: SparkSession, d: str) -> DataFrame:
    return archive.archive_lag(_raw(spark, d))


def latest_document_per_location(spark: SparkSession, d: str) -> DataFrame:
    return archive.latest_document_per_location(_raw(spark, d))


def daily_precipitation_totals(spark: SparkSession, d: str) -> DataFrame:
    return archive.daily_precipitation_totals(_raw(spark, d))


def daily_wind_summary(spark: SparkSession, d: str) -> DataFrame:
    return archive.daily_wind_summary(_raw(spark, d))


def archive_ledger_reconcile(spark: SparkSession, d: str) -> DataFrame:
    return archive.archive_ledger_reconcile(_raw(spark, d), _ledger(spark, d))


def curation_backlog(spark: SparkSession, d: str) -> DataFrame:
    return archive.curation_backlog(_raw(spark, d), _wf(spark, d))


def normalize_names(spark: SparkSession, d: str) -> DataFrame:
    """Multi-variable rows exported under unit-labelled names, renamed back to curated names."""
    rows = curate.flatten_all_variables(_raw(spark, d))
    labelled = rows.withColumnsRenamed({new: old for old, new in UNIT_LABELLED_NAMES.items()})
    return curate.normalize_names(labelled)


# ------------------------------------------------------------------ loads and the curated table


def load_forecasts(spark: SparkSession, d: str) -> DataFrame:
    lake = work_dir(spark, "load")
    load.load_forecasts(spark, _raw(spark, d), lake)
    return lk.curated_table(spark, lake)


def register_curated_table(spark: SparkSession, d: str) -> DataFrame:
    """Load every raw object, then count rows per partition through the registered table by name."""
    lake = work_dir(spark, "register")
    load.load_forecasts(spark, _raw(spark, d), lake)
    return spark.sql(
        f"SELECT location_name, valid_year, valid_month, valid_day, count(*) AS rows "
        f"FROM {lk.table_name(lake)} GROUP BY location_name, valid_year, valid_month, valid_day"
    )


def load_all_variables(spark: SparkSession, d: str) -> DataFrame:
    lake = work_dir(spark, "all-variables")
    load.load_all_variables(spark, _raw(spark, d), lake)
    return load.read_all_variables(spark, lake)


def _curated_copy(spark: SparkSession, d: str, label: str) -> str:
    """A lake whose registered curated table holds the data set's weather_forecast rows."""
    lake = work_dir(spark, label)
    load.append_rows(spark, _wf(spark, d), lake)
    return lake


def curate_missing(spark: SparkSession, d: str) -> DataFrame:
    lake = _curated_copy(spark, d, "curate-missing")
    return load.curate_missing(spark, _raw(spark, d), lake)


# The documents that load_listed_objects lists: those captured in this month (UTC).
LISTED_FROM, LISTED_UNTIL = "2026-02-01", "2026-03-01"


def load_listed_objects(spark: SparkSession, d: str) -> DataFrame:
    """Load exactly the listed raw objects; any unknown key stops the job before it writes."""
    lake, raw = work_dir(spark, "listed"), _raw(spark, d)
    captured = key_capture_time(F.col("object_key"))
    keys = raw.where((captured >= F.lit(LISTED_FROM).cast("timestamp")) & (captured < F.lit(LISTED_UNTIL).cast("timestamp")))
    load.load_listed_objects(spark, raw, keys, lake)
    return lk.curated_table(spark, lake)


def refresh_replaced_documents(spark: SparkSession, d: str) -> DataFrame:
    """Replace the curated rows of documents whose archived body has changed since their load."""
    return maintenance.refresh_replaced_documents(spark, _raw(spark, d), _curated_copy(spark, d, "refresh"))


def widen_curated_table(spark: SparkSession, d: str) -> DataFrame:
    """Give the curated table all hourly variables, filled from the archive."""
    return maintenance.widen_curated_table(spark, _raw(spark, d), _curated_copy(spark, d, "widen"))


def curated_dedup(spark: SparkSession, d: str) -> DataFrame:
    return maintenance.curated_dedup(spark, _curated_copy(spark, d, "dedup"))


def compact_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Load the curated rows in two parts, which leaves several files in a partition, and compact them."""
    lake = work_dir(spark, "compact")
    rows = _wf(spark, d)
    early = F.coalesce(F.col("capture_datetime_utc") < F.lit("2026-02-01").cast("timestamp"), F.lit(True))
    load.append_rows(spark, rows.where(early), lake)
    load.append_rows(spark, rows.where(~early), lake)
    return maintenance.compact_partitions(spark, lake)


# Ad hoc SQL run by curated_sql when no text is given: a per-location monthly summary.
DEFAULT_CURATED_SQL = """
SELECT location_name, valid_year, valid_month,
       count(*) AS rows,
       count(DISTINCT capture_datetime_utc) AS vintages,
       avg(temperature_2m_celsius) AS mean_temp
FROM weather_forecast
WHERE valid_year IS NOT NULL
GROUP BY location_name, valid_year, valid_month
"""


def curated_sql(spark: SparkSession, d: str, sql_text: str = DEFAULT_CURATED_SQL) -> DataFrame:
    """Run SQL text that names ``weather_forecast`` on a lake with the data set's curated rows."""
    return lk.lake_sql(spark, _curated_copy(spark, d, "curated-sql"), sql_text)


def incremental_load(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    lake = work_dir(spark, "incremental")
    source = file_stream(spark, tables.table_path(d, "raw_objects"), RAW_OBJECT_SCHEMA)
    return incremental.incremental_load(spark, source, lake, f"{lake}/_checkpoint")


def streaming_latest_forecast(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    root = work_dir(spark, "stream-latest")
    source = file_stream(spark, tables.table_path(d, "weather_forecast"), CURATED_SCHEMA)
    return latest.streaming_latest_forecast(spark, source, root, f"{root}/_checkpoint")


def streaming_arrival_counts(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    root = work_dir(spark, "stream-arrivals")
    source = file_stream(spark, tables.table_path(d, "raw_objects"), RAW_OBJECT_SCHEMA)
    return arrivals.streaming_arrival_counts(spark, source, root, f"{root}/_checkpoint")


def streaming_verification(spark: SparkSession, d: str) -> DataFrame:
    """Station reports read as a stream and paired with every forecast of their hour."""
    forecasts, root = _wf(spark, d), work_dir(spark, "stream-verification")
    source = file_stream(spark, tables.table_path(d, "observations"), OBSERVATION_SCHEMA)
    return verification.streaming_verification(spark, source, forecasts, root, f"{root}/_checkpoint")


# ------------------------------------------------------------------ curated analytics


def latest_forecast(spark: SparkSession, d: str) -> DataFrame:
    return vintages.latest_forecast(_wf(spark, d))


def first_forecast(spark: SparkSession, d: str) -> DataFrame:
    return vintages.first_forecast(_wf(spark, d))


def forecast_as_of(spark: SparkSession, d: str) -> DataFrame:
    return vintages.forecast_as_of(_wf(spark, d))


def forecast_revisions(spark: SparkSession, d: str) -> DataFrame:
    return vintages.forecast_revisions(_wf(spark, d))


def revision_by_lead_day(spark: SparkSession, d: str) -> DataFrame:
    return vintages.revision_by_lead_day(_wf(spark, d))


def forecast_bias_model(spark: SparkSession, d: str) -> DataFrame:
    return vintages.forecast_bias_model(_wf(spark, d))


def vintage_skill(spark: SparkSession, d: str) -> DataFrame:
    return skill.vintage_skill(_wf(spark, d), tables.observations(spark, d))


def corrected_forecast(spark: SparkSession, d: str) -> DataFrame:
    return skill.corrected_forecast(_wf(spark, d), tables.observations(spark, d))


def frost_risk(spark: SparkSession, d: str) -> DataFrame:
    return skill.frost_risk(_wf(spark, d), tables.observations(spark, d))


def forecast_convergence(spark: SparkSession, d: str) -> DataFrame:
    return skill.forecast_convergence(_wf(spark, d))


def forecast_spread(spark: SparkSession, d: str) -> DataFrame:
    return vintages.forecast_spread(_wf(spark, d))


def vintage_counts(spark: SparkSession, d: str) -> DataFrame:
    return vintages.vintage_counts(_wf(spark, d))


def daily_min_max(spark: SparkSession, d: str) -> DataFrame:
    return series.daily_min_max(_wf(spark, d))


def degree_days(spark: SparkSession, d: str) -> DataFrame:
    return series.degree_days(_wf(spark, d))


def coldest_hours(spark: SparkSession, d: str) -> DataFrame:
    return series.coldest_hours(_wf(spark, d))


def rolling_24h_mean(spark: SparkSession, d: str) -> DataFrame:
    return series.rolling_24h_mean(_wf(spark, d))


def freezing_crossings(spark: SparkSession, d: str) -> DataFrame:
    return series.freezing_crossings(_wf(spark, d))


def cold_spells(spark: SparkSession, d: str) -> DataFrame:
    return series.cold_spells(_wf(spark, d))


def hourly_profile(spark: SparkSession, d: str) -> DataFrame:
    return series.hourly_profile(_wf(spark, d))


def latest_series_gaps(spark: SparkSession, d: str) -> DataFrame:
    return series.latest_series_gaps(_wf(spark, d))


def forecast_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return series.forecast_anomalies(_wf(spark, d))


def null_temperature_rate(spark: SparkSession, d: str) -> DataFrame:
    return quality.null_temperature_rate(_wf(spark, d))


def capture_cadence(spark: SparkSession, d: str) -> DataFrame:
    return quality.capture_cadence(_wf(spark, d))


def curated_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return quality.curated_duplicates(_wf(spark, d))


def partition_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.partition_summary(_wf(spark, d))


def curated_preview(spark: SparkSession, d: str) -> DataFrame:
    return quality.curated_preview(_wf(spark, d))


def approx_temperature_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_temperature_quantiles(_wf(spark, d))


def location_clusters(spark: SparkSession, d: str) -> DataFrame:
    return clusters.location_clusters(_wf(spark, d))


