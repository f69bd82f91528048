"""Loads, ingestion runs and maintenance are idempotent and keep the table consistent."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hourvault.compare import differences
from hourvault.plans import ingest
from hourvault.sources import lake as lk
from hourvault.sources import tables


def test_ingest_run_rerun_adds_nothing(spark, sf001):
    fetches = tables.forecast_fetches(spark, sf001)
    log = tables.ingestion_log(spark, sf001)
    lake = tempfile.mkdtemp(prefix="lake-")
    first = ingest.ingest_run(spark, fetches, log, lake)
    statuses = {r["status"] for r in first.collect()}
    new = first.where("status = 'new'").count()
    assert statuses <= {"new", "duplicate", "conflict", "failed"}
    ledger_rows = lk.read_ledger(spark, lake).count()
    assert ledger_rows == log.count() + new
    again = ingest.ingest_run(spark, fetches, log, lake)
    assert again.where("status = 'new'").count() == 0
    assert lk.read_ledger(spark, lake).count() == ledger_rows
    stored = lk.read_raw_zone(spark, lake)
    assert stored.count() == new
    keys = {r["object_key"] for r in first.where("status = 'new'").collect()}
    assert {r["object_key"] for r in stored.collect()} == keys


def test_backfill_rerun_returns_same_rows(spark, sf001):
    fetches = tables.forecast_fetches(spark, sf001)
    log = tables.ingestion_log(spark, sf001)
    lake = tempfile.mkdtemp(prefix="lake-")
    first = ingest.replay_ingest_backfill(spark, fetches, log, lake).toPandas()
    ledger_rows = lk.read_ledger(spark, lake).count()
    second = ingest.replay_ingest_backfill(spark, fetches, log, lake).toPandas()
    assert len(first) > 0 and differences(second, first) == []
    assert lk.read_ledger(spark, lake).count() == ledger_rows


def test_backfill_resumes_after_a_stop(spark, data_root):
    # sf0.1 spans two days of hourly runs, so the stop falls between them.
    fetches = tables.forecast_fetches(spark, f"{data_root}/sf0.1")
    log = tables.ingestion_log(spark, f"{data_root}/sf0.1")
    first_day = fetches.agg(F.min(F.to_date("run_at"))).first()[0]
    assert fetches.select(F.to_date("run_at")).distinct().count() == 2
    whole = tempfile.mkdtemp(prefix="lake-")
    expected = ingest.replay_ingest_backfill(spark, fetches, log, whole).toPandas()
    stopped = tempfile.mkdtemp(prefix="lake-")
    # The first call sees only the first day's runs, as if the job stopped after it.
    ingest.replay_ingest_backfill(spark, fetches.where(F.to_date("run_at") == F.lit(first_day)), log, stopped)
    resumed = ingest.replay_ingest_backfill(spark, fetches, log, stopped).toPandas()
    assert differences(resumed, expected) == []
    assert lk.read_ledger(spark, stopped).count() == lk.read_ledger(spark, whole).count()


@pytest.mark.parametrize("stop_in", ["curate_missing", "append_ledger"])
def test_stopped_ingest_run_is_completed_by_the_next(spark, sf001, monkeypatch, stop_in):
    fetches = tables.forecast_fetches(spark, sf001)
    log = tables.ingestion_log(spark, sf001)
    whole, stopped = tempfile.mkdtemp(prefix="lake-"), tempfile.mkdtemp(prefix="lake-")
    ingest.ingest_run(spark, fetches, log, whole)
    ingest.seed_ledger(spark, stopped, log)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest if stop_in == "curate_missing" else lk, stop_in, stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.ingest_run(spark, fetches, log, stopped)
    ingest.ingest_run(spark, fetches, log, stopped)
    for read in (lk.curated_table, lk.read_raw_zone):
        columns = [c for c in read(spark, whole).columns if c != "archived_at"]
        assert differences(read(spark, stopped).select(columns).toPandas(), read(spark, whole).select(columns).toPandas()) == []
    assert lk.read_ledger(spark, stopped).count() == lk.read_ledger(spark, whole).count()
