"""Ledger rules: the distributed classification equals a sequential replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourvault.operators import ledger
from hourvault.operators.fetches import digested_attempts
from hourvault.schemas import FETCH_SCHEMA, LEDGER_SCHEMA
from hourvault.sources import tables
from tests import brute_force


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd", "sf0.1"])
def test_classification_equals_sequential_replay(spark, data_root, data_set):
    d = os.path.join(data_root, data_set)
    fetches = tables.forecast_fetches(spark, d)
    log = tables.ingestion_log(spark, d)
    got = {r["fetch_id"]: (r["status"], r["file_digest"]) for r in ledger.classify_runs(digested_attempts(fetches), log).collect()}
    expected = brute_force.classify(_rows(fetches), _rows(log))
    expected = {k: (s, dg if s != "failed" else None) for k, (s, dg) in expected.items()}
    assert got == expected


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_uniqueness_equals_sequential_replay(spark, data_root, data_set):
    d = os.path.join(data_root, data_set)
    fetches = tables.forecast_fetches(spark, d)
    log = tables.ingestion_log(spark, d)
    got = {r["fetch_id"]: r["accepted"] for r in ledger.ledger_uniqueness(fetches, log).collect()}
    assert got == brute_force.uniqueness(_rows(fetches), _rows(log))


# Payloads below are made up for the test.
DOC_A = '{"hourly":{"time":["2026-03-02T00:00"],"temperature_2m":[1.0]},"generationtime_ms":0.1}'
DOC_A_AGAIN = '{"generationtime_ms":0.7, "hourly": {"temperature_2m": [1.0], "time": ["2026-03-02T00:00"]}}'
DOC_B = '{"hourly":{"time":["2026-03-02T00:00"],"temperature_2m":[2.0]}}'


def _fetch(fid, run, loc, req, status=200, payload=DOC_A):
    return (fid, run, loc, 1, req, status, None, payload)


def test_edge_cases(spark):
    run1 = dt.datetime(2026, 3, 2, 0, 0)
    run2 = dt.datetime(2026, 3, 2, 1, 0)

    def t(h, m, s=0):
        return dt.datetime(2026, 3, 2, h, m, s)

    from hourvault.functions.documents import canonical_document, digest_text

    da = digest_text(canonical_document(DOC_A))
    db = digest_text(canonical_document(DOC_B))
    fetch_rows = [
        _fetch(1, run1, "Alpha", t(0, 5, 10)),                       # new
        _fetch(2, run1, "Beta", t(0, 5, 20)),                        # same payload, other location: conflict
        _fetch(3, run1, "Gamma", t(0, 6), payload="{truncated"),    # failed
        _fetch(4, run1, "Delta", t(0, 6), status=503, payload=DOC_B),  # failed
        _fetch(5, run2, "Alpha", t(1, 5), payload=DOC_A_AGAIN),      # repeat of 1 from an earlier run: duplicate
        _fetch(6, run2, "Epsilon", t(1, 5), payload=DOC_B),          # digest logged exactly 24 h before: duplicate
        _fetch(7, run2, "Zeta", t(1, 6), payload='{"z":1}'),         # digest logged 24 h + 1 s before: conflict
        _fetch(8, run2, "Eta", t(1, 7), payload='{"e":1}'),          # name already logged: conflict
    ]
    fetches = spark.createDataFrame(fetch_rows, FETCH_SCHEMA)
    dz = digest_text(canonical_document('{"z":1}'))
    log = spark.createDataFrame(
        [
            ("logged-b.json", db, t(1, 5) - dt.timedelta(hours=24), t(1, 5)),
            ("logged-z.json", dz, t(1, 6) - dt.timedelta(hours=24, seconds=1), t(1, 6)),
            ("openmeteo-16day-hourly-forecast_Eta_202603020107.json", "other", t(0, 0), t(0, 0)),
        ],
        LEDGER_SCHEMA,
    )
    got = {r["fetch_id"]: r["status"] for r in ledger.classify_runs(digested_attempts(fetches), log).collect()}
    assert got == {1: "new", 2: "conflict", 3: "failed", 4: "failed", 5: "duplicate", 6: "duplicate", 7: "conflict", 8: "conflict"}
    assert da != db


def test_recent_scan_bounds(spark):
    now = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame(
        [
            ("a", "1", now - dt.timedelta(hours=24), now),
            ("b", "2", now - dt.timedelta(hours=24, seconds=1), now),
            ("c", "3", now + dt.timedelta(hours=5), now),
        ],
        LEDGER_SCHEMA,
    )
    names = sorted(r["file_name"] for r in ledger.ledger_scan_recent(log, now).collect())
    assert names == ["a", "c"]


def test_route_outcomes_counts_every_run(spark, sf001):
    from hourvault import jobs

    routes = jobs.route_outcomes(spark, sf001)
    runs = tables.forecast_fetches(spark, sf001).select("run_at").distinct().count()
    assert routes.count() == runs
    assert routes.where((F.col("n_new") > 0) != F.col("load_runs")).count() == 0
