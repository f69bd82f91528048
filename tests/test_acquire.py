"""Fetching with an injected transport: retries, failures and the end-to-end hourly run."""

import datetime as dt
import tempfile

import pytest

from hourvault import jobs
from hourvault.__main__ import main
from hourvault.functions.documents import canonical_document, digest_text
from hourvault.operators import acquire
from hourvault.plans import ingest
from hourvault.schemas import CONFIG_SCHEMA
from hourvault.sources import lake as lk

# Replies below are made up for the test.
BODY = '{"generationtime_ms":0.3,"hourly":{"time":["2026-03-02T00:00","2026-03-02T01:00"],"temperature_2m":[1.5,%s]}}'


def transport(params, timeout):
    lat = float(params["latitude"])
    if lat > 60:
        raise TimeoutError("request exceeded 60 s")
    if lat > 50:
        return 503, "<html>503</html>"
    return 200, BODY % ("2.0" if lat < 45 else "null")


def test_hourly_run_fetches_retries_and_loads(spark):
    created = dt.datetime(2026, 1, 1)
    flags = (True, True, False, False, False, True)
    config = spark.createDataFrame(
        [
            ("Toronto", 43.7064, -79.3986, *flags, created, created),
            ("Vancouver", 49.2497, -123.1207, *flags, created, created),
            ("Calgary", 51.0501, -114.0853, *flags, created, created),
            ("Nuuk", 64.18, -51.72, *flags, created, created),
        ],
        CONFIG_SCHEMA,
    )
    lake = tempfile.mkdtemp(prefix="run-")
    run_at = dt.datetime(2026, 3, 2, 0, 0)
    result = ingest.hourly_run(spark, config, run_at, lake, transport)
    statuses = {r["location_name"]: r["status"] for r in result.collect()}
    assert statuses["Toronto"] == "new" and statuses["Vancouver"] == "new"
    log = spark.read.parquet(f"{lake}/fetch_log")
    attempts = {r["location_name"]: r["n"] for r in log.groupBy("location_name").count().withColumnRenamed("count", "n").collect()}
    assert attempts == {"Toronto": 1, "Vancouver": 1, "Calgary": 2, "Nuuk": 2}
    assert {r["status"] for r in result.where("location_name in ('Calgary', 'Nuuk')").collect()} == {"failed"}
    assert lk.curated_table(spark, lake).count() == 4
    again = ingest.ingest_run(spark, log, spark.createDataFrame([], "file_name string, file_digest string, meta_created_at timestamp, meta_updated_at timestamp"), lake, run_at)
    assert again.where("status = 'new'").count() == 0


def test_hourly_runs_from_the_command_line_share_a_lake(spark, tmp_path, monkeypatch):
    created = dt.datetime(2026, 1, 1)
    config = spark.createDataFrame([("Toronto", 43.7, -79.4, True, True, False, False, False, True, created, created)], CONFIG_SCHEMA)
    config.write.parquet(f"{tmp_path}/location_config.parquet")
    monkeypatch.setattr(acquire, "http_transport", lambda url: transport)
    for hour in ("2026-03-02T00:00", "2026-03-02T01:00"):
        main(["hourly_run", str(tmp_path), "--lake", f"{tmp_path}/lake", "--url", "unused", "--run-at", hour])
    assert spark.read.parquet(f"{tmp_path}/lake/fetch_log").count() == 2
    assert lk.read_ledger(spark, f"{tmp_path}/lake").count() == 1
    assert lk.curated_table(spark, f"{tmp_path}/lake").count() == 2


def test_only_locations_without_a_good_reply_are_asked_again(spark):
    plan = spark.createDataFrame([("Ely", 1.0), ("Bly", 2.0), ("Nuuk", 3.0)], "location_name string, latitude double")
    requests = plan.selectExpr("*", "timestamp'2026-03-02 00:00:00' AS run_at")
    log, asked = f"{tempfile.mkdtemp(prefix='log-')}/fetch_log", []

    def send(due):
        """Ely answers at once, Bly to its second request; the job dies before that."""
        asked.append(sorted((row.location_name, row.attempt) for row in due.collect()))
        if len(asked) == 2:
            raise KeyboardInterrupt
        good = "location_name = 'Ely' OR (location_name = 'Bly' AND attempt = 2)"
        return due.selectExpr(
            "xxhash64(location_name, attempt) fetch_id", "run_at", "location_name", "attempt", "run_at requested_at",
            f"if({good}, 200, 503) http_status", "string(NULL) error", "'{}' payload",
        )

    with pytest.raises(KeyboardInterrupt):
        acquire.acquire_forecasts(requests, send, log, retry_delay=0)
    for _ in range(2):
        assert acquire.acquire_forecasts(requests, send, log, retry_delay=0).count() == 5
    second = [("Bly", 2), ("Nuuk", 2)]
    assert asked == [[("Bly", 1), ("Ely", 1), ("Nuuk", 1)], second, second]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_acquired_forecasts_match_plain_version(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    planned = [row.location_name for row in jobs.request_plan(spark, folder).collect()]
    fetches, expected = spark.read.parquet(f"{folder}/forecast_fetches.parquet").collect(), {}
    for run_at in {row.run_at for row in fetches}:
        for name in planned:
            for n in (1, 2):
                replies = [row for row in fetches if (row.run_at, row.location_name, row.attempt) == (run_at, name, n)]
                reply = min(replies, key=lambda row: (row.requested_at, row.fetch_id), default=None)
                document = canonical_document(reply.payload) if reply and reply.http_status == 200 else None
                expected[run_at, name] = (n, None, None, None)
                if document:
                    file_name = f"openmeteo-16day-hourly-forecast_{name}_{reply.requested_at:%Y%m%d%H%M}.json"
                    expected[run_at, name] = (n, reply.fetch_id, file_name, digest_text(document))
                    break
    found = jobs.acquire_forecasts(spark, folder).collect()
    assert {(row.run_at, row.location_name): tuple(row)[2:] for row in found} == expected and len(found) == len(expected)
