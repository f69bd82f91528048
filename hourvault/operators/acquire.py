"""Fetching forecasts: one request per planned location, spread over executor tasks.

Requests run inside ``mapInPandas`` so that the number of partitions bounds how many
locations are fetched at the same time. The transport is injected: a function
``(params, timeout_seconds) -> (http_status, body)`` that raises on a network error.
Each location gets one retry after a short pause when its first attempt fails; every
attempt becomes one row of a stored fetch log, which tells what is left to ask.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.operators.fetches import digested_attempts, named_attempts
from hourvault.schemas import FETCH_SCHEMA
from hourvault.session import cut_lineage
from hourvault.sources.files import path_exists

# Per-request timeout, retries after a failed attempt and the pause before a retry.
REQUEST_TIMEOUT_SECONDS = 60
RETRIES = 1
RETRY_DELAY_SECONDS = 1.0
# Locations fetched at the same time.
CONCURRENT_REQUESTS = 10

Transport = Callable[[dict, float], tuple]

# Sends requests (``request_plan`` rows with run_at and attempt) and returns fetch-log rows.
# Evaluating the result sends them, so it is written once and read from there.
Send = Callable[[DataFrame], DataFrame]

_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def http_transport(base_url: str) -> Transport:
    """A transport doing an HTTP GET of ``base_url`` with the request parameters as query string."""

    def get(params: dict, timeout: float) -> tuple:
        url = f"{base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def _request_params(row) -> dict:
    return {
        "latitude": str(row["latitude"]),
        "longitude": str(row["longitude"]),
        "hourly": row["hourly"],
        "timezone": row["timezone"],
        "forecast_days": int(row["forecast_days"]),
    }


def _send_partition(transport: Transport, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for _, row in batch.iterrows():
                requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(_request_params(row), timeout)
                    error = None if status == 200 else f"HTTPError: {status}"
                except Exception as err:  # a network failure fails this location only
                    status, body, error = None, None, f"{type(err).__name__}: {err}"
                out.append((row["run_at"], row["location_name"], row["attempt"], requested, status, error, body))
            yield pd.DataFrame(out, columns=[f.name for f in _ATTEMPT_SCHEMA.fields])

    return run


def sent_by(
    transport: Transport, concurrency: int = CONCURRENT_REQUESTS, timeout: float = REQUEST_TIMEOUT_SECONDS
) -> Send:
    """Sends each request once by ``transport``, from at most ``concurrency`` tasks at a time."""

    def send(requests: DataFrame) -> DataFrame:
        replies = requests.repartition(concurrency).mapInPandas(_send_partition(transport, timeout), _ATTEMPT_SCHEMA)
        fetch_id = F.xxhash64("run_at", "location_name", "attempt", "requested_at")
        return replies.select(fetch_id.alias("fetch_id"), *[f.name for f in _ATTEMPT_SCHEMA.fields])

    return send


def answered_from(fetches: DataFrame) -> Send:
    """Answers requests as an earlier fetch log did: by run, location and number of the request.

    Of several such rows the one requested first counts. Without any, no reply comes.
    """
    key, reply = ["run_at", "location_name", "attempt"], ["requested_at", "fetch_id", "http_status", "error", "payload"]

    def send(requests: DataFrame) -> DataFrame:
        first = fetches.groupBy(*key).agg(F.min(F.struct("requested_at", "fetch_id")).alias("first")).select(*key, "first.*")
        replies = fetches.join(first, [*key, "requested_at", "fetch_id"], "left_semi").dropDuplicates(["fetch_id"])
        answered = requests.select(*key).join(replies.select(*key, *reply), key, "left")
        silent = F.when(F.col("fetch_id").isNull(), F.lit("no reply"))
        return answered.select(
            F.coalesce("fetch_id", F.xxhash64(*key)).alias("fetch_id"),
            *key,
            "requested_at",
            "http_status",
            F.coalesce(silent, "error").alias("error"),
            "payload",
        )

    return send


def acquire_forecasts(requests: DataFrame, send: Send, log: str, retry_delay: float = RETRY_DELAY_SECONDS) -> DataFrame:
    """Ask for every forecast in ``requests`` until a good reply is in ``log``, twice at most.

    ``requests`` are rows of ``request_plan`` with their ``run_at``; ``log`` is a folder that keeps
    all replies in the fetch-log layout. Replies are stored after each round, so a call that stopped
    is completed by the next: locations with a good reply are not asked again, and those that failed
    have only their second request left. Returns the log's rows for these runs.
    """
    spark = requests.sparkSession
    if not path_exists(spark, log):
        spark.createDataFrame([], FETCH_SCHEMA).write.parquet(log)
    runs = requests.select("run_at").distinct()
    for attempt in range(1, 2 + RETRIES):
        # Read again each time, because the round before has added to it.
        logged = named_attempts(spark.read.schema(FETCH_SCHEMA).parquet(log).join(runs, "run_at", "left_semi"))
        tried = logged.groupBy("run_at", "location_name").agg(F.max("attempt").alias("_tried"), F.bool_or("succeeded").alias("_good"))
        due = requests.join(tried, ["run_at", "location_name"], "left").where(
            (F.coalesce("_tried", F.lit(0)) == attempt - 1) & ~F.coalesce("_good", F.lit(False))
        )
        due = cut_lineage(due.drop("_tried", "_good").withColumn("attempt", F.lit(attempt)))
        if not due.isEmpty():
            time.sleep(retry_delay if attempt > 1 else 0)
            send(due).select(*FETCH_SCHEMA.names).write.mode("append").parquet(log)
    return spark.read.schema(FETCH_SCHEMA).parquet(log).join(runs, "run_at", "left_semi")


def acquired_documents(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per request: how often it was sent, and the good reply's fetch id, document name and digest.

    Columns: run_at, location_name, requests, fetch_id, file_name, file_digest; the last three are
    NULL without a good reply.
    """
    attempts = digested_attempts(log)
    good = F.when((F.col("http_status") == 200) & F.col("file_digest").isNotNull(), F.struct("fetch_id", "file_name", "file_digest"))
    replies = attempts.groupBy("run_at", "location_name").agg(F.max("attempt").alias("requests"), F.min(good).alias("good"))
    return requests.select("run_at", "location_name").join(replies, ["run_at", "location_name"]).select(
        "run_at", "location_name", "requests", "good.fetch_id", "good.file_name", "good.file_digest"
    )
