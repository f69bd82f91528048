"""Fetch attempts of the hourly runs: naming, success, failures and document digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.functions.documents import content_digest, is_json_object, parse_hourly, stripped_document
from hourvault.functions.naming import capture_file_name, capture_minute
from hourvault.session import cut_lineage
from hourvault.sources.tables import distinct_fetches

# Error text reported for a 200 reply whose body is not a JSON object.
INVALID_BODY_ERROR = "invalid JSON body"


def named_attempts(fetches: DataFrame) -> DataFrame:
    """Distinct attempts with their document name, capture minute and a success flag.

    An attempt succeeds when the status is 200 and the body parses as a JSON object.
    The body is checked where it is read and then dropped, so de-duplicating copies of
    an attempt shuffles only narrow rows.
    """
    body_ok = is_json_object(parse_hourly(F.col("payload"), ()))
    narrow = fetches.select(
        "fetch_id", "run_at", "location_name", "attempt", "requested_at", "http_status", "error",
        capture_file_name(F.col("location_name"), F.col("requested_at")).alias("file_name"),
        capture_minute(F.col("requested_at")).alias("capture_datetime_utc"),
        F.coalesce((F.col("http_status") == 200) & body_ok, F.lit(False)).alias("succeeded"),
    )
    return distinct_fetches(narrow)


def capture_file_names(fetches: DataFrame) -> DataFrame:
    """Document name and capture minute of every attempt."""
    return named_attempts(fetches).select("fetch_id", "file_name", "capture_datetime_utc")


def digested_attempts(fetches: DataFrame) -> DataFrame:
    """Distinct named attempts with the content digest of their payload (NULL if not an object).

    The digest is computed where the payload is read; only the narrow row is shuffled to
    drop repeated copies of an attempt.
    """
    narrow = fetches.select(
        "fetch_id", "run_at", "location_name", "attempt", "requested_at", "http_status",
        capture_file_name(F.col("location_name"), F.col("requested_at")).alias("file_name"),
        capture_minute(F.col("requested_at")).alias("capture_datetime_utc"),
        content_digest(F.col("payload")).alias("file_digest"),
    )
    return distinct_fetches(narrow)


def documents_of(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """(fetch_id, location_name, capture_datetime_utc, document) of the chosen fetch ids only."""
    picked = fetches.join(chosen.select("fetch_id").distinct(), "fetch_id", "left_semi")
    return distinct_fetches(picked.select("fetch_id", "location_name", "requested_at", "payload")).select(
        "fetch_id",
        "location_name",
        capture_minute(F.col("requested_at")).alias("capture_datetime_utc"),
        stripped_document(F.col("payload")).alias("document"),
    )


def strip_volatile(fetches: DataFrame) -> DataFrame:
    """Each JSON-object payload without its top-level generation time."""
    docs = fetches.select("fetch_id", stripped_document(F.col("payload")).alias("document"))
    return distinct_fetches(docs.where(F.col("document").isNotNull()))


def content_digests(fetches: DataFrame) -> DataFrame:
    """Content digest of each JSON-object payload."""
    return digested_attempts(fetches).where(F.col("file_digest").isNotNull()).select("fetch_id", "file_digest")


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Per run and location: attempts, whether any succeeded, successes and the last error."""
    a = named_attempts(fetches)
    failed_error = F.when(
        ~F.col("succeeded"), F.coalesce(F.col("error"), F.lit(INVALID_BODY_ERROR))
    )
    return (
        a.groupBy("run_at", "location_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.bool_or("succeeded").alias("succeeded"),
            F.count_if("succeeded").cast("int").alias("successes"),
            F.max_by(failed_error, F.when(~F.col("succeeded"), F.struct("requested_at", "fetch_id"))).alias("last_error"),
        )
    )


def failure_kind(http_status, succeeded):
    return (
        F.when(http_status.isNull(), F.lit("timeout"))
        .when(http_status != 200, F.lit("http_error"))
        .when(~succeeded, F.lit("bad_body"))
    )


def fetch_failure_report(fetches: DataFrame) -> DataFrame:
    """Per location and failure kind: failed attempts and runs lost to that kind."""
    a = cut_lineage(
        named_attempts(fetches).withColumn("kind", failure_kind(F.col("http_status"), F.col("succeeded")))
    )
    attempts = a.where(F.col("kind").isNotNull()).groupBy("location_name", "kind").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    runs = a.groupBy("run_at", "location_name").agg(
        F.bool_or("succeeded").alias("any_ok"),
        F.max_by("kind", F.struct("requested_at", "fetch_id")).alias("kind"),
    )
    lost = runs.where(~F.col("any_ok") & F.col("kind").isNotNull()).groupBy("location_name", "kind").agg(
        F.count(F.lit(1)).alias("lost_runs")
    )
    return attempts.join(lost, ["location_name", "kind"], "left").select(
        "location_name", "kind", "attempts", F.coalesce(F.col("lost_runs"), F.lit(0)).cast("long").alias("lost_runs")
    )


def fetch_latency(fetches: DataFrame) -> DataFrame:
    """Per location: runs, runs that succeeded, runs that needed a retry, and seconds from the
    scheduled run to the first successful request (mean and max over succeeded runs)."""
    runs = named_attempts(fetches).groupBy("run_at", "location_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("succeeded"), F.col("requested_at"))).alias("first_success"),
    )
    wait = (F.unix_micros("first_success") - F.unix_micros("run_at")) / 1e6
    return runs.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("first_success").alias("succeeded_runs"),
        F.count_if(F.col("attempts") > 1).alias("retried_runs"),
        F.avg(wait).alias("mean_seconds_to_success"),
        F.max(wait).alias("max_seconds_to_success"),
    )


def run_completeness(fetches: DataFrame, planned: DataFrame) -> DataFrame:
    """Per hour with a run due: how many planned locations succeeded, failed or were never tried.

    ``planned`` holds each location of the config once. Hours without any attempt count too.
    """
    n_planned = F.lit(planned.count())
    tried = (
        named_attempts(fetches)
        .groupBy(F.date_trunc("hour", "run_at").alias("run_at"), "location_name")
        .agg(F.bool_or("succeeded").alias("succeeded"))
        .join(planned.select("location_name", F.lit(True).alias("_planned")), "location_name", "left")
    )
    known = F.col("_planned").isNotNull()
    counts = tried.groupBy("run_at").agg(
        F.count_if(known & F.col("succeeded")).alias("n_succeeded"),
        F.count_if(known & ~F.col("succeeded")).alias("n_failed"),
        F.count_if(~known & F.col("succeeded")).alias("n_unplanned"),
    )
    span = fetches.agg(F.date_trunc("hour", F.min("run_at")).alias("first"), F.date_trunc("hour", F.max("run_at")).alias("last"))
    hours = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("run_at"))
    return hours.join(counts, "run_at", "left").na.fill(0).select(
        "run_at",
        n_planned.alias("n_planned"),
        "n_succeeded",
        "n_failed",
        (n_planned - F.col("n_succeeded") - F.col("n_failed")).alias("n_silent"),
        "n_unplanned",
    )
