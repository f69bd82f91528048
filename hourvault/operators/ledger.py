"""The ingestion ledger: recent digests, newness, uniqueness and run-by-run classification.

A document is accepted ("new") at most once per digest and once per file name, in a
fixed order of attempts. Acceptance is computed for a whole batch of runs at once as a
first-come independent set: in each round, a candidate that comes first both among the
pending rows with its digest and among those with its file name is accepted, and every
pending row sharing a digest or name with it is rejected. A round takes the first row of
each digest and of each name, which Spark combines before the shuffle, so no step gathers
all copies of a document, a run, a location or the ledger into one task; the number of
rounds is the longest chain of rejections, which is short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.functions.documents import content_digest
from hourvault.functions.naming import base_name, parse_file_name, raw_object_key
from hourvault.operators.fetches import digested_attempts
from hourvault.session import cut_lineage

DEFAULT_NOW = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
LOOKBACK = "INTERVAL 24 HOURS"

# Order in which successful attempts claim names and digests: run, then capture minute,
# document name and request time; fetch_id only breaks exact ties.
RUN_ORDER = ("run_at", "capture_datetime_utc", "file_name", "requested_at", "fetch_id")
FETCH_ORDER = ("capture_datetime_utc", "file_name", "requested_at", "fetch_id")

STATUSES = ("new", "duplicate", "conflict", "failed")


def ledger_scan_recent(ledger: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ledger rows logged at or after ``now`` minus 24 hours (no upper bound)."""
    bound = F.lit(now).cast("timestamp") - F.expr(LOOKBACK)
    return ledger.where(F.col("meta_created_at") >= bound).select("file_name", "file_digest", "meta_created_at")


def parsed_ledger_names(ledger: DataFrame) -> DataFrame:
    """Location and capture time recovered from each ledger file name."""
    p = parse_file_name(F.col("file_name"))
    return ledger.select("file_name", p["location_name"].alias("location_name"),
                         p["capture_datetime_utc"].alias("capture_datetime_utc"))


def raw_object_paths(ledger: DataFrame) -> DataFrame:
    """Raw-zone object key of every ledger file name that parses."""
    p = parsed_ledger_names(ledger).where(F.col("location_name").isNotNull())
    return p.select("file_name", raw_object_key(F.col("location_name"), F.col("capture_datetime_utc"), F.col("file_name")).alias("object_key"))


def _latest_logged(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("file_digest").agg(F.max("meta_created_at").alias("_seen_at"))


def newness_filter(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whether the ledger logged each document's digest within 24 hours before its request."""
    a = digested_attempts(fetches).where(F.col("file_digest").isNotNull())
    j = a.join(_latest_logged(ledger), "file_digest", "left")
    dup = F.coalesce(F.col("_seen_at") >= F.col("requested_at") - F.expr(LOOKBACK), F.lit(False))
    return j.select("fetch_id", "file_digest", dup.alias("is_duplicate"))


def first_come_accept(candidates: DataFrame, order) -> DataFrame:
    """Accept candidates in ``order`` so that no digest and no file name is accepted twice."""
    row = F.struct(*order, *(c for c in candidates.columns if c not in order))
    accepted: DataFrame | None = None
    pending = cut_lineage(candidates)
    while not pending.isEmpty():
        first_of_digest, first_of_name = (
            pending.groupBy(key).agg(F.min(row).alias("row")).select("row.*") for key in ("file_digest", "file_name")
        )
        winners = cut_lineage(first_of_digest.intersect(first_of_name))
        accepted = winners if accepted is None else accepted.unionByName(winners)
        pending = cut_lineage(_not_in_ledger(pending, winners))
    return candidates.limit(0) if accepted is None else accepted


def _not_in_ledger(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    return rows.join(ledger.select("file_digest"), "file_digest", "left_anti").join(
        ledger.select("file_name"), "file_name", "left_anti"
    )


def ledger_uniqueness(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accept each JSON-object attempt unless its name or digest was logged or accepted before."""
    a = digested_attempts(fetches).where(F.col("file_digest").isNotNull()).select(
        "fetch_id", "file_name", "file_digest", *[c for c in FETCH_ORDER if c not in ("fetch_id", "file_name")]
    )
    accepted = first_come_accept(_not_in_ledger(a, ledger), FETCH_ORDER).select(
        "fetch_id", F.lit(True).alias("accepted")
    )
    return a.join(accepted, "fetch_id", "left").select(
        "fetch_id", "file_name", "file_digest", F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted")
    )


def ledger_repair(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """What becomes of each archived object whose name the ledger lacks.

    ``added``: it enters the ledger; ``conflict``: its digest is logged already, or its name or
    digest belongs to an object that was archived earlier and is added; ``unreadable``: its body is
    not a JSON object. Columns: object_key, file_name, file_digest, outcome, archived_at.
    """
    named = raw.select("object_key", base_name(F.col("object_key")).alias("file_name"), "archived_at", "body")
    unlogged = named.join(ledger.select("file_name"), "file_name", "left_anti")
    rows = cut_lineage(
        unlogged.select("object_key", "file_name", content_digest(F.col("body")).alias("file_digest"), "archived_at")
    )
    candidates = _not_in_ledger(rows.where("file_digest IS NOT NULL"), ledger).select(rows.columns)
    added = first_come_accept(candidates, ("archived_at", "object_key")).select("object_key", F.lit("added").alias("_added"))
    outcome = F.when(F.col("file_digest").isNull(), "unreadable").otherwise(F.coalesce("_added", F.lit("conflict")))
    return rows.join(added, "object_key", "left").select(
        "object_key", "file_name", "file_digest", outcome.alias("outcome"), "archived_at"
    )


def classify_runs(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of every attempt of a batch of runs, replayed run by run against the ledger.

    ``attempts`` comes from :func:`digested_attempts`. ``ledger`` holds everything logged
    before the first run of the batch. Within a run, a new document joins the ledger only
    after the run, so it blocks later rows of the same run as a conflict but makes repeats
    in later runs duplicates (logged at its request time).
    """
    ok = F.col("http_status").eqNullSafe(200) & F.col("file_digest").isNotNull()
    rows = cut_lineage(attempts.withColumn("_ok", ok))
    cands = _not_in_ledger(
        rows.where("_ok").select("fetch_id", "file_name", "file_digest", "run_at", "capture_datetime_utc", "requested_at"),
        ledger,
    )
    accepted = first_come_accept(cands, RUN_ORDER)
    seen = _latest_logged(ledger).select(
        "file_digest", "_seen_at", F.lit(None).cast("timestamp").alias("_seen_run"), F.lit(None).cast("long").alias("_seen_fetch")
    ).unionByName(
        accepted.select(
            "file_digest",
            F.col("requested_at").alias("_seen_at"),
            F.col("run_at").alias("_seen_run"),
            F.col("fetch_id").alias("_seen_fetch"),
        )
    )
    j = rows.join(seen, "file_digest", "left")
    recent = (F.col("_seen_at") >= F.col("requested_at") - F.expr(LOOKBACK)) & (
        F.col("_seen_run").isNull() | (F.col("_seen_run") < F.col("run_at"))
    )
    status = (
        F.when(~F.col("_ok"), F.lit("failed"))
        .when(F.col("_seen_fetch") == F.col("fetch_id"), F.lit("new"))
        .when(F.coalesce(recent, F.lit(False)), F.lit("duplicate"))
        .otherwise(F.lit("conflict"))
    )
    return j.select(
        "fetch_id", "run_at", "location_name", "file_name",
        F.when(F.col("_ok"), F.col("file_digest")).alias("file_digest"),
        status.alias("status"),
        "requested_at", "capture_datetime_utc",
    )


def classified_output(classified: DataFrame) -> DataFrame:
    return classified.select("fetch_id", "run_at", "location_name", "file_name", "file_digest", "status")


def with_object_keys(classified: DataFrame) -> DataFrame:
    """Adds the raw-zone key of each new document (NULL otherwise)."""
    key = raw_object_key(F.col("location_name"), F.col("capture_datetime_utc"), F.col("file_name"))
    return classified.withColumn("object_key", F.when(F.col("status") == "new", key))


def route_outcomes(classified: DataFrame) -> DataFrame:
    """Per run: documents per status and whether the load step runs."""
    counts = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    return classified.groupBy("run_at").agg(*counts).withColumn("load_runs", F.col("n_new") > 0)


def status_by_location(classified: DataFrame) -> DataFrame:
    """Per location: documents per status and the share of successful fetches that repeated."""
    counts = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    g = classified.groupBy("location_name").agg(*counts)
    ok = F.col("n_new") + F.col("n_duplicate") + F.col("n_conflict")
    return g.withColumn(
        "repeat_share", F.when(ok > 0, (F.col("n_duplicate") + F.col("n_conflict")) / ok)
    )


def batch_manifest(classified: DataFrame) -> DataFrame:
    """Per run with new documents: their object keys sorted by code point and joined by ','."""
    new = with_object_keys(classified).where(F.col("status") == "new")
    return new.groupBy("run_at").agg(
        F.array_join(F.array_sort(F.collect_list("object_key")), ",").alias("object_keys"),
        F.count(F.lit(1)).cast("int").alias("n_objects"),
    )


def new_ledger_rows(classified: DataFrame) -> DataFrame:
    """Ledger entries of the accepted documents, logged at their request time."""
    return classified.where(F.col("status") == "new").select(
        "file_name", "file_digest",
        F.col("requested_at").alias("meta_created_at"),
        F.col("requested_at").alias("meta_updated_at"),
    )


def ledger_after(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """The ledger as it stands after the classified runs: old rows unchanged plus new ones."""
    return ledger.select("file_name", "file_digest", "meta_created_at", "meta_updated_at").unionByName(
        new_ledger_rows(classified)
    )
